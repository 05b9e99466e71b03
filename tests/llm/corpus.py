"""Helpers for building small synthetic test corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or".split(),
    "fi": "kä ää ll ss ko uu yö ta mi ja vi kk po".split(),
    "ru": "ст но то на ен ов ни ра во ко пр ль ый".split(),
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id_key content_key score size spans start anchor digest slice before draw found blocks "
    "shard position component_id row_id notices match directory label"
).split()


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = Random(str(seed))
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with random tokens."""
    words, rng = text.split(" "), Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from row dicts or texts; a text's index becomes its doc_id."""
    records = [
        row if isinstance(row, dict) else {"doc_id": i, "text": row}
        for i, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def reference_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the minimum node ID in each node's connected component, using label propagation."""
    roots = list(range(n_nodes))
    while unconverged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unconverged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
