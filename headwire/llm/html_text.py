"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

A parser flattens each page into blocks. A decision tree then classifies each block by its word
count and link density, those of its two neighbours, and its markup features. The tree is trained
with MLlib and applied as a column expression.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from headwire.llm.arrays import chunks
from headwire.llm.columns import limit_arrow_batch_bytes, let, unpack_row, pack_row
from headwire.llm.html_blocks import Block, flatten
from headwire.workspace import materialize_with_count

_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int32(),
    float: pa.float64(),
    bool: pa.bool_(),
}
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({name: _ARROW_TYPES[t] for name, t in Block.__annotations__.items()})
)
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    """An internal decision tree node. Leaves are True for main text and False otherwise."""

    feature: int
    threshold: float
    up_to: "Split | bool"
    above: "Split | bool"


def _extract_blocks(html: Column) -> Column:
    @arrow_udf(from_arrow_type(_BLOCKS_ARROW_TYPE))
    def flatten_pages(pages: pa.Array) -> pa.Array:
        batches = (list(map(flatten, chunk.strings())) for chunk in chunks(pages))
        return pa.concat_arrays(
            [pa.array(batch, _BLOCKS_ARROW_TYPE) for batch in batches]
        )

    return flatten_pages(html)


def _extract_block_features(blocks: Column) -> Column:
    """Return each block's ``text`` and ``features``, treating missing neighbours as empty."""

    def featurize(block: Column, idx: Column, max_score: Column) -> Column:
        window = (block, get(blocks, idx - 1), get(blocks, idx + 1))
        score = block["article_mark"]
        is_peripheral = block["in_header"] | block["in_furniture"]
        features = [
            *(b[name] for b in window for name in ("n_words", "link_density")),
            *(
                block[name]
                for name in ("is_headline", "in_header", "in_furniture", "article_mark")
            ),
            max_score - score,
            (score > 0) & (score == max_score) & ~is_peripheral,
        ]
        vector = array(
            *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
        )
        return struct(block["text"].alias("text"), vector.alias("features"))

    scores = F.filter(blocks, lambda block: ~block["in_furniture"])["article_mark"]
    return let(
        array_max(scores),
        lambda max_score: transform(blocks, lambda b, i: featurize(b, i, max_score)),
    )


def fit_block_tree(labelled_pages: DataFrame, max_depth: int = 9) -> Split | bool:
    """Train the block classifier on ``html``, using the lines of ``text`` as the blocks to keep."""
    pages = labelled_pages.select(
        _extract_blocks(col("html")), split("text", "\n")
    ).toDF("blocks", "main")
    is_main = coalesce(array_contains("main", col("text")), lit(False))
    examples, n_examples = materialize_with_count(
        pages.select("main", inline(_extract_block_features(col("blocks")))).select(
            array_to_vector(col("features")).alias("features"),
            is_main.cast("int").alias("label"),
        )
    )
    if not n_examples:
        raise ValueError("The labelled pages have no text to learn from.")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, impurity="entropy", maxBins=64, seed=0
    )
    return _parse_tree(
        _TREE_NODE_PATTERN.finditer(classifier.fit(examples).toDebugString)
    )


def _parse_tree(nodes: Iterator[re.Match]) -> Split | bool:
    feature, threshold, label = next(nodes).groups()
    if label:
        return float(label) == 1
    return Split(int(feature), float(threshold), _parse_tree(nodes), _parse_tree(nodes))


def _evaluate_tree(tree: Split | bool, features: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return when(is_left, _evaluate_tree(tree.up_to, features)).otherwise(
        _evaluate_tree(tree.above, features)
    )


def with_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add or replace ``text`` with the main blocks of ``html`` in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages give an empty string. An unterminated tag, comment or script extends to
    the end of the page. Pages of any length are parsed in full. Duplicate rows are preserved, empty
    input gives empty output, and other columns pass through unchanged. No shuffle is required.
    """
    limit_arrow_batch_bytes(pages.sparkSession)
    parsed = pages.select(pack_row(), _extract_blocks(col("html")).alias("blocks"))
    main_blocks = F.filter(
        _extract_block_features(col("blocks")),
        lambda block: _evaluate_tree(tree, block["features"]),
    )
    return unpack_row(parsed, text=array_join(main_blocks["text"], "\n"))
