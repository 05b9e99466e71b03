"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from headwire.llm.embedding_dedup import MIN_COSINE, find_near_duplicate_vectors
from headwire.llm.fingerprints import with_fingerprint
from headwire.llm.html_examples import generate_example_pages
from headwire.llm.html_text import fit_block_tree, with_main_text
from headwire.llm.language import fit_languages, identify_languages, filter_by_language
from headwire.llm.licences import scan_licences
from headwire.llm.minhash import drop_near_duplicates
from headwire.llm.mixing import Recipe, mix_sources
from headwire.llm.packing import CONTEXT_SIZES, END_OF_DOCUMENT, pack_sequences
from headwire.llm.quality import fit_quality, score_quality
from headwire.llm.repeats import MIN_LENGTH, remove_repeats
from headwire.llm.shingles import JaccardSimilarity
from headwire.session import build_session


def _extract_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Replace each page's HTML with its main text."""
    spark = pages.sparkSession
    labelled = (
        spark.read.parquet(args.labelled)
        if args.labelled
        else generate_example_pages(spark)
    )
    return with_main_text(pages, fit_block_tree(labelled)).drop("html")


def _identify_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Detect each document's language, or filter documents by language."""
    labelled = docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    if args.keep:
        return filter_by_language(docs, fit_languages(labelled), args.keep)
    return identify_languages(docs, fit_languages(labelled))


def _score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a quality classifier on the labelled documents, then score all documents."""
    labels = docs.sparkSession.read.parquet(args.labels)
    if (model := fit_quality(docs, labels, args.label)) is None:
        raise SystemExit(f"No document has a {args.label} of 0 or 1 in {args.labels}.")
    return score_quality(docs, model)


def _scan_licences(files: DataFrame, _: Namespace) -> DataFrame:
    """Detect each file's declared or inherited licence."""
    return scan_licences(files)


def _near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, JaccardSimilarity(args.similarity))


def _remove_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that occur more than once."""
    return remove_repeats(docs, args.min_bytes)


def _cluster_vectors(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity."""
    return find_near_duplicate_vectors(embeddings, args.cosine)


def _fingerprint(docs: DataFrame, _: Namespace) -> DataFrame:
    """Add each document's fingerprint."""
    return with_fingerprint(docs)


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mix the given sources by weight into shuffled shards."""
    return mix_sources(
        docs, Recipe(dict(args.weights), args.share, args.epochs, seed=args.seed)
    )


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_sequences(docs, args.tokenizer, args.context_sizes, args.end_id)


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="headwire.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[DataFrame, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that does not exist yet")
        return subparser

    add_command("extract", _extract_text).add_argument(
        "--labelled", help="pages with html and main text"
    )

    languages = add_command("languages", _identify_languages)
    languages.add_argument(
        "--labelled", help="rows with text and lang; by default the input"
    )
    languages.add_argument("--keep", nargs="+", metavar="LANG")

    quality = add_command("quality", _score_quality)
    quality.add_argument("--labels", required=True, help="rows with doc_id and a label")
    quality.add_argument("--label", default="quality", help="the label's column")

    add_command("licences", _scan_licences)
    near_dedup = add_command("near-dedup", _near_dedup)
    near_dedup.add_argument(
        "--similarity", type=float, default=JaccardSimilarity.threshold
    )
    add_command("cut-repeats", _remove_repeats).add_argument(
        "--min-bytes", type=int, default=MIN_LENGTH
    )
    group_vectors = add_command("group-vectors", _cluster_vectors)
    group_vectors.add_argument("--cosine", type=float, default=MIN_COSINE)
    add_command("fingerprint", _fingerprint)

    mix = add_command("mix", _mix)
    mix.add_argument(
        "weights", nargs="+", type=_parse_source_weight, metavar="SOURCE=WEIGHT"
    )
    mix.add_argument(
        "--share", type=float, default=1.0, help="the mix's size over the input's"
    )
    mix.add_argument(
        "--epochs", type=int, default=1, help="how often a document may be taken"
    )
    mix.add_argument("--seed", type=int, default=0)

    pack = add_command("pack", _pack)
    pack.add_argument(
        "--tokenizer", help="a JSON file; by default the one in TOKENIZER_DIR"
    )
    pack.add_argument("--context-sizes", nargs="+", type=int, default=CONTEXT_SIZES)
    pack.add_argument("--end-id", type=int, default=END_OF_DOCUMENT)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.action(build_session().read.parquet(args.input), args).write.parquet(
        args.output
    )
