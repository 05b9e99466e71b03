"""Title tokenization and row fingerprinting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    transform,
    unhex,
)

MIN_KEYWORD_LENGTH = 4

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def _extract_tokens(text: Column | str, min_length: int) -> Column:
    return regexp_extract_all(text, lit(f"{_LETTER_OR_DIGIT}{{{min_length},}}"), 0)


def words(text: Column | str, min_length: int = 1) -> Column:
    """Return the distinct lower-case alphanumeric tokens in ``text``."""
    return array_distinct(transform(_extract_tokens(text, min_length), lower))


def keywords(text: Column | str) -> Column:
    """Return the :func:`words` that are long enough to use for title matching."""
    return words(text, MIN_KEYWORD_LENGTH)


def headline(title_col: str) -> Column:
    """Normalize a title's case, punctuation and whitespace so that reprints compare equal."""
    return lower(array_join(_extract_tokens(title_col, 1), " "))


def has_words(text_col: str) -> Column:
    """Check whether the text contains a letter or digit, so its :func:`headline` is non-empty."""
    return col(text_col).rlike(_LETTER_OR_DIGIT)


def fingerprint(*columns: str) -> Column:
    """Hash ``columns`` into a compact SHA-256 join key. Null hashes differently from any string."""
    length_prefixed = (
        concat_ws(":", octet_length(column), column) for column in columns
    )
    return unhex(sha2(concat_ws(",", *length_prefixed), 256))
