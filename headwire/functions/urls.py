"""URL validation and canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    split,
)

TRACKING_PREFIX = "utm_"

# Captures the host, path and query; the remainder is the fragment.
_URL_PARTS_PATTERN = r"^[A-Za-z]+://([^/?#]*)([^?#]*)\??([^#]*)"


def is_web_url(url_col: str) -> Column:
    """Check whether the URL starts with ``http://`` or ``https://``, ignoring case."""
    return col(url_col).rlike("(?i)^https?://")


def canonical_url(url_col: str) -> Column:
    """Normalize a web URL to https with a lower-case host.

    The fragment, tracking parameters and trailing slashes are removed.
    """
    host, path, query = (
        regexp_extract(url_col, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    base_url = concat(lit("https://"), lower(host), rtrim(path, lit("/")))
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.startswith(TRACKING_PREFIX),
    )
    return concat_ws("?", base_url, nullif(array_join(query_params, "&"), lit("")))
