"""DuckDB reference queries that define each plan's expected output for a data directory.

The queries favor readability over speed and share no logic with the Spark code, so tests can
cross-check the two. They require a UTC session. ``{{name}}`` includes another file as a subquery.
"""

import re
from importlib.resources import files


def has_query(name: str) -> bool:
    """Return whether a reference query called ``name`` exists."""
    return files(__package__).joinpath(f"{name}.sql").is_file()


def load_query(name: str) -> str:
    """Load the reference query called ``name``, with its includes expanded."""
    return expand_includes(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(query: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder in ``query`` with the named subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query(match[1])})", query)
