"""Look up the predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from foliotrail.plans import (
    equity,
    ingest,
    loans,
    models,
    performance,
    positions,
    quality,
    reports,
    securities,
    streams,
)

TOPICS = (
    ingest,
    positions,
    equity,
    reports,
    loans,
    quality,
    securities,
    performance,
    models,
    streams,
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the topic packages, keyed by name."""
    return {
        name: function
        for topic in TOPICS
        for name, function in vars(topic).items()
        if inspect.isfunction(function)
        and function.__module__ == topic.__name__
        and not name.startswith("_")
    }


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    sql_files = _find_sql_files()
    return [name for name in queries() if name in sql_files]


def load_sql_statement(name: str) -> str:
    """Load the DuckDB SQL in ``<topic>/<name>.sql``, expanding each ``{other}`` placeholder with that file's SQL.

    The statements favour clarity over scalability; the tests validate query results against them.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql_statement(match[1])})", sql
    )
