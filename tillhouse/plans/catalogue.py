"""Job registry and the reference SQL that defines each job's expected result."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillhouse.plans import (
    audits,
    customers,
    ingestion,
    layers,
    live,
    models,
    products,
    refresh,
    replay,
    sales,
)

_JOB_MODULES = (
    ingestion,
    layers,
    replay,
    refresh,
    sales,
    customers,
    products,
    audits,
    live,
    models,
)
_SQL_FOLDER = files("tillhouse.plans") / "sql"


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_expected_sql(name: str) -> bool:
    """Return whether a job has reference SQL. Approximate jobs, models and the preview do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Load a job's reference DuckDB query, which reads views named after the input tables.

    Each ``{{other}}`` placeholder is expanded to the query of that name, as a subquery.
    """
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
