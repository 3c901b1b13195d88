"""Registry of named queries and the independent reference SQL used to cross-check them."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from evenkeel.plans import (
    allocation,
    audits,
    candidates,
    costs,
    ingest,
    ledger,
    live,
    models,
    scores,
    signals,
)

QUERY_MODULES = (
    ingest,
    audits,
    signals,
    models,
    scores,
    costs,
    ledger,
    candidates,
    allocation,
    live,
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def queries() -> dict[str, Callable]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def cross_check_sql() -> dict[str, str]:
    """Build a complete DuckDB statement for each query that has a ``.sql`` file.

    A file can declare dependencies on other files in a ``-- uses:`` line. These are included as CTEs.
    """
    files = (
        file
        for module in QUERY_MODULES
        for file in resources.files(module).iterdir()
        if file.name.endswith(".sql")
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }

    def resolve_dependencies(name: str) -> list[str]:
        dependencies = [
            dependency
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dependency in line.split(", ")
        ]
        return [
            upstream
            for dependency in dependencies
            for upstream in resolve_dependencies(dependency)
        ] + [name]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in queries() if name in sql_by_name}
