"""Reference implementations of the queries in DuckDB SQL, used for testing.

Each statement lives in the ``sql`` folder next to its query's code. They implement the business
rules directly, without the optimizations that scale the Spark jobs, and suit small inputs only.

A statement may select from an input table or from another statement by name.
``{{name old=new}}`` expands to statement ``name`` with statement ``new`` substituted for ``old``.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TEMPLATE_PATTERN = re.compile(r"\{\{(\w+)([\w\s=]*)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_sql_files())


def _expand_template(variant: re.Match) -> str:
    overrides = dict(pair.split("=") for pair in variant[2].split())
    return f"({render_statement(variant[1], **overrides)})"


def render_statement(name: str, **overrides: str) -> str:
    """Render a self-contained SELECT over the input tables, with dependencies inlined as CTEs."""
    ctes = {old: render_statement(new) for old, new in overrides.items()}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REF_PATTERN.findall(sql):
            if dependency in _find_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _TEMPLATE_PATTERN.sub(_expand_template, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
