"""Reference definitions of the queries in plain DuckDB SQL.

The definitions express each result as directly as possible, using self-joins, pairwise comparisons
and one row per day, and the tests compare the Spark output against them. A definition declares its
dependencies in a ``-- uses: first, second`` line. Corrections and the panel's date bounds appear as
``$name`` placeholders.
"""

from __future__ import annotations

import re
from dataclasses import asdict
from graphlib import TopologicalSorter
from pathlib import Path
from string import Template

from spanpanel.corrections import NO_CORRECTIONS, Corrections
from spanpanel.plans.panel import Period

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions, including helper definitions."""
    return sorted(_SQL_FILES)


def render_definition(
    name: str, corrections: Corrections = NO_CORRECTIONS, period: Period | None = None
) -> str:
    """Render ``name`` and its dependencies as a single SQL statement over the input tables."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses_match = re.search(r"^-- uses: (.+)$", _read_sql(current), re.MULTILINE)
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += dependencies[current]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in cte_names
    )
    bounds = asdict(period or Period(None, None))
    date_literals = {
        bound: f"DATE '{day}'" if day else "NULL" for bound, day in bounds.items()
    }
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").substitute(
        asdict(corrections) | date_literals
    )


def rewrite_for_updated_extract(sql: str) -> str:
    """Wrap ``sql`` so that it reads ``raw_stints`` with all updates applied."""
    return f"""
        WITH updated AS ({render_definition("updated_extract")})
        FROM (WITH raw_stints AS (FROM updated) FROM ({sql}))"""


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
