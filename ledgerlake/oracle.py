"""Reference SQL (DuckDB dialect) for queries whose result it can state exactly.

Each ``plans/sql/<query>.sql`` computes the same table as the job of that
name, over the raw tables registered as views under their own names. A
``{{other}}`` placeholder stands for the text of ``other.sql`` and is
substituted before use, so shared steps are written once.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name`` with its placeholders expanded."""
    text = resources.files("ledgerlake.plans").joinpath("sql", f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text)


def oracle_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    folder = resources.files("ledgerlake.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return {name: reference_sql(name) for name in names}
