"""Reference SQL (DuckDB dialect) stating what the read-only jobs return.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name over the bronze
tables registered as views under their own names, with the clock at ``2026-01-01``.  Tests
compare every job with its statement.  A ``{silver_customers}``-style placeholder stands
for the statement of that silver job, so silver checks read the same cleansing rules.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{([a-z_][a-z0-9_]*)\}")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name`` with its placeholders filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")
