"""Reference SQL (DuckDB dialect) for the named queries, used as tests.

Each `<query>.sql` file states what its query returns over the source tables,
registered as views under their own names. A file may embed another query as
a subquery with `@other_query@`; `reference_sql` expands those references.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"@([a-z0-9_]+)@")


def available() -> list[str]:
    """Queries with reference SQL (files starting with '_' are shared parts)."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _REF.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text).strip().rstrip(";")
