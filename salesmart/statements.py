"""DuckDB statements of what queries return, kept beside each query's code.

Each ``<query>.sql`` file holds the final SELECT of one query; the models it reads
are the WITH list in ``operators/star_schema.sql``.  A file that starts with
WITH stands alone.  Tests run these statements over the same Parquet tables and
compare the results with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_PRELUDE = _ROOT / "operators" / "star_schema.sql"
# Queries that return what another one does.
SAME_RESULT = {"refresh_marts_restart": "refresh_marts"}


@cache
def _index() -> dict[str, Path]:
    found = {p.stem: p for p in _ROOT.rglob("*.sql") if p != _PRELUDE}
    return found | {name: found[other] for name, other in SAME_RESULT.items()}


def statement_names() -> list[str]:
    return sorted(_index())


def statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _index()[name].read_text()
    if body.lstrip().upper().startswith("WITH"):
        return body
    return _PRELUDE.read_text() + "\n" + body
