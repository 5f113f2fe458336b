"""Reference SQL for the warehouse's models and reports (DuckDB dialect).

``warehouse_models.sql`` defines the landing tables and models as a list of
CTEs over views named after the raw source tables; ``<name>.sql`` is the
final SELECT of one job. ``reference_sql(name)`` joins the two. The SQL is
written the direct way (window ranking, join then group) so that it checks
the Spark plans rather than restating them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent
MODELS_FILE = "warehouse_models.sql"


@cache
def _read(name: str) -> str:
    return (HERE / name).read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.name != MODELS_FILE)


def reference_sql(name: str) -> str:
    """Full SQL for one job: the model CTEs, then the job's SELECT."""
    select = _read(f"{name}.sql").strip().rstrip(";")
    return f"WITH {_read(MODELS_FILE).strip()}\nSELECT * FROM (\n{select}\n) AS result"
