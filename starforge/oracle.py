"""DuckDB statements of what each job returns, for testing the Spark jobs against.

``plans/warehouse_models.sql`` states the staging models and marts as CTEs
over the raw extracts; ``plans/sql/<job>.sql`` states one job's result over
them. Each statement runs in DuckDB with the raw tables registered as views
under their own names.
"""

from __future__ import annotations

from pathlib import Path

_PLANS = Path(__file__).parent / "plans"


def warehouse_models_sql() -> str:
    return (_PLANS / "warehouse_models.sql").read_text()


def oracle_statement(name: str) -> str:
    body = (_PLANS / "sql" / f"{name}.sql").read_text()
    return f"WITH {warehouse_models_sql()}\nSELECT * FROM (\n{body}\n) AS result"


def oracle_statements() -> dict[str, str]:
    return {p.stem: oracle_statement(p.stem) for p in sorted((_PLANS / "sql").glob("*.sql"))}
