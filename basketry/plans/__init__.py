"""Marts, reports, quality jobs and customer analytics."""

from pathlib import Path


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, kept beside its code.

    The SQL reads the input tables as views named after them
    (``order_headers``, ``order_items``, ...).  It is an independent
    statement of each job's result, used to test the Spark plans.
    """
    return (Path(__file__).parent / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))
