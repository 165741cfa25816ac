"""Reports and jobs. Each module has DataFrame-level functions and ``run_*``
functions that take ``(spark, source)`` plus keyword parameters, read the
source folder's tables and return the result."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns over the input tables
    registered as views under their own names (used to test the Spark plan)."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
