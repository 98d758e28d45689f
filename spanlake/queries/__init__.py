"""Predefined queries over a directory of source tables.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that write data also accept a new
`output` directory, which defaults to a subdirectory of `spark.checkpoint.dir`. Use `spanlake.plans` and
`spanlake.operators` directly to customize other parameters.
"""

from importlib.resources import files


def sql_for(name: str) -> str:
    """Return the reference DuckDB SQL that defines the named query's expected result over the same tables."""
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
