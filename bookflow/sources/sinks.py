"""Writing job results: Parquet tables, one CSV file, JSON lines.

Writers never overwrite: a target that already exists makes the write fail,
so a job can not remove data it did not create. Each change of a table is
written as a new snapshot under a new path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, out_dir: str, name: str) -> str:
    """Write ``df`` as the Parquet dataset ``<out_dir>/<name>.parquet`` and return its path."""
    path = f"{out_dir.rstrip('/')}/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    return {name: write_table(df, out_dir, name) for name, df in tables.items()}


def write_json_lines(df: DataFrame, path: str) -> str:
    """JSON lines with every column present; NULL values written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def write_text_lines(df: DataFrame, path: str) -> str:
    """Write a one-column DataFrame of strings as text lines."""
    df.write.mode("errorifexists").text(path)
    return path
