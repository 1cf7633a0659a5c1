"""Rebuild lost booking tables from the logs of raw submissions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import admission, validate
from ..operators.arrivals import judge_on_arrival
from ..sources.tables import CNC_PARTS, PERSONAL_COLUMNS, SCHEMAS
from .intake import append_rows

#: Columns of the rebuilt rows, with the type of those that only some forms fill.
COLUMNS = {
    "kind": None, "seq": None, "id": None, "resource_type": "string", "slot_date": "date", "slot_minute": "int",
    "course_stream": None, "timetable_stream": None, "team": None, "project": None, "material": "string",
    "duration": "double", "notes": "string", "files": None, "file_paths": None, "storage_provider": None,
    "status": None, "is_legacy": "boolean", "created_at": None,
}


def _present(parts: list[tuple[str, str]]) -> Column:
    """The stored files of a row as one list; ``parts`` are names with the start of their column names."""
    files = [F.when(F.col(f"{group}file_path").isNotNull(), F.struct(
        F.lit(part).alias("part"), F.col(f"{group}file_original_name").alias("name"), F.col(f"{group}file_size").alias("size"),
        F.col(f"{group}file_mime").alias("mime"), F.col(f"{group}file_path").alias("path"))) for part, group in parts]
    return F.filter(F.array(*files), lambda f: f.isNotNull())


def rebuild_bookings(spark: SparkSession, print_requests: DataFrame, slot_requests: DataFrame,
                     cnc_requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All bookings as they were first stored: as rows of one shape, and as the three booking tables.

    Every request is judged as it was on arrival. Storage keys are drawn anew,
    once, so both results name the same files.
    """
    arrival = F.col("received_at")
    new = {
        "bookings": admission.new_print_rows(print_requests, validate.print_request_errors(print_requests), 0, arrival),
        "slot_bookings": admission.new_slot_rows(judge_on_arrival(spark, slot_requests), 0, arrival),
        "cnc_bookings": admission.new_cnc_rows(cnc_requests, validate.cnc_request_errors(cnc_requests), 0, arrival),
    }
    new = {name: rows.checkpoint(eager=True) for name, rows in new.items()}
    shaped = []
    for name, rows in new.items():
        parts = [(part, f"{part}_") for part in CNC_PARTS] if name == "cnc_bookings" else [("file", "")]
        rows = rows.withColumn("_files", _present(parts)).withColumns({
            "files": F.transform("_files", lambda f: f.dropFields("path")), "file_paths": F.col("_files.path")})
        shaped.append(rows.select(*[
            F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in COLUMNS.items()]))
    tables = {}
    for name, rows in new.items():
        empty = spark.createDataFrame([], SCHEMAS[name]).drop(*PERSONAL_COLUMNS)
        tables[name] = append_rows(empty, rows)
    return reduce(DataFrame.unionByName, shaped), tables
