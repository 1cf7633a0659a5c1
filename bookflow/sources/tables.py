"""Declared schemas of the workshop tables and a strict, typed loader.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reading
goes through :func:`read_table`, which reads with the declared schema (so the
scan prunes columns and pushes filters) after checking the file footer: a
column of another type, or a missing column, fails the read instead of being
silently cast or filled with NULL. Extra columns are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import pyarrow.parquet
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, D, B, TS = StringType(), LongType(), DoubleType(), BooleanType(), TimestampNTZType()


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


def file_group(prefix: str = "") -> list[tuple[str, DataType]]:
    """The four columns that describe one stored file."""
    return [
        (f"{prefix}file_path", S),
        (f"{prefix}file_original_name", S),
        (f"{prefix}file_size", L),
        (f"{prefix}file_mime", S),
    ]


UPLOAD = _struct(("name", S), ("size", L), ("mime", S), ("head", BinaryType()))

PRINTERS = _struct(("id", L), ("name", S), ("label", S), ("spec", S), ("status", S))

BOOKINGS_CORE = [
    ("id", L), ("printer_id", L), ("course_stream", S), ("timetable_stream", S), ("team", S),
    ("project", S), ("material", S), ("duration", D), ("notes", S), *file_group(),
    ("storage_provider", S), ("status", S), ("reject_reason", S), ("completed_at", TS),
    ("collected_at", TS), ("created_at", TS),
]
PERSONAL_COLUMNS = ["student_name", "student_id", "stream"]
BOOKINGS = _struct(*BOOKINGS_CORE, *[(c, S) for c in PERSONAL_COLUMNS])
BOOKINGS_TARGET = _struct(*BOOKINGS_CORE)

SLOT_BOOKINGS = _struct(
    ("id", L), ("resource_type", S), ("slot_date", DateType()), ("slot_minute", IntegerType()),
    ("course_stream", S), ("timetable_stream", S), ("team", S), *file_group(),
    ("storage_provider", S), ("status", S), ("created_at", TS),
)

CNC_PARTS = ["top", "bottom", "leading"]
CNC_BOOKINGS = _struct(
    ("id", L), ("course_stream", S), ("timetable_stream", S), ("team", S), ("project", S),
    *file_group("top_"), *file_group("bottom_"), *file_group("leading_"),
    ("storage_provider", S), ("status", S), ("reject_reason", S), ("is_legacy", B),
    ("legacy_note", S), ("source_slot_booking_id", L), ("completed_at", TS),
    ("collected_at", TS), ("created_at", TS),
)

REQUEST_HEAD = [("seq", L), ("received_at", TS), ("client", S)]
PRINT_REQUESTS = _struct(
    *REQUEST_HEAD, ("course_stream", S), ("timetable_stream", S), ("team", S), ("project", S),
    ("material", S), ("duration", S), ("notes", S), ("file", UPLOAD),
)
SLOT_REQUESTS = _struct(
    *REQUEST_HEAD, ("resource_type", S), ("slot_date", S), ("slot_time", S),
    ("course_stream", S), ("timetable_stream", S), ("team", S), ("file", UPLOAD),
)
CNC_REQUESTS = _struct(
    *REQUEST_HEAD, ("course_stream", S), ("timetable_stream", S), ("team", S), ("project", S),
    ("top", UPLOAD), ("bottom", UPLOAD), ("leading", UPLOAD),
)

COMMANDS = _struct(
    ("seq", L), ("ts", TS), ("kind", S), ("id", L), ("action", S), ("printer_id", L),
    ("team", S), ("reason", S),
)
PRINT_STARTS = _struct(("booking_id", L), ("printer_id", L), ("started_at", TS))
SETTING_CHANGES = _struct(("seq", L), ("key", S), ("value", S), ("changed_at", TS))
APP_SETTINGS = _struct(("key", S), ("value", S), ("updated_at", TS))
FILE_INVENTORY = _struct(
    ("file_path", S), ("storage_provider", S), ("area", S), ("size", L), ("modified_at", TS),
)
RELEASE_RESULTS = _struct(("file_path", S), ("storage_provider", S), ("removed", B), ("attempted_at", TS))
REQUEST_LOG = _struct(("ts", TS), ("client", S), ("method", S), ("path", S), ("status_code", IntegerType()))

SCHEMAS: dict[str, StructType] = {
    "printers": PRINTERS,
    "bookings": BOOKINGS,
    "slot_bookings": SLOT_BOOKINGS,
    "cnc_bookings": CNC_BOOKINGS,
    "print_requests": PRINT_REQUESTS,
    "slot_requests": SLOT_REQUESTS,
    "cnc_requests": CNC_REQUESTS,
    "commands": COMMANDS,
    "print_starts": PRINT_STARTS,
    "setting_changes": SETTING_CHANGES,
    "file_inventory": FILE_INVENTORY,
    "release_results": RELEASE_RESULTS,
    "request_log": REQUEST_LOG,
}


# Legacy columns that older dumps carry and migrated tables no longer have.
OPTIONAL_COLUMNS: dict[str, set[str]] = {"bookings": set(PERSONAL_COLUMNS)}


#: Where Spark keeps the schema of a table in the files it writes.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
#: Digests of file lists that were found to have their declared schema.
_CHECKED: set[bytes] = set()


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column names and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str, optional: set[str] = frozenset()) -> None:
    """Raise :class:`SchemaMismatch` when a declared column is absent or typed differently.

    Columns named in ``optional`` may be absent, but must have the declared type when present.
    """
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            if field.name not in optional:
                problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def _footers(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The schema in the footer of every file, as text; none where Arrow can't open the file."""
    for part in parts:
        schemas = []
        for file in part["file"]:
            try:
                system, path = pyarrow.fs.FileSystem.from_uri(file)
                footer = pyarrow.parquet.read_metadata(path, filesystem=system)
                columns = str(footer.schema).partition("\n")[2]  # the first line names a Python object
                schemas.append(f"{columns}{(footer.metadata or {}).get(SPARK_SCHEMA)}")
            except (OSError, ValueError, NotImplementedError):
                schemas.append(None)
        yield pd.DataFrame({"file": part["file"], "footer": schemas})


def _file_schemas(spark: SparkSession, table: DataFrame) -> list[StructType]:
    """The different schemas that the files of a table have.

    One job reads all footers; Spark then tells the schema of one file for each
    different footer. Files in a store that Arrow can't open are merged by Spark,
    also in one job. That refuses other types, but a column that only some of
    these files lack reads as NULL.
    """
    files = table.inputFiles()
    if len(files) < 2:
        return [table.schema]
    tasks = min(len(files), spark.sparkContext.defaultParallelism * 4)
    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(tasks)
    kinds = listed.mapInPandas(_footers, "file string, footer string").groupBy("footer").agg(F.min("file").alias("file")).collect()
    schemas = [spark.read.parquet(kind.file).schema for kind in kinds if kind.footer is not None]
    if len(schemas) < len(kinds):
        try:
            schemas.append(spark.read.option("mergeSchema", "true").parquet(*files).schema)
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise SchemaMismatch("files differ in their column types") from error
    return schemas


def _check_files(spark: SparkSession, table: DataFrame, declared: StructType, name: str, optional: set[str]) -> None:
    """Compare every file with the declared schema, once for the same files: new data comes in files with new names."""
    key = hashlib.sha256(repr((declared.json(), sorted(optional), sorted(table.inputFiles()))).encode()).digest()
    if key in _CHECKED:
        return
    for schema in _file_schemas(spark, table):
        check_schema(schema, declared, name, optional)
    if len(table.inputFiles()) > 1:
        _CHECKED.add(key)


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read ``name`` under its declared schema.

    With ``strict`` the footer of every file is compared with the declared
    schema first (a metadata-only read); a mismatch raises. The data itself is then read
    with the declared schema, so only declared columns are scanned.
    """
    declared = schema or SCHEMAS[name]
    path = table_path(tables_dir, name)
    optional = OPTIONAL_COLUMNS.get(name, set()) if schema is None else set()
    if strict or optional:
        whole = spark.read.parquet(path)
        found = whole.schema
        if strict:
            _check_files(spark, whole, declared, name, optional)
        present = set(found.fieldNames())
        declared = StructType([f for f in declared.fields if f.name in present or f.name not in optional])
    return spark.read.schema(declared).parquet(path)


def table_row_counts(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    """One row per table: its name and row count, each read strictly.

    The counts run as one Spark job over the union of per-table counts, so
    every table is scanned once, in parallel, with no column read.
    """
    parts = [
        read_table(spark, tables_dir, n).groupBy().count().select(
            F.lit(n).alias("table_name"), F.col("count").alias("row_count")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read one workshop table from a live database over JDBC into its declared schema.

    The database stores the slot start as a time of day (``slot_time``); it is
    turned into ``slot_minute``. Database timestamps become wall-clock
    (``timestamp_ntz``) values. With ``num_partitions`` the read is split on
    ``id`` ranges. The resulting columns are checked like a Parquet read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if num_partitions:
        bounds = (
            spark.read.format("jdbc").option("url", url)
            .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}")
            .options(**(properties or {})).load().first()
        )
        reader = (reader.option("partitionColumn", "id").option("lowerBound", bounds.lo or 0)
                  .option("upperBound", (bounds.hi or 0) + 1).option("numPartitions", num_partitions))
    df = reader.load()
    if "slot_time" in df.columns and "slot_minute" not in df.columns:
        t = F.col("slot_time").cast("string")
        df = df.withColumn(
            "slot_minute", (F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 4, 2).cast("int"))
        ).drop("slot_time")
    declared = SCHEMAS[name]
    cols = []
    for f in declared.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    out = df.select(*cols)
    check_schema(out.schema, declared, name, OPTIONAL_COLUMNS.get(name, set()))
    return out


LOAD_TABLE_SQL = """
SELECT 'printers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM printers
UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'slot_bookings', count(*) FROM slot_bookings
UNION ALL SELECT 'cnc_bookings', count(*) FROM cnc_bookings
UNION ALL SELECT 'setting_changes', count(*) FROM setting_changes
"""
