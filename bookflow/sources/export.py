"""CSV and JSON exports of the print jobs.

The CSV export is built line by line with column expressions (quoting,
number and date formats) and numbered in sort order without a single-task
window: the sorted rows get ``monotonically_increasing_id`` (partition index
in the high bits, position in the low bits), and per-partition counts (one
row per partition) turn those into consecutive line numbers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import ISO_DATE_TIME, fmt
from ..session import checkpoint_dir

# Header of the print-job export, in column order.
CSV_HEADER = (
    "ID,Printer,Course,Timetable Stream,Team,Project,File,Material,Duration (hrs),"
    "Notes,Status,Reject Reason,Storage,Created At"
)
CSV_FILE_NAME = "bookings_export.csv"


def quoted(c: Column) -> Column:
    """Always double-quoted, inner quotes doubled, NULL as an empty quoted field."""
    return F.concat(F.lit('"'), F.replace(F.coalesce(c.cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))


def bare(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def shortest_number(c: Column) -> Column:
    """A double written the short way: 1 not 1.0, 0.5 stays 0.5; '' when NULL."""
    integral = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(c.isNull(), F.lit("")).when(integral, c.cast("long").cast("string")).otherwise(c.cast("string"))


def number_in_order(df: DataFrame, order: list[Column], start: int = 1, col: str = "line_no") -> DataFrame:
    """Consecutive numbers (from ``start``) following ``order``, computed partition-parallel."""
    checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("_mono"), 33)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("_off")
    )
    within = F.col("_mono") - F.shiftleft(F.col("_part"), 33)
    # one row per partition: a bounded table, broadcast
    return (
        sorted_df.withColumn("_part", part).join(F.broadcast(offsets), "_part")
        .withColumn(col, (F.col("_off") + within + F.lit(start)).cast("long"))
        .drop("_mono", "_part", "_off")
    )


def csv_lines(bookings: DataFrame, printers: DataFrame) -> DataFrame:
    """(line_no, line): the header as line 0, then one line per print job, newest first."""
    p = printers.select(F.col("id").alias("_pid"), F.col("label").alias("_label"))
    j = bookings.join(p, bookings["printer_id"] == p["_pid"], "left")
    line = F.concat_ws(
        ",",
        bare(F.col("id")), quoted(F.col("_label")), quoted(F.col("course_stream")), quoted(F.col("timetable_stream")),
        quoted(F.col("team")), quoted(F.col("project")), quoted(F.col("file_original_name")),
        quoted(F.col("material")), shortest_number(F.col("duration")), quoted(F.col("notes")),
        bare(F.col("status")), quoted(F.col("reject_reason")), bare(F.col("storage_provider")),
        quoted(fmt("created_at", ISO_DATE_TIME)),
    )
    rows = j.select("id", "created_at", line.alias("line"))
    numbered = number_in_order(rows, [F.col("created_at").desc_nulls_first(), F.col("id").asc()])
    header = bookings.sparkSession.createDataFrame([(0, CSV_HEADER)], "line_no long, line string")
    return header.unionByName(numbered.select("line_no", "line"))


def write_csv_file(spark: SparkSession, lines: DataFrame, out_dir: str, name: str = CSV_FILE_NAME) -> str:
    """Write the numbered lines as one text file ``<out_dir>/<name>``, lines joined by newlines.

    Tasks sort and write ranges of lines side by side; their files are then
    joined in order, as a stream of bytes.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    target = path(f"{out_dir.rstrip('/')}/{name}")
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        raise FileExistsError(str(target))
    staging = path(f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}")
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(str(staging))
    parts = sorted(str(s.getPath()) for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-"))
    joined = path(staging, "joined")
    out = fs.create(joined)
    for part in parts:
        source = fs.open(path(part))
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
        source.close()
    out.close()
    fs.rename(joined, target)
    fs.delete(staging, True)
    return str(target)


def json_objects(report: DataFrame, key: str = "id") -> DataFrame:
    """(id, json): each report row as one JSON object with every column present (NULL as null)."""
    opts = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return report.select(F.col(key), F.to_json(F.struct(*report.columns), opts).alias("json"))


def write_json_lines(report: DataFrame, path: str) -> str:
    report.write.mode("errorifexists").option("ignoreNullFields", "false").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)
    return path


EXPORT_CSV_SQL = """
WITH b AS (
  SELECT b.*, p.label AS plabel FROM bookings b LEFT JOIN printers p ON p.id = b.printer_id
), q AS (
  SELECT id, created_at,
    concat_ws(',',
      coalesce(CAST(id AS VARCHAR), ''),
      '"' || replace(coalesce(plabel, ''), '"', '""') || '"',
      '"' || replace(coalesce(course_stream, ''), '"', '""') || '"',
      '"' || replace(coalesce(timetable_stream, ''), '"', '""') || '"',
      '"' || replace(coalesce(team, ''), '"', '""') || '"',
      '"' || replace(coalesce(project, ''), '"', '""') || '"',
      '"' || replace(coalesce(file_original_name, ''), '"', '""') || '"',
      '"' || replace(coalesce(material, ''), '"', '""') || '"',
      CASE WHEN duration IS NULL THEN '' WHEN duration = floor(duration) THEN CAST(CAST(duration AS BIGINT) AS VARCHAR)
           ELSE CAST(duration AS VARCHAR) END,
      '"' || replace(coalesce(notes, ''), '"', '""') || '"',
      coalesce(status, ''),
      '"' || replace(coalesce(reject_reason, ''), '"', '""') || '"',
      coalesce(storage_provider, ''),
      '"' || coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') || '"') AS line
  FROM b
)
SELECT CAST(0 AS BIGINT) AS line_no,
  'ID,Printer,Course,Timetable Stream,Team,Project,File,Material,Duration (hrs),Notes,Status,Reject Reason,Storage,Created At' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS line_no, line FROM q
"""
