"""Attachments: screening uploads, storage keys, and resolving stored references.

Bookings carry their files as groups of four columns (path, original name,
size, MIME); a CNC job has three such groups. The jobs here turn those groups
into a long manifest (one row per booking and part) with ``inline`` of a
small literal-shaped array, so the width of a booking never multiplies work
beyond its three parts.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterator

import pyarrow.fs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.text import extension, mime_or_default, provider_or_local, safe_name
from ..functions.timefmt import ISO_DATE, epoch_millis, fmt, ntz

MAX_UPLOAD_BYTES = 100 * 1024 * 1024

# Refusal messages of the three upload forms.
PRINT_TYPE_ERROR = "File type not allowed. Upload one of: .stl."
PRINT_SIZE_ERROR = "Uploaded file is too large for this server."
CNC_TYPE_ERROR = "File type not allowed. Upload one of: .step."
SIZE_ERROR = "File too large."
LASER_TYPE_ERROR = "Laser uploads must be .dxf files only"
ZIP_SIGNATURE_ERROR = "Uploaded .3mf file appears invalid (missing ZIP signature)."

DEFAULT_S3_PREFIX = "print-files"


# ---- upload screening -------------------------------------------------------------

def upload_parts(print_requests: DataFrame, slot_requests: DataFrame, cnc_requests: DataFrame) -> DataFrame:
    """One row per present upload: kind, seq, part, the upload struct and the slot machine."""
    p = print_requests.select(
        F.lit("print").alias("kind"), "seq", F.lit("file").alias("part"), F.col("file").alias("upload"),
        F.lit(None).cast("string").alias("resource_type"),
    )
    s = slot_requests.select(
        F.lit("slot").alias("kind"), "seq", F.lit("file").alias("part"), F.col("file").alias("upload"),
        "resource_type",
    )
    c = cnc_requests.select(
        F.lit("cnc").alias("kind"), "seq",
        F.inline(F.array(*[
            F.struct(F.lit(part).alias("part"), F.col(part).alias("upload")) for part in ("top", "bottom", "leading")
        ])),
        F.lit(None).cast("string").alias("resource_type"),
    )
    return p.unionByName(s).unionByName(c).filter(F.col("upload").isNotNull())


def upload_error(kind: Column, ext: Column, size: Column, head: Column, resource_type: Column,
                 max_bytes: int = MAX_UPLOAD_BYTES) -> Column:
    """First failing rule of the form's file policy, or NULL."""
    too_big = F.coalesce(size > F.lit(max_bytes), F.lit(False))
    not_zip = ~F.coalesce(F.substring(head, 1, 2) == F.lit(bytes([0x50, 0x4B])), F.lit(False))
    return (
        F.when((kind == "print") & (ext != ".stl"), F.lit(PRINT_TYPE_ERROR))
        .when((kind == "print") & too_big, F.lit(PRINT_SIZE_ERROR))
        .when((kind == "cnc") & (ext != ".step"), F.lit(CNC_TYPE_ERROR))
        .when((kind == "cnc") & too_big, F.lit(SIZE_ERROR))
        .when((kind == "slot") & too_big, F.lit(SIZE_ERROR))
        .when((kind == "slot") & F.coalesce(resource_type == "laser_cutter", F.lit(False)) & (ext != ".dxf"),
              F.lit(LASER_TYPE_ERROR))
        .when((kind == "slot") & (ext == ".3mf") & not_zip, F.lit(ZIP_SIGNATURE_ERROR))
    )


def screen_attachments(print_requests: DataFrame, slot_requests: DataFrame, cnc_requests: DataFrame) -> DataFrame:
    """Every present upload with its extension and the first policy it breaks (NULL when it passes)."""
    parts = upload_parts(print_requests, slot_requests, cnc_requests)
    ext = extension(F.col("upload.name"))
    return parts.select(
        "kind", "seq", "part", ext.alias("extension"),
        upload_error(F.col("kind"), ext, F.col("upload.size"), F.col("upload.head"), F.col("resource_type")).alias("error"),
    )


# ---- storage keys ------------------------------------------------------------------------

def store_attachments(
    print_requests: DataFrame,
    slot_requests: DataFrame,
    cnc_requests: DataFrame,
    as_of: dt.datetime,
    provider: str = "local",
    prefix: str = DEFAULT_S3_PREFIX,
) -> DataFrame:
    """Storage key, safe download name and content type for every upload that passes screening.

    Keys are '<ms>-<uuid><extension>', under '<prefix>/<UTC date>/' for object
    storage. The UUIDs are random, so store the result before using it twice.
    """
    parts = upload_parts(print_requests, slot_requests, cnc_requests)
    ext = extension(F.col("upload.name"))
    err = upload_error(F.col("kind"), ext, F.col("upload.size"), F.col("upload.head"), F.col("resource_type"))
    ok = parts.withColumn("_ext", ext).filter(err.isNull())
    return ok.select(
        "kind", "seq", "part",
        *stored_file(F.col("upload"), as_of, provider, prefix=prefix),
        F.lit(provider).alias("storage_provider"),
    ).select("kind", "seq", "part", "file_original_name", "file_mime", "file_size", "storage_provider", "file_path")


def stored_file(upload: Column, as_of: dt.datetime | Column, provider: str, group: str = "",
                prefix: str = DEFAULT_S3_PREFIX) -> list[Column]:
    """The four columns of a stored upload, NULL without one; ``group`` goes before their names."""
    moment = ntz(as_of)
    key = F.concat(epoch_millis(moment).cast("string"), F.lit("-"), F.uuid(), extension(upload["name"]))
    if provider == "s3":
        key = F.concat(F.lit(f"{prefix.strip('/')}/"), fmt(moment, ISO_DATE), F.lit("/"), key)
    values = {"path": key, "original_name": safe_name(upload["name"]), "size": upload["size"],
              "mime": mime_or_default(upload["mime"])}
    return [F.when(upload.isNotNull(), v).alias(f"{group}file_{name}") for name, v in values.items()]


def file_bodies(print_requests: DataFrame, slot_requests: DataFrame, cnc_requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The uploaded bytes of every stored key: file_path, content."""
    parts = upload_parts(print_requests, slot_requests, cnc_requests).select("kind", "seq", "part", F.col("upload.head").alias("content"))
    return stored.join(parts, ["kind", "seq", "part"]).select("file_path", "content")


def write_objects(bodies: DataFrame, folder: str) -> None:
    """Write every body as an object of its own, named by its file_path, below ``folder``.

    Tasks write side by side. ``folder`` is a path or an address that Arrow
    can open (s3, gs, hdfs). A task that runs again writes the same objects.
    """

    def write(rows: Iterator[Row]) -> None:
        system, base = pyarrow.fs.FileSystem.from_uri(folder)
        for row in rows:
            path = f"{base.rstrip('/')}/{row.file_path}"
            system.create_dir(posixpath.dirname(path), recursive=True)
            with system.open_output_stream(path) as out:
                out.write(row.content or b"")

    bodies.foreachPartition(write)


# ---- references ---------------------------------------------------------------------------

def _group(prefix: str) -> list[Column]:
    return [
        F.col(f"{prefix}file_path").alias("file_path"),
        F.col(f"{prefix}file_original_name").alias("file_original_name"),
        F.col(f"{prefix}file_size").alias("file_size"),
        F.col(f"{prefix}file_mime").alias("file_mime"),
    ]


def file_manifest(bookings: DataFrame, slots: DataFrame, cnc: DataFrame) -> DataFrame:
    """One row per booking and file part: kind, id, part, the four file columns and the provider."""
    b = bookings.select(F.lit("print").alias("kind"), "id", F.lit("file").alias("part"), *_group(""),
                        "storage_provider")
    s = slots.select(F.lit("slot").alias("kind"), "id", F.lit("file").alias("part"), *_group(""),
                     "storage_provider")
    c = cnc.select(
        F.lit("cnc").alias("kind"), "id",
        F.inline(F.array(*[
            F.struct(F.lit(p).alias("part"), *_group(f"{p}_")) for p in ("top", "bottom", "leading")
        ])),
        "storage_provider",
    )
    return b.unionByName(s).unionByName(c)


def resolve_attachments(bookings: DataFrame, slots: DataFrame, cnc: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every file slot of every booking as 'none', 'missing' or 'present', with download name and type."""
    m = file_manifest(bookings, slots, cnc).withColumn("_prov", provider_or_local("storage_provider"))
    present = inventory.filter(F.col("area") == "root").select(
        F.col("file_path").alias("_p"), F.col("storage_provider").alias("_sp"), F.lit(True).alias("_here")
    ).distinct()
    joined = m.join(
        present, (F.col("file_path") == F.col("_p")) & (F.col("_prov") == F.col("_sp")), "left"
    )
    has = F.col("file_path").isNotNull()
    name_src = F.when((F.col("file_original_name").isNull()) | (F.col("file_original_name") == ""),
                      F.col("file_path")).otherwise(F.col("file_original_name"))
    return joined.select(
        "kind", "id", "part",
        F.when(~has, F.lit("none")).when(F.col("_here"), F.lit("present")).otherwise(F.lit("missing")).alias("state"),
        F.when(has, safe_name(name_src)).alias("download_name"),
        F.when(has, mime_or_default("file_mime")).alias("mime"),
    )


def scan_attachments(inventory: DataFrame) -> DataFrame:
    """Locally stored files of the upload folder and its temporary subfolder."""
    return inventory.filter(
        (F.col("storage_provider") == "local") & F.col("area").isin("root", "tmp")
    ).select("area", "file_path", "size", "modified_at")


def scan_attachment_folder(spark, folder: str) -> DataFrame:
    """List a real upload folder (top level and ``tmp/``) as an inventory, without reading contents.

    Spark's binary-file source skips names starting with '_' or '.'; listings
    that must see those come from an inventory table instead.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        .select("path", "length", "modificationTime")
    )
    rel = F.regexp_replace(F.col("path"), "^.*?" + folder.rstrip("/").split("/")[-1] + "/", "")
    area = F.when(rel.startswith("tmp/"), F.lit("tmp")).otherwise(F.lit("root"))
    return listing.select(
        F.regexp_replace(rel, "^tmp/", "").alias("file_path"), F.lit("local").alias("storage_provider"),
        area.alias("area"), F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    ).filter(~F.col("file_path").contains("/"))


SCAN_ATTACHMENTS_SQL = """
SELECT area, file_path, size, modified_at FROM file_inventory
WHERE storage_provider = 'local' AND area IN ('root', 'tmp')
"""


# Reference SQL (DuckDB dialect) over tables registered under their own names.

def _ext_sql(name: str) -> str:
    base = f"regexp_extract(coalesce({name}, ''), '[^/]*$')"
    return f"CASE WHEN {base} = '..' THEN '' ELSE lower(regexp_extract({base}, '^.+(\\.[^.]*)$', 1)) END"


# JavaScript white space and characters outside the Basic Multilingual Plane, as RE2 classes.
_WS_SQL = r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_ASTRAL_SQL = r"[\x{10000}-\x{10FFFF}]"


def _safe_name_sql(text: str) -> str:
    base = "regexp_extract(coalesce(" + text + ", 'print-file'), '[^/]*$')"
    collapsed = ("regexp_replace(regexp_replace(" + base + ", '" + _WS_SQL + "+', ' ', 'g'), '^"
                 + _WS_SQL + "+|" + _WS_SQL + "+$', '', 'g')")
    astral = "regexp_replace(" + collapsed + ", '" + _ASTRAL_SQL + "', '__', 'g')"
    safe = "left(regexp_replace(" + astral + ", '[^a-zA-Z0-9._ -]', '_', 'g'), 180)"
    return "CASE WHEN " + safe + " = '' THEN 'print-file' ELSE " + safe + " END"


_UPLOADS_SQL = """
SELECT 'print' AS kind, seq, 'file' AS part, file AS upload, CAST(NULL AS VARCHAR) AS resource_type
FROM print_requests WHERE file IS NOT NULL
UNION ALL SELECT 'slot', seq, 'file', file, resource_type FROM slot_requests WHERE file IS NOT NULL
UNION ALL SELECT 'cnc', seq, 'top', "top", NULL FROM cnc_requests WHERE "top" IS NOT NULL
UNION ALL SELECT 'cnc', seq, 'bottom', bottom, NULL FROM cnc_requests WHERE bottom IS NOT NULL
UNION ALL SELECT 'cnc', seq, 'leading', "leading", NULL FROM cnc_requests WHERE "leading" IS NOT NULL
"""

SCREEN_ATTACHMENTS_SQL = f"""
WITH u AS ({_UPLOADS_SQL}), e AS (SELECT *, {_ext_sql('upload.name')} AS ext FROM u)
SELECT kind, seq, part, ext AS extension,
  CASE
    WHEN kind = 'print' AND ext <> '.stl' THEN 'File type not allowed. Upload one of: .stl.'
    WHEN kind = 'print' AND coalesce(upload.size > 104857600, false) THEN 'Uploaded file is too large for this server.'
    WHEN kind = 'cnc' AND ext <> '.step' THEN 'File type not allowed. Upload one of: .step.'
    WHEN kind = 'cnc' AND coalesce(upload.size > 104857600, false) THEN 'File too large.'
    WHEN kind = 'slot' AND coalesce(upload.size > 104857600, false) THEN 'File too large.'
    WHEN kind = 'slot' AND coalesce(resource_type = 'laser_cutter', false) AND ext <> '.dxf'
      THEN 'Laser uploads must be .dxf files only'
    WHEN kind = 'slot' AND ext = '.3mf' AND NOT coalesce(starts_with(hex(upload.head), '504B'), false)
      THEN 'Uploaded .3mf file appears invalid (missing ZIP signature).'
  END AS error
FROM e
"""


def _resolve_part(kind: str, table: str, prefix: str, part: str) -> str:
    path, name, mime = f"{prefix}file_path", f"{prefix}file_original_name", f"{prefix}file_mime"
    prov = "coalesce(nullif(t.storage_provider, ''), 'local')"
    return f"""
SELECT '{kind}' AS kind, t.id, '{part}' AS part,
  CASE WHEN t.{path} IS NULL THEN 'none'
       WHEN EXISTS (SELECT 1 FROM file_inventory i WHERE i.area = 'root' AND i.file_path = t.{path}
                    AND i.storage_provider = {prov}) THEN 'present' ELSE 'missing' END AS state,
  CASE WHEN t.{path} IS NOT NULL THEN {_safe_name_sql(f"coalesce(nullif(t.{name}, ''), t.{path})")} END AS download_name,
  CASE WHEN t.{path} IS NOT NULL THEN coalesce(nullif(t.{mime}, ''), 'application/octet-stream') END AS mime
FROM {table} t"""


RESOLVE_ATTACHMENTS_SQL = "\nUNION ALL".join([
    _resolve_part("print", "bookings", "", "file"),
    _resolve_part("slot", "slot_bookings", "", "file"),
    *[_resolve_part("cnc", "cnc_bookings", f"{p}_", p) for p in ("top", "bottom", "leading")],
])
