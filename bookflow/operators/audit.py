"""Constraint audit: every row that breaks a key, uniqueness, reference or not-null rule.

Duplicate detection counts per key with a map-side-combined aggregation and
then semi-joins the offending keys back, so each offending row is listed
without collecting any group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Required (NOT NULL) columns per table.
NOT_NULL: dict[str, list[str]] = {
    "printers": ["name", "label", "spec", "status"],
    "bookings": ["course_stream", "timetable_stream", "team", "project", "material", "duration",
                 "storage_provider", "status"],
    "slot_bookings": ["resource_type", "slot_date", "slot_minute", "course_stream", "timetable_stream", "team",
                      "storage_provider", "status"],
    "cnc_bookings": ["course_stream", "timetable_stream", "team", "project", "storage_provider", "status",
                     "is_legacy"],
}


def _rows(df: DataFrame, table: str, rule: str, detail: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
        F.col("id").cast("long").alias("id"),
    )


def _shared(df: DataFrame, keys: list[Column | str], table: str, rule: str) -> DataFrame:
    """Every row whose (non-NULL) key is shared with another row."""
    named = df.select("id", *[(F.col(k) if isinstance(k, str) else k).alias(f"_k{i}") for i, k in enumerate(keys)])
    kcols = [f"_k{i}" for i in range(len(keys))]
    dup = (
        named.dropna(subset=kcols).groupBy(*kcols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    )
    return _rows(named.join(dup, kcols, "left_semi"), table, rule)


def audit_constraints(printers: DataFrame, bookings: DataFrame, slots: DataFrame, cnc: DataFrame) -> DataFrame:
    tables = {"printers": printers, "bookings": bookings, "slot_bookings": slots, "cnc_bookings": cnc}
    parts: list[DataFrame] = []
    for name, df in tables.items():
        # one pass per table for the row-local rules: a NULL id, and each NULL required column
        checks = [F.when(F.col("id").isNull(), F.struct(F.lit("primary_key").alias("rule"),
                                                          F.lit(None).cast("string").alias("detail")))]
        checks += [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("detail")))
                   for c in NOT_NULL[name]]
        local = df.select("id", F.explode(F.array_compact(F.array(*checks))).alias("_c"))
        parts.append(local.select(
            F.lit(name).alias("table_name"), F.col("_c.rule").alias("rule"), F.col("_c.detail").alias("detail"),
            F.col("id").cast("long").alias("id"),
        ))
        parts.append(_shared(df, ["id"], name, "primary_key"))
    parts.append(_shared(printers, ["label"], "printers", "unique_label"))
    known = printers.select(F.col("id").alias("_pid"))
    orphans = bookings.filter(F.col("printer_id").isNotNull()).join(
        known, F.col("printer_id") == F.col("_pid"), "left_anti"
    )
    parts.append(_rows(orphans, "bookings", "printer_fk"))
    parts.append(
        _shared(slots.filter(F.col("status") == "booked"), ["resource_type", "slot_date", "slot_minute"],
                "slot_bookings", "booked_slot_unique")
    )
    parts.append(_shared(cnc, ["source_slot_booking_id"], "cnc_bookings", "source_unique"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _nn_sql(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}', 'not_null', '{c}', id FROM {table} WHERE {c} IS NULL" for c in NOT_NULL[table]
    )


def _pk_sql(table: str) -> str:
    return (
        f"SELECT '{table}', 'primary_key', NULL, id FROM {table} WHERE id IS NULL\n"
        f"UNION ALL SELECT '{table}', 'primary_key', NULL, id FROM {table} "
        f"WHERE id IN (SELECT id FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
    )


AUDIT_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [_pk_sql(t) for t in NOT_NULL] + [_nn_sql(t) for t in NOT_NULL] + [
        "SELECT 'printers', 'unique_label', NULL, id FROM printers WHERE label IN "
        "(SELECT label FROM printers WHERE label IS NOT NULL GROUP BY label HAVING count(*) > 1)",
        "SELECT 'bookings', 'printer_fk', NULL, id FROM bookings b WHERE printer_id IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM printers p WHERE p.id = b.printer_id)",
        "SELECT 'slot_bookings', 'booked_slot_unique', NULL, id FROM slot_bookings s WHERE status = 'booked' "
        "AND (resource_type, slot_date, slot_minute) IN (SELECT (resource_type, slot_date, slot_minute) "
        "FROM slot_bookings WHERE status = 'booked' AND resource_type IS NOT NULL AND slot_date IS NOT NULL "
        "AND slot_minute IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
        "SELECT 'cnc_bookings', 'source_unique', NULL, id FROM cnc_bookings WHERE source_slot_booking_id IN "
        "(SELECT source_slot_booking_id FROM cnc_bookings WHERE source_slot_booking_id IS NOT NULL "
        "GROUP BY 1 HAVING count(*) > 1)",
    ]
)
