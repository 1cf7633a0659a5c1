"""Small keyed tables: the settings key/value store and the printer dimension load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import ntz
from .ids import max_id, sequential_ids

# Seeded setting: the CNC operator-live flag starts off.
SEED_SETTINGS = [("cnc_live", "false")]


def upsert_settings(spark: SparkSession, changes: DataFrame, as_of: dt.datetime, seeds=SEED_SETTINGS) -> DataFrame:
    """Fold a change feed into a key/value table: the highest seq per key wins.

    Changes with a NULL value are ignored. Seeded keys with no change are
    added with ``as_of`` as their update time. The fold is a map-side
    combined ``max_by``, so a hot key never lands whole in one task, and
    applying the same feed twice gives the same table.
    """
    latest = (
        changes.filter(F.col("value").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct("value", "changed_at"), "seq").alias("w"))
        .select("key", F.col("w.value").alias("value"), F.col("w.changed_at").alias("updated_at"))
    )
    seed = spark.createDataFrame(seeds, "key string, value string").withColumn("updated_at", ntz(as_of))
    missing = seed.join(latest.select("key"), "key", "left_anti")
    return latest.unionByName(missing)


def load_printers(spark: SparkSession, printers: DataFrame, prefix: str, name: str, spec: str, n: int = 18) -> DataFrame:
    """Insert-if-absent load of labels prefix01..prefixNN; existing printers stay untouched."""
    incoming = spark.range(1, n + 1).select(
        F.col("id").alias("_n"), F.format_string("%s%02d", F.lit(prefix), F.col("id")).alias("label")
    )
    absent = incoming.join(printers.select("label"), "label", "left_anti")
    new = sequential_ids(absent, "_n", max_id(printers)).select(
        "id", F.lit(name).alias("name"), "label", F.lit(spec).alias("spec"), F.lit("available").alias("status")
    )
    return printers.select("id", "name", "label", "spec", "status").unionByName(new)


UPSERT_SETTINGS_SQL = """
WITH w AS (
  SELECT key, value, changed_at, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM setting_changes WHERE value IS NOT NULL
)
SELECT key, value, changed_at AS updated_at FROM w WHERE rn = 1
UNION ALL
SELECT 'cnc_live', 'false', TIMESTAMP '2025-07-07 00:00:00'
WHERE NOT EXISTS (SELECT 1 FROM w WHERE key = 'cnc_live')
"""
