"""As-of lookups: for each left row, the nearest right row of the same key before or after it.

Spark has no as-of join. A window over each key would put a hot key (a busy
printer, a much-commanded job) into one task, so the lookup is two-level:

1. inside fixed-width buckets of the ordering column, a window over
   (key, bucket) finds the nearest right row in the same bucket; a bucket holds
   at most ``bucket_width`` distinct positions, which bounds that window;
2. rows with no answer in their own bucket take the nearest right row of the
   nearest later (or earlier) bucket, from a per-(key, bucket) table of
   minima (or maxima) with one row per non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_pos: str,
    right_pos: str,
    payload: list[str],
    out: str,
    direction: str = "next",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add struct column ``out`` = (pos, *payload) of the nearest right row.

    ``direction='next'``: the right row with the smallest position strictly
    greater than the left position; ``'prev'``: the largest strictly smaller.
    Positions are longs; NULL left positions get NULL. Left rows are kept as
    they are (one output row per left row) and travel through the bucket
    window themselves, so no join back to the left side is needed.
    """
    sign = 1 if direction == "next" else -1
    bucket = F.floor(F.col("_p") / F.lit(bucket_width)).cast("long")
    lcols = left.columns
    lt = left.withColumn("_p", F.col(left_pos).cast("long") * F.lit(sign)).withColumn("_b", bucket)
    rt = right.select(
        *[F.col(k) for k in keys], (F.col(right_pos).cast("long") * F.lit(sign)).alias("_p"),
        F.struct(F.col(right_pos).cast("long").alias("pos"), *[F.col(c) for c in payload]).alias("_v"),
    ).filter(F.col("_p").isNotNull()).withColumn("_b", bucket)
    vtype = rt.schema["_v"].dataType
    row_type = lt.select(F.struct(*lcols).alias("_row")).schema["_row"].dataType

    # 1. left rows travel through one window per (key, bucket); right rows sort first at equal positions
    lside = lt.select(*keys, "_b", "_p", F.lit(1).alias("_tag"), F.struct(*lcols).alias("_row"),
                      F.lit(None).cast(vtype).alias("_v"))
    rside = rt.select(*keys, "_b", "_p", F.lit(0).alias("_tag"), F.lit(None).cast(row_type).alias("_row"), "_v")
    w = Window.partitionBy(*keys, "_b").orderBy("_p", "_tag").rowsBetween(1, Window.unboundedFollowing)
    near = (
        lside.unionByName(rside)
        .withColumn("_near", F.first("_v", ignorenulls=True).over(w))
        .filter(F.col("_tag") == 1)
        .select(*keys, "_b", "_row", "_near")
    )

    # 2. nearest right row of a later bucket, from one row per (key, bucket)
    firsts = rt.groupBy(*keys, "_b").agg(F.min_by("_v", "_p").alias("_bv"))
    buckets = lt.filter(F.col("_p").isNotNull()).select(*keys, "_b").distinct().join(firsts, [*keys, "_b"], "full")
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    later = buckets.withColumn("_later", F.first("_bv", ignorenulls=True).over(wb)).select(*keys, "_b", "_later")

    # NULL positions fall in a NULL bucket and find nothing
    joined = near.join(later, [near[k].eqNullSafe(later[k]) for k in keys] + [near["_b"] == later["_b"]], "left")
    hit = F.when(F.col("_row")[left_pos].isNotNull(), F.coalesce(F.col("_near"), F.col("_later")))
    return joined.select(*[F.col("_row")[c].alias(c) for c in lcols], hit.alias(out))
