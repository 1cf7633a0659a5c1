"""Mixing sources to target weights, by weighted sampling without replacement.

Each source gets a share of all words by its weight, up to a number of epochs.
Complete epochs take every document; what remains of the target is filled in
the order of exponential keys scaled by document quality. A histogram of the
keys tells in which narrow range a source's target is reached, so only that
range is sorted and every document then decides alone whether it is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookflow.llm.common import WORD, packed, stored, table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Ranges of keys that a source is counted in; one of them is sorted for each source.
RANGES = 65_536


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """From 0.05 to 1, less for texts full of markup symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>\x5B\x5D{}\\]")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(1 - 5 * F.coalesce(symbols, F.lit(0.0)), F.lit(0.05))


def sampling_key(weight: Column, *identity: Column) -> Column:
    """An exponential variate with rate ``weight``, the same in every run for the same row."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*identity), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / weight


def _range() -> Column:
    return F.floor((1 - F.exp(-F.col("key"))) * RANGES)


def targets(sized: DataFrame) -> DataFrame:
    """Words in each source and its target, from rows of source and size.

    The level to which weights are filled is the highest one reached as sources
    that hit their limit, least limit for its weight first, leave the rest to
    the others. All sorting is over one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(named) - 1) % len(WEIGHTS) + 1).cast("int"))
    full = Window.orderBy("fill", F.asc_nulls_last("source"))
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", MAX_EPOCHS * F.col("source_size"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def mixing_plan(keyed: DataFrame) -> DataFrame:
    """One row per source: its target, complete epochs, and up to which key documents are taken once more.

    ``keyed`` has source, size and key, and is read several times.
    """
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    goals = stored(
        targets(keyed).withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    keyed = keyed.withColumn("range", _range())
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counted = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    counted = counted.withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    last = (
        counted.alias("c").join(goals.alias("g"), same("c", "g")).filter("before <= rest")
        .groupBy("g.source").agg(F.max_by(F.struct("range", "before", "rest"), "range").alias("last"))
        .select("source", "last.*")
    )
    last = stored(last)
    within = Window.partitionBy("k.source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    upto = (
        keyed.alias("k").join(last.alias("l"), same("k", "l") & (F.col("k.range") == F.col("l.range")))
        .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .filter("middle <= rest")
        .groupBy("k.source").agg(F.max("key").alias("last_key"))
    )
    return stored(
        goals.alias("g").join(last.alias("l"), same("g", "l"), "left").join(upto.alias("u"), same("g", "u"), "left")
        .select("g.source", "source_size", "target", "epochs", F.col("range").alias("last_range"), "last_key")
    )


def with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``keyed`` rows with their source's plan and ``copies``, how often the mix takes them."""
    plan = plan.withColumnRenamed("source", "planned")
    again = (_range() < F.col("last_range")) | ((_range() == F.col("last_range")) & (F.col("key") <= F.col("last_key")))
    copies = F.col("epochs") + F.when(again, 1).otherwise(0)
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("planned"))).withColumn("copies", copies).drop("planned")


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it.

    ``docs`` needs doc_id, text and source. A null source is one of its own and
    comes last; a null text has no words; identical rows are taken alike; an
    empty table gives no rows.
    """
    rows = packed(docs)
    text = F.col("row.text")
    rows = rows.withColumns({"source": F.col("row.source"), "key": sampling_key(quality_weight(text), F.col("row.doc_id"), text)})
    plan = mixing_plan(stored(rows.select("source", "key", word_count(text).alias("size"))))
    taken = with_copies(rows, plan).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    text = F.col("text")
    docs = table(spark, tables_dir, "documents")
    keyed = stored(
        docs.select("doc_id", "source", word_count(text).alias("size"), sampling_key(quality_weight(text), F.col("doc_id"), text).alias("key"))
    )
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return with_copies(keyed, mixing_plan(keyed)).select("doc_id", "size", "source_size", "target", taken)
