"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookflow.session import checkpoint_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read back.

    Later steps reread the files, so neither a second use nor a lost executor
    repeats the work, and the files are compressed, unlike those of
    ``checkpoint()``. They stay until the checkpoint folder is cleared.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored, with a column ``name`` that counts its rows from 0 without a gap, partition after partition."""
    rows = stored(df.withColumn(name, F.monotonically_increasing_id()))
    partition = F.shiftright(name, 33)
    sizes = rows.groupBy(partition.alias("partition")).count()  # one row per partition
    before = F.coalesce(F.sum("count").over(Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("partition", before.alias("before"))
    at = F.col("before") + F.col(name).bitwiseAND(2**33 - 1)
    return rows.join(F.broadcast(sizes), partition == sizes["partition"]).withColumn(name, at).drop("partition", "before")


def packed(df: DataFrame) -> DataFrame:
    """All columns of ``df`` in one struct ``row``, so that added columns can't clash with them."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas; spans are sorted structs (start, rank, kind, end)."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def chunked(items: Column, size: int = 256) -> Column:
    """An array as an array of arrays. Folds that append to an array copy it each time; over chunks that stays cheap."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / size).cast("int")), lambda k: F.slice(items, k * size + 1, size))
    return F.when(F.size(items) <= size, F.array(items)).otherwise(F.slice(chunks, F.lit(1), F.ceil(F.size(items) / size).cast("int")))


def _appended(numbers: Column, first: Column) -> Column:
    return F.aggregate(numbers, F.array(first), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def sums_before(chunks: Column) -> Column:
    """For every number in chunks of an array the sum of all numbers before it."""
    total = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, x: a + x))
    pairs = F.arrays_zip(chunks.alias("chunk"), F.slice(_appended(total, F.lit(0)), F.lit(1), F.size(chunks)).alias("first"))
    return F.flatten(F.transform(pairs, lambda p: F.slice(_appended(p["chunk"], p["first"]), F.lit(1), F.size(p["chunk"]))))


class Remembered(dict):
    """``work(key)`` for every key that is looked up, remembered for those in frequent use.

    When ``most`` keys are held, they become the older half; what is not looked
    up again before the next time is forgotten.
    """

    def __init__(self, work: Callable[[str], bytes], most: int):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.work(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found
