"""Exact copies, found by splitting texts on successive runs of bytes.

A most-significant-digit radix partition: all texts start in one group. Each
step takes the next run of bytes of every text and splits the groups by it.
A text is done when it is alone, or when its group has no bytes left: its
members then agree in every byte. Only texts with company go on, without the
bytes already compared, and the runs grow, so that long texts take few steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.llm.common import stored, table

#: Bytes compared in each step; the last number serves all later steps.
WIDTHS = [64, 1 << 10, 1 << 14, 1 << 18, 1 << 20]
#: So many of the largest groups of a step are looked up in every task instead of sending their texts to one.
#: What is broadcast is at most this number times the last of WIDTHS.
LARGEST = 50


def one_spaced(text: Column) -> Column:
    """Runs of ASCII white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def split(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with the group that shares their next ``width`` bytes, its size, and the bytes left if it has to go on."""
    rows = rows.withColumn("run", F.substring("rest", 1, width)).withColumn("full", F.octet_length("rest") >= width)
    groups = stored(rows.groupBy("group", "run").agg(F.min("me").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    large = groups.orderBy(F.desc("n"), "first").limit(LARGEST).select("group", "run", F.struct("first", "n").alias("large"))
    rows = rows.join(F.broadcast(large), ["group", "run"], "left")
    # rows found there need no second look: they get lanes without any group, spread over all tasks
    known = F.col("large").isNotNull()
    rows = rows.withColumn("lane", F.when(known, F.pmod(F.xxhash64("me"), F.lit(1 << 30))).otherwise(-1))
    rows = rows.withColumn("run", F.when(known, F.lit(b"")).otherwise(F.col("run")))
    rows = rows.join(groups.withColumn("lane", F.lit(-1).cast("long")), ["lane", "group", "run"], "left")
    size = F.coalesce("large.n", "n", F.lit(1))
    rest = F.when((size > 1) & F.col("full"), F.substring("rest", width + 1, 2**31 - 1))
    return rows.select("me", F.coalesce("large.first", "first", "me").alias("group"), size.alias("size"), rest.alias("rest"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` the smallest doc_id with an equal text: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are so with every run of ASCII white space as
    one space. Null texts count as empty, and all empty texts are equal. Of
    equal texts the one with the smallest doc_id is kept, and one without a
    doc_id only if none has any. Rows that repeat a doc_id and its text are
    one document: all of them count, and all are kept or none. An empty table
    gives no rows.
    """
    text = one_spaced(F.col("text"))
    # texts are compared byte by byte; the digest is for the reader, and tells apart texts that share a doc_id
    me = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.sha2(text, 256).alias("sha256"))
    rows = docs.select(me.alias("me"), F.encode(text, "UTF-8").alias("rest"))
    nobody = F.lit(None).cast(docs.schema["doc_id"].dataType)
    rows = rows.withColumn("group", F.struct(F.lit(False).alias("no_id"), nobody.alias("id"), F.lit("").alias("sha256")))
    steps = []
    while not steps or not rows.isEmpty():
        steps.append(stored(split(rows, WIDTHS[min(len(steps), len(WIDTHS) - 1)])))
        rows = steps[-1].filter("rest is not null").drop("size")
    done = reduce(DataFrame.unionByName, steps).filter("rest is null")
    return done.select(
        F.col("me.id").alias("doc_id"),
        F.col("group.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("me") == F.col("group")).alias("kept"),
        F.col("me.sha256").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(table(spark, tables_dir, "documents"))
