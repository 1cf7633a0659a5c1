"""Mixing: targets by plain filling, amounts near them, stable reruns."""

from bookflow.llm.mixing import MAX_EPOCHS, WEIGHTS, mix, mixing_plan, sampling_key, targets, with_copies
from pyspark.sql import functions as F


def filled(sizes):
    """Targets of sizes in the order of names, by resharing the excess until nothing is left."""
    weights = {i: WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))}
    goal, open_ = {}, set(weights)
    while open_:
        left = sum(sizes) - sum(goal.values())
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        full = {i for i in open_ if share[i] > MAX_EPOCHS * sizes[i]}
        if not full:
            return [{**goal, **share}[i] for i in range(len(sizes))]
        goal |= {i: MAX_EPOCHS * sizes[i] for i in full}
        open_ -= full
    return [goal[i] for i in range(len(sizes))]


def test_targets(spark):
    for sizes in ([10, 1000, 10, 400, 5], [1, 1, 1], [7], [3, 0, 900, 2], [0, 0]):
        names = [*"éAZaz"][: len(sizes) - 1]
        rows = [*zip(sorted(names), sizes), (None, sizes[-1])]
        found = {r["source"]: r["target"] for r in targets(spark.createDataFrame(rows, "source string, size long")).collect()}
        for name, goal in zip([*sorted(names), None], filled(sizes)):
            assert abs((found[name] or 0) - goal) < 1e-6


def test_amounts_and_reruns(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 > 0, F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        (F.col("id") % 50).alias("size"),
    )
    keyed = docs.withColumn("key", sampling_key(F.lit(1.0), F.col("doc_id")))
    taken = lambda df: with_copies(df, mixing_plan(df)).withColumn("taken", F.col("copies") * F.col("size"))
    first = taken(keyed)
    for row in first.groupBy("source", "target", "source_size").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(row["taken"] - row["target"]) <= 25 and row["most"] <= MAX_EPOCHS
    again = taken(keyed.repartition(7))
    assert sorted(map(tuple, first.select("doc_id", "taken").collect())) == sorted(map(tuple, again.select("doc_id", "taken").collect()))


def test_odd_rows(spark):
    rows = [(1, "a b c", None, 5), (1, "a b c", None, 5), (2, None, "x", 5), (None, "", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mix(docs)
    assert mixed.columns == docs.columns and mixed.filter("doc_id = 1").count() == 2
    assert mix(docs.limit(0)).count() == 0
