"""Exact search for the highest inner products, with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, and sorted
runs of them (annuli) are stored as blocks. One more component makes all stored
vectors equally long, so that the highest inner product is the least distance
and the triangle inequality bounds what an annulus can hold. Each block of
queries first reads the annulus nearest to it, then only those annuli whose
bound reaches a query's lowest score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookflow.llm.common import stored, table

#: Pivots are vectors picked by hash; their number is a parameter, not a share of the data.
PIVOTS = 32
BLOCK_ROWS = 1024
NONE = -(2**62)  # a score below all others
BLOCKS = "block string, pivot int, near double, far double, longest double, ids binary, vectors binary, low array<double>, high array<double>"
HITS = "query_id long, vec_id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that have an id and only finite components."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones are filled with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is faster and exact while sums stay below 2**53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2**53 else a @ b.T


def distances(rows: np.ndarray, extra: np.ndarray, pivots: np.ndarray, pivot_extra: np.ndarray) -> np.ndarray:
    """Distances to the pivots with the additional component."""
    a, b = np.column_stack([rows, extra]).astype(float), np.column_stack([pivots, pivot_extra]).astype(float)
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class Pivots:
    def __init__(self, rows: np.ndarray, longest: float):
        self.rows, self.longest = rows, longest  # longest: the greatest squared length of any vector

    def extra(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (rows.astype(float) ** 2).sum(1), 0))

    def stored_at(self, rows: np.ndarray) -> np.ndarray:
        return distances(rows, self.extra(rows), self.rows, self.extra(self.rows))

    def asked_at(self, rows: np.ndarray) -> np.ndarray:
        return distances(rows, np.zeros(len(rows)), self.rows, self.extra(self.rows))


def index(vectors: DataFrame, pivots: Pivots, queries: bool) -> DataFrame:
    """Blocks of up to BLOCK_ROWS vectors with the same nearest pivot and similar distances to it.

    Ids take part in the order, so that many equal vectors spread over blocks and tasks.
    """
    width = pivots.rows.shape[1]

    def keyed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            away = (pivots.asked_at if queries else pivots.stored_at)(matrix(part["vector"], width))
            yield part.assign(pivot=away.argmin(1).astype("int32"), distance=away.min(1))

    def blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for (pivot, _), rows in part.groupby(["pivot", np.arange(len(part)) // BLOCK_ROWS]):
                ids, vectors = rows["vec_id"].to_numpy(np.int64), matrix(rows["vector"], width)
                away = pivots.asked_at(vectors) if queries else np.zeros((1, 0))
                yield pd.DataFrame(
                    {
                        "block": [f"{pivot}:{ids[0]}:{len(ids)}"],
                        "pivot": [pivot],
                        "near": [rows["distance"].min()],
                        "far": [rows["distance"].max()],
                        "longest": [(vectors.astype(float) ** 2).sum(1).max()],
                        "ids": [ids.tobytes()],
                        "vectors": [vectors.tobytes()],
                        "low": [away.min(0)],
                        "high": [away.max(0)],
                    }
                )

    rows = vectors.mapInPandas(keyed, "vec_id long, vector array<long>, pivot int, distance double")
    order = ["pivot", "distance", "vec_id"]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(blocks, BLOCKS))


def scored(k: int, width: int):
    """Scores each pair of blocks: the k best of every query that reach its ``least`` score so far."""

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                asked, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                queries, vectors = (np.frombuffer(x, np.int64).reshape(-1, width) for x in (row.query_vectors, row.vectors))
                scores = products(queries, vectors)
                scores[asked[:, None] == ids] = NONE
                least = np.full(len(asked), NONE + 1) if row.least is None else np.asarray(row.least, np.int64)
                if len(ids) > k:
                    least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
                q, v = np.nonzero(scores >= np.maximum(least, NONE + 1)[:, None])
                order = np.lexsort((ids[v], -scores[q, v], q))
                q, v = q[order], v[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                q, v = q[rank < k], v[rank < k]
                yield pd.DataFrame({"query_id": asked[q], "vec_id": ids[v], "score": scores[q, v]})

    return score


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query with all vectors but its own: query_id, rank, vec_id, score.

    Both tables have vec_id and vector, an array of whole numbers. Ties go to
    the smaller vec_id. Rows without an id, without a vector or with a null or
    non-finite component take no part; shorter vectors count as filled up with
    zeros; rows that repeat a vec_id are candidates of their own, yet not for a
    query of that id. Without queries or candidates there are no rows.
    """
    vectors, queries = (usable(df.select("vec_id", "vector")) for df in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    limits = vectors.unionByName(queries).agg(F.max(square).alias("longest"), F.max(F.size("vector")).alias("width")).first()
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    width = max(limits["width"] or 1, 1)
    rows = matrix(pd.Series([row["vector"] for row in picked]), width) if picked else np.zeros((1, width), np.int64)
    pivots = Pivots(rows, limits["longest"] or 0.0)
    blocks = index(vectors, pivots, queries=False)
    asked = index(queries, pivots, queries=True)
    asked = asked.withColumnsRenamed({"block": "query_block", "ids": "query_ids", "vectors": "query_vectors"})

    meta = blocks.select("block", "pivot", "near", "far")
    apart = F.abs((F.col("near") + F.col("far")) / 2 - (F.col("query_near") + F.col("query_far")) / 2)
    wanted = asked.select("query_block", F.posexplode(F.arrays_zip("low", "high")).alias("pivot", "away"), "longest").select(
        "query_block", "pivot", F.col("away.low").alias("query_near"), F.col("away.high").alias("query_far"), "longest"
    )
    reached = wanted.join(meta, "pivot")
    first = reached.groupBy("query_block").agg(F.min_by("block", F.struct(apart, "block")).alias("block"))

    def read(pairs: DataFrame) -> DataFrame:
        bodies = asked.select("query_block", "query_ids", "query_vectors")
        columns = ["query_ids", "query_vectors", "ids", "vectors", "least"]
        found = pairs.join(bodies, "query_block").join(blocks.select("block", "ids", "vectors"), "block")
        return found.select(*columns).mapInPandas(scored(k, width), HITS)

    start = stored(first.withColumn("least", F.lit(None).cast("array<long>")))
    hits = stored(read(start))

    # the k-th score so far of each query, in the order of its block
    kth = hits.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(NONE + 1)).alias("least"))

    def members(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for block, ids in zip(part["query_block"], part["query_ids"]):
                ids = np.frombuffer(ids, np.int64)
                yield pd.DataFrame({"query_block": block, "at": np.arange(len(ids)), "query_id": ids})

    listed = asked.select("query_block", "query_ids").mapInPandas(members, "query_block string, at long, query_id long")
    least = (
        listed.join(kth, "query_id", "left")
        .groupBy("query_block")
        .agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("least", F.lit(NONE + 1)).alias("least")))).alias("all"))
        .select("query_block", F.transform("all", lambda x: x["least"]).alias("least"))
    )
    gap = F.greatest(F.lit(0.0), F.col("query_near") - F.col("far"), F.col("near") - F.col("query_far"))
    bound = (F.col("longest") + F.lit(pivots.longest) - gap * gap) / 2
    rest = (
        reached.join(least, "query_block")
        .filter(bound * (1 + 1e-9) + 1 >= F.array_min("least"))
        .join(start.select("query_block", "block"), ["query_block", "block"], "left_anti")
        .select("query_block", "block", "least")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.unionByName(read(rest))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by whole-number inner product."""
    table_rows = table(spark, tables_dir, "embeddings")
    whole = usable(table_rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))).select(
        "vec_id", F.transform("vector", lambda x: F.floor(64 * x)).alias("vector")
    )
    return nearest(whole, whole.filter("vec_id % 20 = 0"), 20)
