"""Whitening of vectors with MLlib block matrices.

Centred rows become a distributed block matrix. Its product with its own
transpose is the scatter matrix, which is as wide as one vector and is taken
apart on the driver; a second product projects all rows on its strongest
directions, each scaled to variance 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.llm.common import numbered, stored, table

BLOCK = 1024  # rows and columns of a block
BLOCKS_PER_TASK = 16
#: Directions with less than this share of the strongest one's variance are rounding errors.
NEGLIGIBLE = 1e-12


class Fit(NamedTuple):
    """What the vectors show: their number, sums per dimension, all variance, and that of each direction, falling."""

    n: int
    sums: list
    total: float
    variances: np.ndarray
    identity_error: float  # how far the covariance of the whitened rows is from the identity


def block_matrix(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """Rows (at, vector), counted from 0, as blocks."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(F.col("at").cast("long"), array_to_vector("vector").alias("vector")), "vector")
    # products read their blocks several times
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK, BLOCK).persist(StorageLevel.DISK_ONLY)


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The sum of the outer products of all rows with themselves."""
    # the inner dimension is split over tasks, an option that only the JVM method has
    splits = max(1, rows.numRowBlocks // BLOCKS_PER_TASK)
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int) -> tuple[DataFrame, Fit]:
    """Every row of ``vectors`` (vec_id, vector) with ``whitened``, its values on the strongest directions, and the fit.

    Rows whose vector is null or holds null or non-finite entries are left
    out; shorter vectors are filled up with zeros. Rows that repeat a vec_id
    count and are returned each by itself. There are fewer values than
    ``components`` where the vectors vary in fewer directions, and none where
    all are equal. No vectors give no rows.
    """
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", "vector").filter(F.coalesce(finite, F.lit(False)))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    empty = rows.withColumn("whitened", F.lit(None).cast("array<double>")).limit(0)
    if not width:
        return empty, Fit(n, [], 0.0, np.zeros(0), 0.0)
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.greatest(F.lit(0), width - F.size("vector"))))
    rows = numbered(rows.withColumn("vector", filled), "at")
    sums = [x for _, x in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()]

    means = F.lit([float(x) / n for x in sums])
    centred = block_matrix(rows.select("at", F.zip_with("vector", means, lambda x, mean: x - mean).alias("vector")), n, width)
    variances, directions = np.linalg.eigh(scatter(centred) / n)
    total, order = float(variances.sum()), np.argsort(-variances)[:components]
    order = order[variances[order] > max(variances.max() * NEGLIGIBLE, 0)]
    if not len(order):
        return empty, Fit(n, sums, total, np.zeros(0), 0.0)
    scaled = directions[:, order] / np.sqrt(variances[order])
    projection = vectors.sparkSession.range(1).select(F.posexplode(F.lit(scaled.tolist())).alias("at", "vector"))
    product = centred.multiply(block_matrix(projection, width, len(order))).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model).toDF("at", "vector")
    projected = stored(projected.select("at", vector_to_array("vector").alias("vector")))
    covariance = scatter(block_matrix(projected, n, len(order))) / n
    fit = Fit(n, sums, total, variances[order], float(np.abs(covariance - np.eye(len(order))).max()))
    return rows.join(projected.withColumnRenamed("vector", "whitened"), "at").drop("at"), fit


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, in whole numbers, on their eight strongest directions: one row per embedding and direction.

    ``deviation`` is null where it does not fit a long.
    """
    x = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(1024 * c) + 100_000)
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", F.when(finite, x).alias("vector"))
    rows, fit = whiten(vectors, 8)

    def square(x):
        return x.cast("decimal(19,0)") * x.cast("decimal(19,0)")

    away = F.zip_with("vector", F.lit(fit.sums or [0]), lambda x, total: fit.n * x - total)
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda sums, x: (sums + square(x)).cast("decimal(38,0)"))
    explained = F.lit([float(v) / fit.total for v in fit.variances] or [0.0])
    return rows.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
