"""Whitening of vectors with Spark's distributed block matrices.

Centred rows form a tall matrix in blocks. Its transpose times itself is the scatter, a small
square matrix whose eigenvectors one machine finds. The tall matrix times the eigenvectors,
each divided by the spread along it, gives rows without correlation and of equal spread.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.storage import stored, table

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
#: Entries from here on are taken for damage: their exact squares could outgrow any column type.
TOO_LARGE = 1e6
#: Entries of a block of rows, 4 MB as doubles.
BLOCK_ENTRIES = 1 << 19
#: Blocks multiplied in one task.
BLOCKS_AT_ONCE = 16
#: Eigenvalues below this share of the largest are rounding errors.
LEAST_SHARE = 1e-12


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries as integers in steps of 1/1024, of vectors without missing or damaged entries."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("bigint") + SHIFT)
    return rows.filter(F.coalesce(finite & (F.size(vector) > 0), F.lit(False))).select("vec_id", steps.alias("x"))


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``row``, from 0 without gaps; ``rows`` is written first, so that numbers stay."""
    placed = stored(rows.withColumn("place", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("place", 33).alias("part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("n"))  # a row per written partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "starts")
    return (placed.withColumn("part", part).join(starts, "part")
            .withColumn("row", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "before", "place"))


def column_sums(rows: DataFrame, dimensions: int) -> list[int]:
    """The exact sum of each entry of ``x``."""
    sums = rows.select(*[F.sum(F.col("x")[i].cast("decimal(20,0)")).alias(str(i)) for i in range(dimensions)]).first()
    return [int(s) for s in sums]


def block_matrix(rows: DataFrame, values: Column, n: int, width: int) -> BlockMatrix:
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(max(1, BLOCK_ENTRIES // width), width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix, added up from products of a few blocks each.

    Python's own ``multiply`` doesn't pass on the number of splits, without which one task
    would get all blocks.
    """
    splits = -(-matrix.numRowBlocks // BLOCKS_AT_ONCE)
    flipped = matrix.transpose()
    product = flipped._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, flipped.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


@dataclass
class Whitening:
    """Unit eigenvectors of the covariance as columns, with their eigenvalues in falling order."""

    vectors: np.ndarray
    values: np.ndarray
    total: float

    def weights(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)


def fit_whitening(scattered: np.ndarray, n: int, components: int = COMPONENTS) -> Whitening:
    values, vectors = np.linalg.eigh(scattered / n)
    order = np.argsort(-values)[:components]
    order = order[values[order] > LEAST_SHARE * max(values.max(), 0)]
    return Whitening(vectors[:, order], values[order], float(np.trace(scattered / n)))


RESULT = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whitened(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project vectors on the directions they vary most in, with a spread of 1 along each.

    Takes ``vec_id`` and an array column of numbers; other columns are ignored. Returns a row for
    each vector and component, from 1: ``n`` vectors used, ``deviation`` (n squared times the squared
    distance from the mean, exact), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the result's covariance is off the identity at
    most). Null and empty vectors and those with null, non-finite or huge entries (a million or
    more) are left out.
    Repeated rows count as often as they occur. Directions without any variance give no row, so
    an empty table, a single vector and equal vectors give an empty result. Vectors of
    different lengths are refused.
    """
    spark = rows.sparkSession
    usable = stored(numbered(usable_vectors(rows, vector)), "numbered")
    n, shortest, dimensions = usable.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return spark.createDataFrame([], RESULT)
    if shortest != dimensions:
        raise ValueError(f"vectors have {shortest} to {dimensions} entries")
    sums = column_sums(usable, dimensions)
    # n * x - sum is exact, and so small that dividing it loses nothing that matters
    apart = F.transform(F.arrays_zip("x", F.lit(sums).alias("s")), lambda v: F.lit(n) * v["x"] - v["s"])
    matrix = block_matrix(usable, F.transform(apart, lambda d: d / F.lit(float(n))), n, dimensions)
    fitted = fit_whitening(scatter(matrix), n, components)
    width = len(fitted.values)
    if not width:
        return spark.createDataFrame([], RESULT)
    weights = Matrices.dense(dimensions, width, fitted.weights().ravel(order="F"))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), weights)]), dimensions, width))
    found = stored(projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("row bigint, y array<double>"), "projected")
    error = float(np.abs(scatter(block_matrix(found, F.col("y"), n, width)) / n - np.eye(width)).max())
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    explained = F.lit((fitted.values / fitted.total).tolist())
    return (usable.select("row", "vec_id", squares.alias("deviation")).join(found, "row")
            .select("vec_id", "deviation", F.posexplode("y").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """The embeddings along their first eight components; a deviation too large for a long is null."""
    return whitened(table(spark, tables_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
