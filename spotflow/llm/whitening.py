"""Whitening of embedding vectors with distributed block matrices.

Vectors are rounded to a grid, and each distinct one counts once for the mean and the
covariance. The centred rows are indexed into the blocks of a ``BlockMatrix``; every block is
multiplied with its own transpose, and the small products add up to the scatter matrix. Its
eigenvectors are found on the driver, where only ``width`` x ``width`` numbers ever arrive. A
product of block matrices then projects all rows.
"""

from __future__ import annotations

from decimal import Decimal
from operator import add

import numpy as np
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotflow.llm.texts import stored

#: Rows in one block of a matrix. The driver keeps one pair of numbers for each block.
BLOCK_ROWS = 1024


def _indexed(rows: DataFrame) -> DataFrame:
    """The rows with an ``index`` that fills blocks from one partition each, without a shuffle."""
    parts = F.lit(max(1, rows.rdd.getNumPartitions())).cast("long")
    place = F.monotonically_increasing_id()  # the partition in the upper bits, a count in the lower 33
    part, count = F.shiftright(place, 33), place.bitwiseAND((1 << 33) - 1)
    block = part + parts * F.floor(count / BLOCK_ROWS)
    return rows.withColumn("index", block * BLOCK_ROWS + count % BLOCK_ROWS)


def _blocks(rows: DataFrame, mean: Column, width: int) -> BlockMatrix:
    """The centred vectors ``x`` as one column of blocks."""
    centred = F.zip_with("x", mean, lambda value, middle: value - middle)
    vectors = rows.select("index", array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"))
    return matrix.toBlockMatrix(BLOCK_ROWS, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    All blocks of such a product belong to one cell, so ``multiply`` would send every row to
    one task. Multiplying each block where it lies sends only the small products.
    """

    def square(block) -> np.ndarray:
        values = block[1].toArray()
        return values.T @ values

    return matrix.blocks.map(square).treeReduce(add)


def whiten(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16,
    resolution: int = 64,
) -> DataFrame:
    """The vectors projected on their first principal components, each scaled to variance 1.

    Vectors are rounded down to multiples of ``1 / resolution`` and measured in those steps.
    Mean and covariance (divisor ``n``) are those of the ``n`` distinct vectors. Returns a row
    per input row and component: the id, ``component`` (from 1, by falling variance), ``n``,
    ``deviation`` (squared distance from the mean times ``n`` squared, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity, at most).

    Rows whose vector is null or holds a null, NaN or infinite entry are left out. A vector
    shorter than the longest is filled up with zeros. Repeated rows and ids stay, null ids too.
    Components without variance can't be scaled and are left out, so equal vectors or a single
    one give no rows, as does an empty table. Other columns are ignored.
    """
    finite = F.forall(vector_column, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    steps = F.transform(vector_column, lambda c: F.floor(c.cast("double") * resolution).cast("long"))
    kept = rows.where(F.col(vector_column).isNotNull() & finite).select(F.col(id_column).alias("id"), steps.alias("x"))
    kept = stored(_indexed(kept))
    width = kept.agg(F.max(F.size("x"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
    kept = kept.withColumn("x", F.concat("x", zeros))
    # hash aggregation needs no more than a group's first index, so copies end in their own task
    fit = stored(kept.groupBy("x").agg(F.min("index").alias("index")))
    n, *sums = fit.agg(F.count("*"), *(F.sum(F.get("x", F.lit(i))) for i in range(width))).first()

    basis = np.empty((width, 0))
    explained: list[float] = []
    error = 0.0
    if n and width:
        mean = F.lit([total / n for total in sums])
        centred = _blocks(fit, mean, width)
        values, vectors = np.linalg.eigh(_scatter(centred) / n)
        values, vectors = values[::-1], vectors[:, ::-1]
        rank = int((values > max(values[0], 0) * width * np.finfo(float).eps * 8).sum())
        chosen = min(components, rank)
        basis = vectors[:, :chosen] / np.sqrt(values[:chosen])
        explained = (values[:chosen] / values.sum()).tolist()
    names = f"{id_column} {kept.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0)"
    if not explained:
        return rows.sparkSession.createDataFrame([], f"{names}, whitened double, explained double, identity_error double")

    chosen = len(explained)
    whitening = Matrices.dense(width, chosen, basis.ravel(order="F").tolist())
    whitening = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((0, 0), whitening)], 1), width, chosen)
    error = float(np.abs(_scatter(centred.multiply(whitening)) / n - np.eye(chosen)).max())
    projected = _blocks(kept, mean, width).multiply(whitening).toIndexedRowMatrix().rows
    projected = projected.map(lambda row: (row.index, row.vector.toArray().tolist())).toDF("index long, y array<double>")

    # sum of (n * x - S)^2, multiplied out, so that only three terms need wide decimals
    squares = F.aggregate("x", F.lit(0).cast("long"), lambda total, value: total + value * value)
    products = F.zip_with("x", F.lit(sums), lambda value, total: value * total)
    products = F.aggregate(products, F.lit(0).cast("long"), lambda total, value: total + value)
    deviation = (
        squares.cast("decimal(20,0)") * F.lit(Decimal(n * n))
        - products.cast("decimal(20,0)") * F.lit(Decimal(2 * n))
        + F.lit(Decimal(sum(total * total for total in sums)))
    )
    measured = kept.select("index", "id", deviation.cast("decimal(38,0)").alias("deviation"))
    each = F.posexplode(F.arrays_zip("y", F.lit(explained).alias("share"))).alias("place", "found")
    return measured.join(projected, "index").select("id", "deviation", each).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("found.y").alias("whitened"),
        F.col("found.share").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
