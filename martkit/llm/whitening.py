"""Whitening of embeddings with MLlib's distributed block matrices.

Vectors are centred exactly, indexed and cut into blocks of rows. The blocks'
transpose times the blocks gives the scatter matrix, which has only one row
and column per dimension, so its eigenvectors are found locally. A second
product, of the blocks and the whitening matrix, projects every row.

Each distinct vector counts once in the fit, however many rows repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.work import ROW, indexed, stored

#: Values in one block of rows: 512 KB as doubles.
BLOCK_VALUES = 1 << 16
#: Components with a smaller share of the largest variance are rounding errors of constant directions.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What a fit found: ``components`` are columns, numbered by falling variance."""

    n: int
    sums: list
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector.cast("array<double>"), finite), F.lit(False))


def _centred(n: int, sums: list):
    """``vector - sums / n``; the difference of integers is exact before it is divided."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            vectors = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(sums))
            off = (vectors * n - np.array(sums)) / n
            yield pa.RecordBatch.from_arrays(
                [batch.column("index"), pa.array(list(off), pa.list_(pa.float64()))], ["index", "vector"])
    return run


def _blocks(indexes: DataFrame, size: int, n: int, sums: list) -> BlockMatrix:
    """The centred ``vector`` of each of ``size`` rows, at its ``index``."""
    centred = stored(indexes.select("index", "vector").mapInArrow(_centred(n, sums), "index long, vector array<double>"))
    rows = MLUtils.convertVectorColumnsFromML(centred.select("index", array_to_vector("vector").alias("vector")), "vector")
    height = max(1, BLOCK_VALUES // len(sums))
    # A product reads its blocks several times.
    return IndexedRowMatrix(rows, size, len(sums)).toBlockMatrix(height, len(sums)).persist(StorageLevel.MEMORY_AND_DISK)


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """``blocks`` transposed times ``blocks``, summed up in as many tasks as there are blocks of rows.

    MLlib takes the number of tasks for the common dimension only on its JVM side.
    """
    tasks = -(-blocks.numRows() // blocks.rowsPerBlock)
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _projected(spark: SparkSession, blocks: BlockMatrix, matrix: np.ndarray) -> BlockMatrix:
    """``blocks`` times a small matrix, which every task gets whole."""
    local = Matrices.dense(*matrix.shape, matrix.T.ravel().tolist())
    return blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), *matrix.shape))


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of ``vector`` (an array of numbers, all of one length), up to so many components.

    Integers are centred without rounding. None without vectors, or if all are equal.
    """
    distinct = indexed(vectors.select("vector").distinct())
    n = distinct.count()
    per_place = distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("s"))
    sums = [r.s for r in per_place.orderBy("pos").collect()]  # one number per dimension
    if n < 2 or not sums:
        return None
    blocks = _blocks(distinct, n, n, sums)
    variances, directions = np.linalg.eigh(_scatter(blocks) / n)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > max(variances.max(), 0) * LEAST_VARIANCE][:components]
    if not len(order):
        return None
    found = Whitening(n, sums, variances[order], directions[:, order], float(variances.sum()), 0.0)
    whitened = _projected(vectors.sparkSession, blocks, found.components / np.sqrt(found.variances))
    found.identity_error = float(np.abs(_scatter(whitened) / n - np.eye(len(order))).max())
    blocks._java_matrix_wrapper._java_model.blocks().unpersist(False)
    return found


def whiten(rows: DataFrame, components: int = 16) -> tuple[DataFrame, Whitening] | None:
    """``__row, vector, whitened`` of ``rows`` (``__row, vector``), and the whitening.

    Rows whose vector is NULL or has NULL, infinite or not-a-number entries
    are left out, and so are vectors of another length than most. There are
    fewer components than asked for if the vectors don't vary in as many
    directions, and no result (None) if none does.
    """
    rows = stored(rows.select(ROW, "vector").filter(usable(F.col("vector"))))
    lengths = rows.groupBy(F.size("vector").alias("n")).count()
    most = lengths.agg(F.max_by("n", F.struct("count", "n"))).first()[0]
    rows = rows.filter(F.size("vector") == F.lit(most or 0))
    whitening = fit(rows, components)
    if whitening is None:
        return None
    placed = indexed(rows.withColumnRenamed(ROW, "id"))
    matrix = whitening.components / np.sqrt(whitening.variances)
    blocks = _blocks(placed, placed.count(), whitening.n, whitening.sums)
    projected = _projected(rows.sparkSession, blocks, matrix).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    found = stored(found.select("index", vector_to_array("vector").alias("whitened")))
    blocks._java_matrix_wrapper._java_model.blocks().unpersist(False)
    return placed.join(found, "index").select(F.col("id").alias(ROW), "vector", "whitened"), whitening
