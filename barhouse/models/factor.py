"""Estimate the market factor: the dominant common component of returns across all series."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators import matrices
from barhouse.operators.vectors import ReturnVectors
from barhouse.scratch import materialize_with_metrics

# Search directions per iteration. Processing them as a block reduces the number of passes over the vectors.
KRYLOV_BLOCK_SIZE = 32
TOLERANCE = 1e-10
MAX_ITERATIONS = 100


def market_factor(returns: DataFrame) -> DataFrame:
    """Compute each series' ``loading`` in the leading singular vector of the unit-norm return vectors.

    The eigenproblem is solved in the date dimension, whose size is bounded by the calendar. The return
    vectors, which grow with the number of series, stay distributed.
    """
    vectors = ReturnVectors(returns)
    if vectors.count == 0:
        return vectors.rows.selectExpr(
            "series", "0L AS days", "0d AS loading", "0d AS explained_share"
        )
    eigenvalue, eigenvector = _leading_eigenpair(vectors.rows, vectors.days)

    project = partial(
        matrices.projections, vectors.days, eigenvector / np.sqrt(eigenvalue)
    )
    loadings, metrics = materialize_with_metrics(
        vectors.rows.mapInArrow(project, "series string, days bigint, loading double"),
        total=F.sum("loading"),
    )
    sign = -1 if metrics["total"] < 0 else 1
    signed_loadings = loadings.withColumn("loading", F.col("loading") * sign)
    return signed_loadings.withColumn(
        "explained_share", F.lit(eigenvalue / vectors.count)
    )


def _leading_eigenpair(
    vectors: DataFrame, days: np.ndarray
) -> tuple[float, np.ndarray]:
    """Find the largest eigenvalue and its eigenvector of the date-by-date Gram matrix by block Krylov iteration."""
    basis = products = np.empty((len(days), 0))
    directions = np.random.default_rng(0).standard_normal(
        (len(days), KRYLOV_BLOCK_SIZE)
    )
    for _ in range(MAX_ITERATIONS):
        new_block = np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]
        directions = _multiply_by_gram(vectors, days, new_block)
        basis = np.hstack([basis, new_block])
        products = np.hstack([products, directions])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalue = float(eigenvalues[-1])
        eigenvector = basis @ coefficients[:, -1]
        if (
            np.linalg.norm(products @ coefficients[:, -1] - eigenvalue * eigenvector)
            <= TOLERANCE * eigenvalue
        ):
            return eigenvalue, eigenvector
    raise ArithmeticError(
        f"The market factor did not settle within {MAX_ITERATIONS} passes"
    )


def _multiply_by_gram(
    vectors: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    partial_products = vectors.mapInArrow(
        partial(matrices.gram_product, days, basis), "cell bigint, share double"
    )
    cells = (
        partial_products.groupBy("cell")
        .agg(F.sum("share").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["value"].to_numpy().reshape(basis.shape)
