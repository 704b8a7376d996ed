"""Whitening of embeddings by shifted Cholesky QR.

The rows, less their mean, make a tall matrix. A pass over all of them adds up its Gram matrix in every
task; the Cholesky factor of that, found on the driver, is a small triangle by which the next pass divides
the rows. The first factor is of a slightly larger matrix, so that it exists for ill-conditioned data too;
two more passes make the columns orthonormal. The product R of the three factors has the singular values
and right singular vectors of the whole matrix, to the precision of the rows themselves, which a covariance
matrix multiplied out at once would not keep.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import stored

_PASSES = 3
_SMALLEST = 1e-10  # singular values below this part of the largest count as zero


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` of all rows: first within each task, then entry by entry in Spark."""

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                some = part(np.stack(batch["vector"]).astype(np.float64)).ravel()
                total = some if total is None else total + some
        if total is not None:
            yield pd.DataFrame({"total": [total]})

    totals = vectors.select("vector").mapInPandas(add, "total array<double>").select(F.posexplode("total").alias("at", "value"))
    return totals.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy()


@dataclass
class Whitening:
    """What whitens a vector. Components are rows, by falling variance; those without variance are left out."""

    count: int
    sums: np.ndarray  #: of all vectors; exact for whole numbers while below 2**53
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.count

    def apply(self, vectors: np.ndarray, components: int) -> np.ndarray:
        """The first whitened components of some vectors: uncorrelated over all vectors, each with variance 1."""
        return self.centred(vectors) @ self.components[:components].T / np.sqrt(self.variances[:components])


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangle R with R'R equal to ``gram`` plus ``shift`` on its diagonal, or a little more if it has to be."""
    least = np.finfo(float).eps * len(gram) * max(np.linalg.norm(gram, 2), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit to all rows of ``vectors``, whose ``vector`` arrays have one length and finite entries; None without rows."""
    totals = _added(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(totals):
        return None
    count, sums = int(totals[-1]), totals[:-1]
    size, mean = len(sums), sums / count
    triangle = np.eye(size)
    for step in range(_PASSES):

        def gram(rows: np.ndarray, triangle: np.ndarray = triangle) -> np.ndarray:
            columns = np.linalg.solve(triangle.T, (rows - mean).T)
            return columns @ columns.T

        product = _added(vectors, gram).reshape(size, size)
        if step == 0 and not product.any():  # all vectors are equal
            return Whitening(count, sums, np.zeros((0, size)), np.zeros(0), 0.0)
        rounding = 11 * (count * size + size * (size + 1)) * np.finfo(float).eps / 2
        triangle = _factor(product, min(rounding, 0.1) * np.linalg.norm(product, 2) if step == 0 else 0.0) @ triangle
    _, values, components = np.linalg.svd(triangle)
    real = values > _SMALLEST * values[0]
    return Whitening(count, sums, components[real], values[real] ** 2 / count, float((values**2).sum() / count))


def _deviation(model: Whitening, vectors: np.ndarray) -> pd.array:
    """The squared distance of whole-number vectors from the mean, times the squared count; null from 2**63 on."""
    away = model.count * vectors.astype(np.int64) - model.sums.astype(np.int64)
    fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
    return pd.array((away * away).sum(axis=1), "Int64").copy() if fits.all() else pd.array(np.where(fits, (away * away).sum(axis=1), None), "Int64")


def whitened_components(vectors: DataFrame, work_dir: str, components: int = 8) -> DataFrame:
    """The first whitened components of vectors of whole numbers, one row for each vector and component.

    Reads ``vec_id`` and ``vector``, an array of whole numbers. Vectors that are null, empty or shorter than the
    longest one take no part; repeated rows count each time. Vectors that vary in fewer directions have fewer
    components, so equal vectors have none, and the result of an empty table is empty.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (vectors), ``deviation`` (the sum of
    (n * x - sum of all x)**2 over a vector's entries x, exact, null from 2**63 on), ``whitened``, ``explained``
    (the component's part of the variance) and ``identity_error`` (how far the covariance of all whitened
    vectors is from the identity matrix, at most).
    """
    spark = vectors.sparkSession
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = vectors.select("vec_id", "vector").where((F.size("vector") == longest) & (F.size("vector") > 0))
    model = fit_whitening(rows)
    columns = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {columns}")

    def whiten(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                some = np.stack(batch["vector"])
                white = model.apply(some.astype(np.float64), components)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": _deviation(model, some), "vector": list(white)})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    white = stored(rows.mapInPandas(whiten, f"vec_id {kind}, deviation bigint, vector array<double>"), work_dir)
    mean = _added(white, lambda x: x.sum(axis=0)) / model.count
    covariance = _added(white, lambda x: (x - mean).T @ (x - mean)).reshape(len(mean), -1) / model.count
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances[:components]))
    each = white.select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(np.abs(covariance - np.eye(len(mean))).max())).alias("identity_error"),
    )
