"""Minimum covariance determinant (MCD) estimation for many groups of vectors, based on FAST-MCD.

Following Rousseeuw and Van Driessen (1999), several initial estimates are evaluated on one
partition of a large group, and the best is refined with concentration steps (C-steps) over the
whole group. In each C-step, Spark aggregates the row moments into narrow distance bands. This
reduces a group of any size to a few hundred rows, from which the moments of the nearest half are
computed. Groups that fit in a single partition skip the distributed C-steps.

Each dimension has a floor that is added to its variance. This keeps the covariance matrix
nonsingular when most rows share a value, and sets the scale below which differences are negligible.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, log, pmod

from newsloom.llm.corpus import arrow_schema, map_batches
from newsloom.operators.joins import LookupTable

ROWS_PER_PARTITION = 4000
N_STARTS = 8
MAX_STEPS = 30
# A model has converged once a C-step reduces its log-determinant by less than this.
TOLERANCE = 1e-3
BANDS_PER_E_FOLD = 32

# `whitening` is the row-major lower triangle of the covariance matrix's inverse Cholesky factor.
MODEL_SCHEMA = """group_id string, n_rows bigint, center array<double>, whitening array<double>,
    log_det double, is_final boolean"""


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half = dof / 2, value / 2
    terms = (
        n * math.log(half) - half - math.lgamma(n + 1) for n in shape + np.arange(200)
    )
    return sum(map(math.exp, terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `vector`, using the joined model columns."""
    rows, columns = np.tril_indices(n_dimensions)
    terms = [
        f"whitening[{n}] * (vector[{j}] - center[{j}])" for n, j in enumerate(columns)
    ]
    whitened = (" + ".join(np.array(terms)[rows == i]) for i in range(n_dimensions))
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


class McdEstimator:
    """MCD estimator with a minimum standard deviation per dimension, given by `std_floors`."""

    def __init__(
        self, std_floors: Sequence[float], part_rows: int = ROWS_PER_PARTITION
    ) -> None:
        self.n_dimensions = len(std_floors)
        self.part_rows = part_rows
        self._floor = np.diag(np.square(std_floors))
        # Consistency factor: for normal data, scales the nearest half's covariance to the full one.
        median = chi_square_quantile(0.5, self.n_dimensions)
        self._consistency = 0.5 / chi_square_cdf(median, self.n_dimensions + 2)

    def fit(self, df: DataFrame) -> LookupTable:
        """Fit one model (`MODEL_SCHEMA`) per group of `df` (group_id, vector, lot).

        `lot` is a row hash that assigns the row to a partition of its group.
        """
        schema = arrow_schema(MODEL_SCHEMA)

        def init_model(sample: pa.Table) -> pa.Table:
            return pa.Table.from_pylist([self._start(sample.sort_by("lot"))], schema)

        def refine_model(bands: pa.Table) -> pa.Table:
            return pa.Table.from_pylist([self._step(bands.sort_by("band"))], schema)

        samples = self._first_parts(df)
        models = LookupTable(
            samples.groupBy("group_id").applyInArrow(init_model, MODEL_SCHEMA)
        )
        for _ in range(MAX_STEPS):
            if models.table.filter("NOT is_final").isEmpty():
                break
            bands = self._bands(models.attach(df, "group_id").filter("NOT is_final"))
            refined = bands.groupBy("group_id").applyInArrow(refine_model, MODEL_SCHEMA)
            models = LookupTable(models.table.filter("is_final").union(refined))
        return models

    def shrink(self, models: DataFrame, prior: Row) -> DataFrame:
        """Shrink each model toward the global model `prior`, using the moments of their mixture.

        A group has weight 0.5 when half of its rows are just enough to determine a covariance
        matrix; smaller groups are not robust to outliers. The ratio of the group's weight to the
        prior's grows with the fourth power of the row count.
        """
        tril = np.tril_indices(self.n_dimensions)

        def to_covariances(whitenings: np.ndarray) -> np.ndarray:
            factors = np.zeros((len(whitenings), self.n_dimensions, self.n_dimensions))
            factors[:, *tril] = whitenings
            return np.linalg.inv(factors.mT @ factors)

        def shrink_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in map(pa.table, batches):
                odds = (batch["n_rows"].to_numpy() / 2 / (self.n_dimensions + 1)) ** 4
                shrinkage = (1 / (1 + odds))[:, None, None]
                deltas = _to_matrix(batch["center"]) - prior.center
                group_cov = (
                    to_covariances(_to_matrix(batch["whitening"]))
                    + shrinkage * deltas[:, :, None] * deltas[:, None]
                )
                shrunk_cov = (1 - shrinkage) * group_cov + shrinkage * to_covariances(
                    np.array([prior.whitening])
                )
                centers = prior.center + (1 - shrinkage[:, 0]) * deltas
                whitenings = np.linalg.inv(np.linalg.cholesky(shrunk_cov))[:, *tril]
                yield batch[
                    "group_id"
                ].combine_chunks(), centers.tolist(), whitenings.tolist()

        output_schema = "group_id string, center array<double>, whitening array<double>"
        return map_batches(models, shrink_batches, output_schema)

    def _first_parts(self, df: DataFrame) -> DataFrame:
        """Select each group's partition with the lowest `lot`, collapsing duplicates to counts."""
        group_stats = df.groupBy("group_id").agg(
            count("*").alias("n_rows"), F.min("lot").alias("first_lot")
        )
        with_stats = LookupTable(group_stats).attach(df, "group_id")
        n_partitions = ceil(col("n_rows") / self.part_rows)
        samples = with_stats.filter(
            pmod("lot", n_partitions) == pmod("first_lot", n_partitions)
        )
        return samples.groupBy("group_id", "n_rows", "lot", "vector").agg(
            count("*").alias("n")
        )

    def _bands(self, df: DataFrame) -> DataFrame:
        """Sum the pairwise products of `[1, *vector]` for each group and distance band."""
        factors = ["1d", *(f"vector[{i}]" for i in range(self.n_dimensions))]
        pairs = zip(*np.tril_indices(len(factors)))
        moments = ", ".join(f"sum({factors[i]} * {factors[j]})" for i, j in pairs)
        band = floor(BANDS_PER_E_FOLD * log(1e-3 + squared_distance(self.n_dimensions)))
        return df.groupBy("group_id", "n_rows", "log_det", band.alias("band")).agg(
            expr(f"array({moments})").alias("moments")
        )

    def _start(self, sample: pa.Table) -> dict:
        vectors = _to_matrix(sample["vector"])
        counts = sample["n"].to_numpy()
        factors = np.column_stack([np.ones(len(vectors)), vectors])
        i, j = np.tril_indices(self.n_dimensions + 1)
        moments = factors[:, i] * factors[:, j] * counts[:, None]

        if sample["n_rows"][0].as_py() == counts.sum() <= self.n_dimensions + 1:
            # With this few rows the MCD subset is the whole group, so skip the search.
            return self._row(sample, *self._nearest_half(moments), True)

        def run_c_steps(
            center: np.ndarray, whitening: np.ndarray, n_steps: int
        ) -> tuple:
            log_det = np.inf
            for _ in range(n_steps):
                whitened = np.einsum("ij,nj->ni", whitening, vectors - center)
                order = np.argsort(np.square(whitened).sum(axis=1), kind="stable")
                prev_log_det = log_det
                center, whitening, log_det = self._nearest_half(moments[order])
                if abs(prev_log_det - log_det) < TOLERANCE / 100:
                    break
            return center, whitening, log_det

        initial_whitening = np.linalg.inv(np.sqrt(self._floor))
        initial_centers = [np.median(vectors, axis=0), *vectors[: N_STARTS - 1]]
        candidates = [
            run_c_steps(center, initial_whitening, 3) for center in initial_centers
        ]
        center, whitening, _ = min(candidates, key=lambda estimate: estimate[2])
        center, whitening, log_det = run_c_steps(center, whitening, MAX_STEPS)
        is_complete = counts.sum() == sample["n_rows"][0].as_py()
        return self._row(
            sample, center, whitening, log_det if is_complete else np.inf, is_complete
        )

    def _step(self, bands: pa.Table) -> dict:
        center, whitening, log_det = self._nearest_half(_to_matrix(bands["moments"]))
        is_final = bands["log_det"][0].as_py() - log_det < TOLERANCE
        return self._row(bands, center, whitening, log_det, is_final)

    def _nearest_half(
        self, moments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit the nearest half from distance-sorted moments, prorating the entry at the cutoff."""
        counts = moments[:, 0]
        support_size = (counts.sum() + self.n_dimensions + 1) // 2
        weights = np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
        sums = np.zeros((self.n_dimensions + 1,) * 2)
        sums[np.tril_indices_from(sums)] = np.einsum("n,nm->m", weights, moments)
        means = (sums + np.tril(sums, -1).T) / sums[0, 0]
        center = means[0, 1:]
        covariance = (
            self._consistency * (means[1:, 1:] - np.outer(center, center)) + self._floor
        )
        factor = np.linalg.cholesky(covariance)
        return center, np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum()

    def _row(
        self,
        group: pa.Table,
        center: np.ndarray,
        whitening: np.ndarray,
        log_det: float,
        is_final,
    ) -> dict:
        return group.select(["group_id", "n_rows"]).slice(0, 1).to_pylist()[0] | {
            "center": center,
            "whitening": whitening[np.tril_indices(self.n_dimensions)],
            "log_det": log_det,
            "is_final": bool(is_final),
        }


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
