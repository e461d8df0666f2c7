"""Per-group minimum covariance determinant (MCD) estimates and robust Mahalanobis distances.

The MCD estimate is the mean and covariance of the fixed-size subset of a group with the smallest covariance
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): select the rows nearest to the
current estimate, then refit. Two initialisations are tried: the classical estimate and a ball around the medians.

Each step is a single aggregation over all groups. It sums moments in narrow distance bands, then selects the nearest
bands up to the target fraction of rows. A group's rows are never sorted or collected, however large the group is.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.llm.frames import store
from coppice.operators.joins import salted_join

BANDS_PER_LOG_UNIT = 24
# A ten-dimensional estimate takes under 1 kB, and each group has two estimates.
MAX_BROADCAST_GROUPS = 10_000

POOLED_GROUP = ""
MODEL_SCHEMA = "group string, start int, centre array<double>, whitening array<double>, log_determinant double"


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF with ``dof`` degrees of freedom, using the incomplete gamma function's series."""
    shape, x = dof / 2, value / 2
    if x <= 0:
        return 0.0
    powers = (shape + term for term in range(int(2 * x) + 60))
    return sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def with_robust_distances(
    rows: DataFrame,
    scale_floors: Sequence[float],
    *,
    support: float = 0.75,
    min_group: int = 50,
    max_steps: int = 12,
    tolerance: float = 0.01,
    broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each row's ``vector`` from its ``group``'s estimate.

    ``group`` must be a non-empty string, and ``draw`` a high-cardinality number used to salt joins. Rows with a null
    vector are excluded from fitting and get a null distance. Groups with fewer than ``min_group`` vectors fall back
    to the pooled estimate over all rows.

    Each estimate is fitted on the ``support`` fraction of its group, then reweighted over all of its inliers.
    ``scale_floors`` are standard deviations whose squares are added to the covariance diagonal; without them, a
    feature that is constant in most rows would make the determinant zero. Iteration stops when no log determinant
    changes by more than ``tolerance``.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support is at least half of the rows, and less than all.")
    vectors = rows.filter("vector IS NOT NULL").select(
        F.explode(F.array("group", F.lit(POOLED_GROUP))).alias("group"),
        "vector",
        "draw",
    )
    models = store(_initial_estimates(vectors, scale_floors, min_group), "estimates")
    estimator = _Estimator(
        tuple(scale_floors), support, broadcast=models.count() <= 2 * broadcast_groups
    )

    for _ in range(max_steps):
        previous_models = models
        models = store(estimator.concentrate(vectors, models), "estimates")
        change = F.max("log_determinant") - F.min("log_determinant")
        changes = (
            previous_models.unionByName(models)
            .groupBy("group", "start")
            .agg(change.alias("change"))
        )
        if not changes.filter(F.col("change") > tolerance).count():
            break
    best = models.groupBy("group").agg(
        F.min_by(F.struct("*"), F.struct("log_determinant", "start")).alias("best")
    )
    final_models = store(
        estimator.reweight(vectors, best.select("best.*")), "estimates"
    )

    pooled = final_models.filter(F.col("group") == POOLED_GROUP).first()
    fallback = {
        name: F.coalesce(name, F.lit(pooled and pooled[name]).cast("array<double>"))
        for name in ("centre", "whitening")
    }
    joined = estimator.attach(rows, final_models, "left").withColumns(fallback)
    return joined.select(*rows.columns, estimator.distance().alias("distance"))


def _initial_estimates(
    vectors: DataFrame, scale_floors: Sequence[float], min_group: int
) -> DataFrame:
    """Build two initial estimates per group.

    Start 0 gives all rows the same distance, so the next step yields the classical estimate. Start 1 is the median
    ball.
    """
    # Exact quartiles keep a count for each distinct value, so round values to a fraction of their scale floor.
    quartiles = [
        f"percentile(round(vector[{i}] * {8 / floor}D) * {floor / 8}D, array(0.25, 0.5, 0.75)) AS q{i}"
        for i, floor in enumerate(scale_floors)
    ]
    groups = vectors.groupBy("group").agg(
        F.count("*").alias("rows"), *map(F.expr, quartiles)
    )
    dims = range(len(scale_floors))
    scales = [
        f"start / (q{i}[2] - q{i}[0] + {scale_floors[i]}D)" if i == j else "0D"
        for i in dims
        for j in dims
    ]
    return (
        groups.filter((F.col("rows") >= min_group) | (F.col("group") == POOLED_GROUP))
        .withColumn("start", F.explode(F.lit([0, 1])))
        .selectExpr(
            "group",
            "start",
            f"array({', '.join(f'q{i}[1]' for i in dims)}) AS centre",
            f"array({', '.join(scales)}) AS whitening",
            "double('inf') AS log_determinant",
        )
    )


@dataclass(frozen=True)
class _Estimator:
    floors: tuple[float, ...]
    support: float
    broadcast: bool

    def attach(
        self, rows: DataFrame, models: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self.broadcast:
            return rows.join(F.broadcast(models), "group", how)
        return salted_join(rows, models, ["group"], ["draw"], how)

    def distance(self) -> Column:
        n_dims = len(self.floors)
        whitened = [
            " + ".join(
                f"whitening[{i * n_dims + j}] * (vector[{j}] - centre[{j}])"
                for j in range(i + 1)
            )
            for i in range(n_dims)
        ]
        return F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))

    def concentrate(self, vectors: DataFrame, models: DataFrame) -> DataFrame:
        band = F.floor(F.log1p(self.distance()) * BANDS_PER_LOG_UNIT)
        return self._estimate(
            self.attach(vectors, models).withColumn("band", band),
            self.support,
            self.support,
        )

    def reweight(
        self, vectors: DataFrame, models: DataFrame, coverage: float = 0.975
    ) -> DataFrame:
        inliers = self.attach(vectors, models).filter(
            self.distance() <= chi_square_quantile(coverage, len(self.floors))
        )
        return self._estimate(inliers.withColumn("band", F.lit(0)), 1.0, coverage)

    def _estimate(
        self, banded: DataFrame, fraction: float, coverage: float
    ) -> DataFrame:
        """Fit estimates on the nearest ``fraction`` of each group's rows.

        The consistency correction assumes those rows are the central ``coverage`` fraction of a normal sample.
        """
        n_dims = len(self.floors)
        ridge = np.diag(np.square(self.floors))
        consistency = coverage / chi_square_cdf(
            chi_square_quantile(coverage, n_dims), n_dims + 2
        )
        factors = ["1D", *(f"vector[{i}]" for i in range(n_dims))]
        products = [
            f"sum({left} * {right})"
            for left, right in combinations_with_replacement(factors, 2)
        ]
        bands = banded.groupBy("group", "start", "band").agg(
            F.expr(f"array({', '.join(products)}) AS moments")
        )

        def fit_group(table: pa.Table) -> pa.Table:
            moments = np.stack(table.sort_by("band")["moments"].to_numpy())
            counts = moments[:, 0]
            band_weights = np.clip(
                (fraction * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
            )
            upper = np.zeros((n_dims + 1, n_dims + 1))
            upper[np.triu_indices(n_dims + 1)] = (
                band_weights @ moments / (band_weights @ counts)
            )
            mean = upper[0, 1:]
            second_moment = (upper + np.triu(upper, 1).T)[1:, 1:]
            cholesky_factor = np.linalg.cholesky(
                consistency * (second_moment - np.outer(mean, mean)) + ridge
            )
            return pa.table(
                {
                    "group": table["group"][:1],
                    "start": table["start"][:1],
                    "centre": [mean],
                    "whitening": [np.linalg.inv(cholesky_factor).ravel()],
                    "log_determinant": [2 * np.log(np.diag(cholesky_factor)).sum()],
                }
            )

        return bands.groupBy("group", "start").applyInArrow(fit_group, MODEL_SCHEMA)
