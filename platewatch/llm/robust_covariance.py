"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

A concentration step (C-step) refits each group on the fraction of rows closest to its current fit, which lowers the
determinant. Rows are aggregated into narrow distance bins ("shells"), so each step is a single pass with partial
aggregation, and a group's rows are never sorted or collected, regardless of its size.

Based on Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance determinant estimator", 1999.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    col,
    count,
    expr,
    first,
    inline,
    least,
    lit,
    log1p,
    percentile_approx,
    sequence,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from platewatch.files import Scratch
from platewatch.operators.relational import top_n_per_key
from platewatch.operators.salting import salted_join

log = logging.getLogger(__name__)

# Distance bins per unit of log(1 + squared distance). A group has at most a few hundred bins.
_SHELL_DENSITY = 16


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dof: int) -> float:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf((value / dof) ** (1 / 3))


@dataclass(frozen=True)
class MinCovDet:
    """MCD estimator for rows with a non-null ``cohort`` and a ``vector`` of ``len(floors)`` finite doubles.

    ``floors`` are standard deviations that regularize the diagonal, keeping the covariance invertible when a feature
    is mostly constant. Each fit uses the ``support`` fraction of its cohort, so the rest may be arbitrary outliers.
    Iteration stops when the log-determinant drops by less than ``tolerance``, or with a warning after ``max_steps``.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.05
    max_steps: int = 30

    def fit(self, points: DataFrame, scratch: Scratch) -> DataFrame:
        """Estimate ``center``, ``precision`` (the flattened inverse covariance) and ``log_det`` per ``cohort``."""
        fits = scratch.keep(self._starts(points))
        for _ in range(self.max_steps):
            unconverged = fits.where(~col("settled"))
            if unconverged.isEmpty():
                break
            fits = scratch.keep(
                self._concentrated(points, unconverged).unionByName(
                    fits.where("settled")
                )
            )
        else:
            log.warning(
                "Some covariance fits were still improving after %d steps.",
                self.max_steps,
            )
        return scratch.keep(
            top_n_per_key(fits, ["cohort"], ["log_det", "start"]).drop(
                "start", "settled"
            )
        )

    def distances(
        self, points: DataFrame, fits: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join each row to its cohort's fit and add the squared Mahalanobis ``distance``."""
        dim = len(self.floors)
        offsets = [f"(vector[{axis}] - center[{axis}])" for axis in range(dim)]
        terms = (
            f"{2 - (i == j)} * precision[{i * dim + j}] * {offsets[i]} * {offsets[j]}"
            for i, j in self._pairs()
        )
        joined = salted_join(points, fits, ["cohort"], how, "vector")
        return joined.withColumn("distance", F.abs(expr(" + ".join(terms))))

    def shrunk(self, fits: DataFrame, priors: DataFrame, weight: Column) -> DataFrame:
        """Shrink each fit's center and covariance toward its ``parent`` in ``priors``, giving the fit ``weight``."""
        dim = len(self.floors)

        def blend(estimate: Column, prior: Column) -> Column:
            return zip_with(estimate, prior, lambda x, y: weight * x + (1 - weight) * y)

        parents = priors.select(
            col("cohort").alias("parent"), struct("center", "precision").alias("prior")
        )
        covariance = blend(
            *(
                _invert_matrix(col(name), dim)["precision"]
                for name in ("precision", "prior.precision")
            )
        )
        return salted_join(fits, parents, ["parent"], "inner", "cohort").select(
            "cohort",
            blend(col("center"), col("prior.center")).alias("center"),
            _invert_matrix(covariance, dim)["precision"].alias("precision"),
        )

    def _pairs(self) -> list[tuple[int, int]]:
        return [(i, j) for j in range(len(self.floors)) for i in range(j + 1)]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial diagonal fits per cohort: one from median and IQR, one from mean and variance."""
        features = [col("vector")[axis] for axis in range(len(self.floors))]
        quartiles = [
            percentile_approx(feature, [0.25, 0.5, 0.75]) for feature in features
        ]
        robust_scales = [
            (q[2] - q[0]) / (2 * NormalDist().inv_cdf(0.75)) for q in quartiles
        ]

        def build_initial_fit(
            name: str, centers: list[Column], scales: list[Column]
        ) -> Column:
            diagonal = [
                1 / (scale**2 + floor**2)
                for scale, floor in zip(scales, self.floors, strict=True)
            ]
            cells = [
                value if i == j else lit(0.0)
                for i, value in enumerate(diagonal)
                for j in range(len(features))
            ]
            fit = (array(centers).alias("center"), array(cells).alias("precision"))
            return struct(lit(name).alias("start"), *fit)

        initial_fits = array(
            build_initial_fit("median", [q[1] for q in quartiles], robust_scales),
            build_initial_fit(
                "mean", list(map(avg, features)), list(map(stddev_pop, features))
            ),
        )
        fits = (
            points.groupBy("cohort")
            .agg(initial_fits.alias("starts"))
            .select("cohort", inline("starts"))
        )
        return fits.withColumns({"log_det": lit(math.inf), "settled": lit(False)})

    def _concentrated(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Run one C-step. The bin at the support cutoff is weighted by the fraction of its rows needed."""
        dim = len(self.floors)
        moments = {f"m{axis}": f"vector[{axis}]" for axis in range(dim)}
        moments |= {f"m{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._pairs()}
        distance_bin = F.floor(log1p("distance") * _SHELL_DENSITY).alias("shell")
        bins = (
            self.distances(points, fits, "inner")
            .groupBy("cohort", "start", distance_bin)
            .agg(
                count("*").alias("rows"),
                first("log_det").alias("log_det"),
                *(
                    expr(f"sum({product}) AS {name}")
                    for name, product in moments.items()
                ),
            )
        )

        window = Window.partitionBy("cohort", "start")
        rows = col("rows")
        needed = ceil(F.sum(rows).over(window) * self.support) - (
            F.sum(rows).over(window.orderBy("shell")) - rows
        )
        support_bins = bins.withColumn("part", least(needed / rows, lit(1.0))).where(
            col("part") > 0
        )
        means = support_bins.groupBy("cohort", "start").agg(
            first("log_det").alias("log_det_before"),
            *(
                expr(f"sum(part * {name}) / sum(part * `rows`) AS {name}")
                for name in moments
            ),
        )
        center = array(*(f"m{axis}" for axis in range(dim))).alias("center")
        inverse = _invert_matrix(self._covariance(), dim).alias("inverse")
        converged = col("log_det_before") - col("inverse.log_det") < self.tolerance
        refitted = means.select("cohort", "start", center, inverse, "log_det_before")
        return refitted.select(
            "cohort", "start", "center", "inverse.*", converged.alias("settled")
        )

    def _covariance(self) -> Column:
        """Compute the covariance from the support's moments, with a consistency correction for a trimmed normal."""
        dim = len(self.floors)
        consistency = self.support / _chi_square_cdf(
            chi_square_quantile(self.support, dim), dim + 2
        )
        cells = (
            f"{consistency:e} * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {floor**2 * (i == j):e}"
            for i, floor in enumerate(self.floors)
            for j in range(dim)
        )
        return expr(f"array({', '.join(cells)})")


def _invert_matrix(matrix: Column, dim: int) -> Column:
    """Return the inverse (``precision``) and ``log_det`` of a flattened positive definite matrix via Gauss-Jordan."""

    def eliminate(state: Column, step: Column) -> Column:
        cells = state["precision"]
        pivot = cells[step * (dim + 1)]

        def update_cell(cell: Column, index: Column) -> Column:
            row, column = F.floor(index / dim), index % dim
            in_pivot_row = cells[step * dim + column]
            in_pivot_column = cells[row * dim + step]
            pivot_row_value = when(column == step, 1.0).otherwise(cell)
            other_row_value = when(column == step, -cell).otherwise(
                cell * pivot - in_pivot_column * in_pivot_row
            )
            return when(row == step, pivot_row_value).otherwise(other_row_value) / pivot

        log_det = state["log_det"] + F.log(pivot)
        return struct(
            transform(cells, update_cell).alias("precision"), log_det.alias("log_det")
        )

    initial_state = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(dim - 1)), initial_state, eliminate)
