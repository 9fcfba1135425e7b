"""Minimum covariance determinant (MCD) estimates for any number of groups, in pure Spark SQL.

A group's estimate is the mean and covariance of its most concentrated subset of rows. It is computed with
concentration steps (Rousseeuw and Van Driessen, 1999), starting from the coordinate-wise median: select the rows
closest to the current estimate, re-estimate from them, and stop when the determinant converges. A final reweighting
step includes all inliers, which makes the estimate more precise.

Each step is one aggregation. Rows are bucketed by distance into thin shells, and moments are aggregated per shell.
A group's shells are selected in order of distance, with a partial weight for the last, so its rows are never sorted
or collected, regardless of its size. Each coordinate has a minimum standard deviation whose square is added to the
diagonal as regularisation (Boudt et al., 2020). Without it, a feature that is 0 for most rows would put every other
value at an infinite distance.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, lit, log, when

from tabsieve.llm.tables import look_up, materialise

SUPPORT_FRACTION = 0.6
MAX_STEPS = 20

# Width of a shell (distance bucket), in log squared distance.
_SHELL_WIDTH = 1 / 32
_LOG_DETERMINANT_TOLERANCE = 0.005

# The reweighting step includes rows whose squared distance is below this chi-squared quantile.
_REWEIGHTING_QUANTILE = 0.975

# Grid points per minimum standard deviation. Values are quantised to bound the memory used by the initial medians.
_GRID = 16


def fit_robust_covariance(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support: float = SUPPORT_FRACTION,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit an MCD estimate for each ``cohort`` from its ``point`` arrays, which must contain finite doubles.

    Returns a materialised table with one row per cohort: its row count (``members``), its ``centre``, its inverse
    covariance in row-major order (``precision``) and the ``log_determinant`` of the covariance. ``support`` is the
    fraction of rows used in each concentration step.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least a half and less than the whole.")
    estimates = materialise(
        _init_estimates_from_medians(points, min_stddevs), "scatter"
    )
    preceding_count_sql = (
        "sum(inside) OVER (PARTITION BY cohort ORDER BY shell) - inside"
    )
    support_count = F.expr(
        f"least(inside, ceil({support} * members) - ({preceding_count_sql}))"
    )
    for _ in range(max_steps):
        estimates = _update_estimates(
            points, estimates, min_stddevs, support_count, support
        )
        if estimates.filter(col("change") > _LOG_DETERMINANT_TOLERANCE).isEmpty():
            break
    cutoff_shell = (
        math.log(chi_squared_quantile(_REWEIGHTING_QUANTILE, len(min_stddevs)))
        / _SHELL_WIDTH
    )
    inlier_count = when(col("shell") < cutoff_shell, col("inside")).otherwise(
        support_count
    )
    return _update_estimates(
        points, estimates, min_stddevs, inlier_count, _REWEIGHTING_QUANTILE
    ).drop("change")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``. Rows must already be joined with their estimates."""
    terms = (
        f"{1 + (i < j)} * precision[{i * dimensions + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(F.expr(" + ".join(terms)))


def chi_squared_cdf(x: float, dof: int) -> float:
    """Return the chi-squared cumulative distribution function at ``x``, with ``dof`` degrees of freedom."""
    shape, half_x = dof / 2, x / 2
    terms = range(100 + 2 * math.ceil(half_x))
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _init_estimates_from_medians(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    grid_steps = [stddev / _GRID for stddev in min_stddevs]
    medians = (
        f"median(rint(point[{i}] / {step}D)) * {step}D"
        for i, step in enumerate(grid_steps)
    )
    precision = (
        f"{(i == j) / min_stddevs[i] ** 2}D"
        for i, j in product(range(len(grid_steps)), repeat=2)
    )
    return points.groupBy("cohort").agg(
        count("*").alias("members"),
        F.expr(f"array({', '.join(medians)}) AS centre"),
        F.expr(f"array({', '.join(precision)}) AS precision"),
        lit(math.inf).alias("log_determinant"),
    )


def _update_estimates(
    points: DataFrame,
    estimates: DataFrame,
    min_stddevs: Sequence[float],
    selected_count: Column,
    coverage: float,
) -> DataFrame:
    """Re-estimate from ``selected_count`` rows of each shell, and materialise the result.

    ``coverage`` is the central fraction of a normal distribution that the selected rows would represent. The
    ``change`` column holds the absolute change in each log determinant.
    """
    axes = range(dimensions := len(min_stddevs))
    moments = {f"m{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }

    shell = floor(
        log(squared_mahalanobis_distance(dimensions) + 1e-6) / _SHELL_WIDTH
    ).alias("shell")
    joined_df = look_up(points, estimates, "cohort", "members")
    shell_stats = joined_df.groupBy("cohort", "members", "log_determinant", shell).agg(
        count("*").alias("inside"),
        *(F.expr(f"avg({expr}) AS {name}") for name, expr in moments.items()),
    )
    selected_shells = shell_stats.withColumn("taken", selected_count).filter(
        "taken > 0"
    )
    means = selected_shells.groupBy("cohort", "members", "log_determinant").agg(
        *(F.expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments)
    )

    # Consistency correction: a truncated normal sample underestimates the covariance by this factor.
    correction = coverage / chi_squared_cdf(
        chi_squared_quantile(coverage, dimensions), dimensions + 2
    )
    covariance = (
        f"{correction}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * min_stddevs[i] ** 2}D"
        for i, j in product(axes, repeat=2)
    )
    new_estimates = means.withColumn(
        "solved", _invert_matrix(f"array({', '.join(covariance)})", dimensions)
    ).select(
        "cohort",
        "members",
        array(*(f"m{i}" for i in axes)).alias("centre"),
        col("solved.cells").alias("precision"),
        "solved.log_determinant",
        F.abs(col("log_determinant") - col("solved.log_determinant")).alias("change"),
    )
    return materialise(new_estimates, "scatter")


def _invert_matrix(matrix_sql: str, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Returns a struct with the ``cells`` of the inverse and the ``log_determinant`` of the input.
    """
    row = f"(place DIV {size})"
    column = f"(place % {size})"
    pivot, pivot_row_cell, pivot_column_cell = (
        f"state.cells[{i} * {size} + {j}]"
        for i, j in (("k", "k"), ("k", column), (row, "k"))
    )
    return F.expr(f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', {matrix_sql}, 'log_determinant', 0D),
            (state, k) -> named_struct(
                'cells', transform(state.cells, (cell, place) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / cell
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell - {pivot_column_cell} * {pivot_row_cell} / {pivot}
                END),
                'log_determinant', state.log_determinant + ln({pivot})))
    """)
