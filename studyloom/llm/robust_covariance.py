"""Minimum covariance determinant (MCD) estimates for any number of groups at once, using joins and aggregations.

Runs the concentration step of FAST-MCD (Rousseeuw and Van Driessen, 1999) from two deterministic initial estimates,
with the ridge term of regularised MCD (Boudt et al., 2020) and the standard reweighting. Every step uses all vectors.
Tasks pre-aggregate them into sums per distance band, so a hot group costs no more than others, and model parameters
are never collected into Python.

Vectors have the columns ``stratum`` (the group key) and ``x0``, ``x1``, ... An estimate has ``stratum``, the centre
``m0``, ``m1``, ... and the Cholesky factor ``l0_0``, ``l1_0``, ... of the covariance plus the identity. Callers must
scale each coordinate so that a spread of 1 is negligible; constant coordinates are then handled safely.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    median,
    struct,
)

from studyloom.llm.rows import join_lookup
from studyloom.operators.relational import latest_per_key
from studyloom.operators.staging import stage_and_count

_BANDS_PER_E_FOLD = 32
_REWEIGHTING_LEVEL = 0.975


def fit_minimum_covariance_determinant(
    vectors: DataFrame,
    dimensions: int,
    support_fraction: float = 0.75,
    tolerance: float = 0.02,
) -> tuple[DataFrame, int]:
    """Fit an MCD estimate per stratum and return the estimates and their count.

    Up to ``1 - support_fraction`` of a stratum's vectors may be outliers. Each initial estimate is refined until a
    step lowers its log-determinant by less than ``tolerance``. Coordinates should be rounded, because exact medians
    are computed from a count per distinct value.
    """
    active, n_active = stage_and_count(_initial_estimates(vectors, dimensions))
    n_initial, converged = n_active, active.limit(0)
    while n_active:
        distances = with_mahalanobis_distance(
            join_lookup(vectors, active, n_active, "stratum", "inner"), dimensions
        )
        has_improved = col("log_det") < col("previous") - tolerance
        refined, n_active = stage_and_count(
            _concentration_step(distances, dimensions, support_fraction), has_improved
        )
        active = refined.filter(has_improved).drop("previous")
        converged = converged.unionByName(
            refined.filter(~has_improved).drop("previous")
        )

    best_estimates = latest_per_key(converged, ["stratum"], [-col("log_det"), "start"])
    distances = with_mahalanobis_distance(
        join_lookup(vectors, best_estimates, n_initial, "stratum", "inner"), dimensions
    )
    is_inlier = col("distance") <= math.sqrt(
        chi_square_quantile(_REWEIGHTING_LEVEL, dimensions)
    )
    inlier_aggs = _moment_aggregates("avg({term}) FILTER (WHERE inlier)", dimensions)
    moments = (
        distances.withColumn("inlier", is_inlier).groupBy("stratum").agg(*inlier_aggs)
    )
    return stage_and_count(
        _with_cholesky_factor(
            moments, dimensions, _consistency_factor(_REWEIGHTING_LEVEL, dimensions)
        ).drop("log_det")
    )


def with_mahalanobis_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add the Mahalanobis ``distance`` to rows containing a vector and an estimate, using forward substitution.

    Aggregate or materialize the result before filtering on it. Otherwise Spark pushes the filter below the
    substitution, where its expression doubles in size with every dimension.
    """
    for i in range(dimensions):
        solved_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        df = df.selectExpr("*", f"(x{i} - m{i}{solved_terms}) / l{i}_{i} AS z{i}")
    whitened = [f"z{i}" for i in range(dimensions)]
    return df.selectExpr(
        "*", f"sqrt({' + '.join(f'{z} * {z}' for z in whitened)}) AS distance"
    ).drop(*whitened)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value, total = dof / 2, value / 2, 0.0
    for power in count(shape):
        term = math.exp(
            power * math.log(half_value) - half_value - math.lgamma(power + 1)
        )
        total += term
        if power > half_value and term < 1e-17:
            return total


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the covariance correction for a normal distribution truncated to its central ``fraction``."""
    return fraction / _chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def _moment_terms(dimensions: int) -> dict[str, str]:
    """Map each first and second moment's column name to the SQL term that is averaged to compute it."""
    products = {
        f"p{i}_{j}": f"x{i} * x{j}" for i in range(dimensions) for j in range(i + 1)
    }
    return {f"m{i}": f"x{i}" for i in range(dimensions)} | products


def _moment_aggregates(template: str, dimensions: int) -> list[Column]:
    return [
        expr(template.format(name=name, term=term)).alias(name)
        for name, term in _moment_terms(dimensions).items()
    ]


def _with_cholesky_factor(
    moments: DataFrame, dimensions: int, widening: float
) -> DataFrame:
    """Replace the second moments with the Cholesky factor and ``log_det``, one matrix column at a time."""

    def residual_sql(i: int, j: int) -> str:
        covariance = f"{widening}D * (p{i}_{j} - m{i} * m{j}) + {int(i == j)}"
        return covariance + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))

    for j in range(dimensions):
        factor_exprs = (
            f"({residual_sql(i, j)}) / sqrt({residual_sql(j, j)}) AS l{i}_{j}"
            for i in range(j, dimensions)
        )
        moments = moments.selectExpr("*", *factor_exprs).drop(
            *(f"p{i}_{j}" for i in range(j, dimensions))
        )
    return moments.selectExpr(
        "*", " + ".join(f"2 * ln(l{i}_{i})" for i in range(dimensions)) + " AS log_det"
    )


def _initial_estimates(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Build two initial estimates per stratum: the empirical mean and covariance, and a spherical one at the median."""
    medians = [median(f"x{i}").alias(f"x{i}") for i in range(dimensions)]
    stats = vectors.groupBy("stratum").agg(
        *_moment_aggregates("avg({term})", dimensions), *medians
    )
    moments = _moment_terms(dimensions)
    empirical = struct(lit(0).alias("start"), *moments)
    spherical = struct(
        lit(1).alias("start"),
        *(expr(term).alias(name) for name, term in moments.items()),
    )
    return _with_cholesky_factor(
        stats.select("stratum", inline(array(empirical, spherical))),
        dimensions,
        widening=1.0,
    )


def _concentration_step(
    distances: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    """Re-estimate from the nearest ``support_fraction`` of the vectors, weighting the boundary band proportionally."""
    band = floor(log1p("distance") * _BANDS_PER_E_FOLD).alias("band")
    group_keys = ["stratum", "start", "previous"]
    bands = distances.withColumnRenamed("log_det", "previous").groupBy(
        *group_keys, band
    )
    bands = bands.agg(
        F.count("*").alias("n"), *_moment_aggregates("sum({term})", dimensions)
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("band")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_support = ceil(support_fraction * F.sum("n").over(full_window))
    n_preceding = F.sum("n").over(cumulative_window) - col("n")
    support_bands = bands.withColumn(
        "share", least((n_support - n_preceding) / col("n"), lit(1.0))
    ).filter("share > 0")
    moments = support_bands.groupBy(*group_keys).agg(
        *_moment_aggregates("sum(share * {name}) / sum(share * n)", dimensions)
    )
    return _with_cholesky_factor(
        moments, dimensions, _consistency_factor(support_fraction, dimensions)
    )
