"""Per-group minimum covariance determinant (MCD) estimation using built-in Spark functions.

The estimate is the mean and covariance of the 75% subset of a group with the smallest covariance
determinant. It is approximated with the concentration steps (C-steps) of Rousseeuw and Van Driessen,
"A Fast Algorithm for the Minimum Covariance Determinant Estimator", 1999: fit, keep the nearest
points, and refit. Two deterministic starts run in parallel, and the better result is reweighted.

No step sorts or collects a group's points. Moments are aggregated into narrow distance bins, and
the nearest 75% are selected from those bins, with a fractional weight for the last. The matrix
algebra uses SQL strings, since building it with the Column API takes longer than running it.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm.frames import materialize
from placeloom.operators.skew import lookup_join

_SUPPORT_FRACTION = 0.75
_REWEIGHTING_LEVEL = 0.975

# Stop when no determinant decreases by more than roughly this fraction, or at the step limit.
_TOLERANCE = 0.01
_MAX_STEPS = 30

# Bins per unit of log squared distance.
_BIN_DENSITY = 16

# Each model counts as this many ordinary rows when deciding whether to broadcast the model table.
_MODEL_WIDTH = 10

_MODEL = ["group", "start"]

# Fraction of a bin that falls within its model's support (the nearest points).
_SUPPORT_WEIGHT_SQL = f"""greatest(0d, least(1d, 1 + (
    {_SUPPORT_FRACTION}d * sum(n) OVER (PARTITION BY group, start)
    - sum(n) OVER (PARTITION BY group, start ORDER BY bin)
) / n))"""

# The inverse and the log determinant of a positive definite matrix, by Gauss-Jordan elimination.
_MATRIX_INVERSE_SQL = """aggregate(
    sequence(0, {size} - 1),
    struct({matrix} AS precision, 0d AS log_det),
    (m, k) -> named_struct(
        'precision', transform(m.precision, (value, n) -> CASE
            WHEN n = k * {size} + k THEN 1 / value
            WHEN n div {size} = k THEN value / m.precision[k * {size} + k]
            WHEN n % {size} = k THEN -value / m.precision[k * {size} + k]
            ELSE value - m.precision[n - n % {size} + k] * m.precision[k * {size} + n % {size}]
                / m.precision[k * {size} + k]
        END),
        'log_det', m.log_det + ln(m.precision[k * {size} + k])
    )
)"""


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(1000)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class RobustEstimates:
    """Robust location and covariance per `group`, fitted to the `x` arrays of materialized `points`.

    `std_floors` holds one standard deviation per dimension, squared and added to the covariance
    diagonal. This keeps the matrix invertible when most points are equal, and sets the scale below
    which differences are negligible.
    """

    def __init__(self, points: DataFrame, std_floors: Sequence[float]):
        self._points = points
        self._floors = std_floors
        self._size = len(std_floors)
        models = materialize(self._starts(), "mcd-models")
        self._model_rows = models.count()
        for _ in range(_MAX_STEPS):
            models = materialize(self._refit(models, _SUPPORT_WEIGHT_SQL), "mcd-models")
            if models.filter(
                F.col("log_det") < F.col("last_log_det") - _TOLERANCE
            ).isEmpty():
                break
        min_det_model = F.min(
            F.struct("log_det", "start", "centre", "precision")
        ).alias("least")
        best_models = (
            models.groupBy("group").agg(min_det_model).select("group", "least.*")
        )
        cutoff = chi_square_quantile(
            _REWEIGHTING_LEVEL, self._size
        ) * self._consistency(_SUPPORT_FRACTION)
        inlier_weight_sql = f"double(bin <= {_distance_bin_sql(f'{cutoff}d')})"
        reweighted = self._refit(
            best_models, inlier_weight_sql, self._consistency(_REWEIGHTING_LEVEL)
        )
        self.models = materialize(reweighted, "mcd-models")

    def with_distances(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add the squared Mahalanobis `distance` of `x`, or null if its `group` has no estimate."""
        joined = self._join(df, self.models, spread_by, "left")
        return joined.select(*df.columns, F.expr(self._distance()).alias("distance"))

    def _join(
        self, df: DataFrame, models: DataFrame, spread_by: str, how: str
    ) -> DataFrame:
        effective_rows = self._model_rows * _MODEL_WIDTH
        return lookup_join(
            df,
            models,
            ["group"],
            spread_by=spread_by,
            how=how,
            lookup_rows=effective_rows,
        )

    def _starts(self) -> DataFrame:
        """Build two initial models per group: medians with floor variances, and means with data variances."""
        axes, std_floors = range(self._size), self._floors

        def build_initial_model(
            start_id: int, centre: str, variances: list[str]
        ) -> list[Column]:
            precision = _array_sql(
                f"1 / ({variances[i]} + {std_floors[i] ** 2}d)" if i == j else "0d"
                for i, j in product(axes, repeat=2)
            )
            fields = {"start": start_id, "centre": centre, "precision": precision}
            return [F.expr(f"{expr} AS {name}") for name, expr in fields.items()]

        # Approximate medians from histograms, using each dimension's floor as the bin width.
        bin_width = f"{_array_sql(f'{floor}d' for floor in std_floors)}[axis]"
        window = "PARTITION BY group, axis"
        in_upper_half = f"2 * sum(count) OVER ({window} ORDER BY value) >= sum(count) OVER ({window})"
        medians = _array_sql(
            f"min(value) FILTER (WHERE axis = {i} AND in_upper_half)" for i in axes
        )
        median_models = (
            self._points.select("group", F.posexplode("x").alias("axis", "exact"))
            .groupBy(
                "group",
                "axis",
                F.expr(f"rint(exact / {bin_width}) * {bin_width} AS value"),
            )
            .count()
            .withColumn("in_upper_half", F.expr(in_upper_half))
            .groupBy("group")
            .agg(*build_initial_model(0, medians, ["0"] * self._size))
        )
        means = _array_sql(f"avg(x[{i}])" for i in axes)
        variances = [f"var_pop(x[{i}])" for i in axes]
        mean_models = self._points.groupBy("group").agg(
            *build_initial_model(1, means, variances)
        )
        return median_models.union(mean_models).withColumn("log_det", F.lit(math.inf))

    def _distance(self) -> str:
        return " + ".join(
            f"{1 if i == j else 2} * precision[{i * self._size + j}]"
            f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(range(self._size), 2)
        )

    def _refit(
        self, models: DataFrame, weight_sql: str, scale: float = 1.0
    ) -> DataFrame:
        """Refit the models, weighting each bin by `weight_sql` and scaling the covariance by `scale`."""
        axes = range(self._size)
        moments = {f"m_{i}": f"x[{i}]" for i in axes} | {
            f"m_{i}_{j}": f"x[{i}] * x[{j}]"
            for i, j in combinations_with_replacement(axes, 2)
        }
        sums = (F.expr(f"sum({moment}) AS {name}") for name, moment in moments.items())
        means = (
            F.expr(f"sum(share * {name}) / sum(share * n) AS {name}")
            for name in moments
        )
        covariance = _array_sql(
            f"{scale}d * (m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j})"
            f" + {self._floors[i] ** 2 if i == j else 0}d"
            for i, j in product(axes, repeat=2)
        )
        return (
            self._join(self._points, models, "x", "inner")
            .groupBy(
                *_MODEL,
                "log_det",
                F.expr(f"{_distance_bin_sql(self._distance())} AS bin"),
            )
            .agg(F.count("*").alias("n"), *sums)
            .withColumn("share", F.expr(weight_sql))
            .groupBy(*_MODEL, "log_det")
            .agg(*means)
            .selectExpr(
                *_MODEL,
                "log_det AS last_log_det",
                f"{_array_sql(f'm_{i}' for i in axes)} AS centre",
                f"inline(array({_MATRIX_INVERSE_SQL.format(matrix=covariance, size=self._size)}))",
            )
        )

    def _consistency(self, fraction: float) -> float:
        """Return the covariance correction for trimming a normal distribution to its central `fraction`."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, self._size), self._size + 2
        )


def _distance_bin_sql(distance: str) -> str:
    return f"floor(ln({distance} + 0.001d) * {_BIN_DENSITY})"


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
