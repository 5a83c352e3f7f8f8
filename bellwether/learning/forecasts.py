"""Short-horizon forecasts of first differences, using per-series and pooled models."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from bellwether.learning.linear import clip, fit_regression
from bellwether.operators.series import (
    ordered_series_window,
    passed_rows,
    series_window,
)
from bellwether.schemas import FACT_KEY

TEST_FROM = date(2024, 1, 1)

_LAGS = (1, 2, 3)
_POOLED_LAGS = (1, 2, 3, 4, 12, 13, 24, 36)
_PER_SERIES_LAGS = (1, 2, 4, 12, 24)


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _product_name(lag: int, other_lag: int) -> str:
    return f"product_{min(lag, other_lag)}_{max(lag, other_lag)}"


def _lag_products(fact_df: DataFrame, min_rows: int) -> DataFrame:
    """Return the latest values and summed cross-products of lagged differences for each series that can be fitted."""
    observation_date = col("observation_date")
    change = col("change")
    centred_df = (
        passed_rows(fact_df)
        .withColumn(
            "change", col("value") - F.lag("value").over(ordered_series_window())
        )
        .withColumn("drift", avg(change).over(series_window()))
        .withColumn("lag_0", change - col("drift"))
        .withColumns(
            {
                f"lag_{lag}": F.lag("lag_0", lag).over(ordered_series_window())
                for lag in _LAGS
            }
        )
    )

    def sum_cross_products(lag: int, other_lag: int) -> Column:
        has_all_lags = col(f"lag_{_LAGS[-1]}").isNotNull()
        total = F.sum(when(has_all_lags, col(f"lag_{lag}") * col(f"lag_{other_lag}")))
        # Normalise by the total sum of squares so the determinants don't overflow or underflow at any scale.
        return try_divide(total, F.sum(col("lag_0") * col("lag_0"))).alias(
            _product_name(lag, other_lag)
        )

    stats_df = centred_df.groupBy("series_id").agg(
        ((count("*") >= min_rows) & (F.min(change) < F.max(change))).alias("is_kept"),
        F.max(observation_date).alias("last_date"),
        *[
            max_by(name, observation_date).alias(name)
            for name in ("value", "drift", "lag_0", "lag_1", "lag_2")
        ],
        *[
            sum_cross_products(lag, other_lag)
            for other_lag in _LAGS
            for lag in range(other_lag + 1)
        ],
    )
    return stats_df.filter("is_kept")


def autoregressive_forecast(
    fact_df: DataFrame, steps: int = 3, min_rows: int = 36, ridge: float = 0.001
) -> DataFrame:
    """Fit a ridge AR(3) model to each series' centred differences and forecast `steps` observations ahead.

    The normal equations are aggregated per series and solved with Cramer's rule, so no row leaves the JVM.
    """
    gram = [
        [col(_product_name(row, column)) + ridge * (row == column) for column in _LAGS]
        for row in _LAGS
    ]
    rhs = [col(_product_name(0, lag)) for lag in _LAGS]
    coefficients = {
        f"a{lag}": _determinant([*gram[: lag - 1], rhs, *gram[lag:]])
        / _determinant(gram)
        for lag in _LAGS
    }
    fitted_df = _lag_products(fact_df, min_rows).withColumns(coefficients)

    lag_cols, level, forecasts = ["lag_0", "lag_1", "lag_2"], col("value"), []
    for step in range(1, steps + 1):
        step_col = f"ahead_{step}"
        fitted_df = fitted_df.withColumn(
            step_col,
            sum(col(coef) * col(name) for coef, name in zip(coefficients, lag_cols)),
        )
        lag_cols, level = [step_col, *lag_cols[:-1]], level + col("drift") + col(
            step_col
        )
        forecasts.append(struct(lit(step).alias("step"), level.alias("forecast")))
    forecasts_df = fitted_df.select("*", inline(array(*forecasts)))
    return forecasts_df.select(
        "series_id", "step", "last_date", *coefficients, "forecast"
    )


def pooled_backtest(
    fact_df: DataFrame, test_from: date = TEST_FROM, min_rows: int = 24
) -> DataFrame:
    """Backtest one-step-ahead forecasts from `test_from` onwards, using a pooled regression trained on earlier rows.

    Differences are normalised by each series' mean absolute change, `scale`. The features are recent and seasonal
    lags, plus a subset of those lags weighted by their expanding-window regression coefficient within the series.
    """
    is_training = col("observation_date") < test_from
    change = col("value") - col("naive")
    scaled_change = col("move")
    history_window = ordered_series_window().rowsBetween(Window.unboundedPreceding, -1)

    def build_weighted_lag(lag: str) -> Column:
        coef = F.sum(scaled_change * col(lag)).over(history_window) / (
            F.sum(col(lag) * col(lag)).over(history_window) + 10
        )
        return coalesce(coef, lit(0.0)) * col(lag)

    lags = {
        f"lag_{offset}": F.lag(scaled_change, offset, 0.0).over(ordered_series_window())
        for offset in _POOLED_LAGS
    }
    weighted_lags = {
        f"own_{offset}": build_weighted_lag(f"lag_{offset}")
        for offset in _PER_SERIES_LAGS
    }
    series_stats = {
        "scale": avg(when(is_training, F.abs(change))).over(series_window()),
        "training_rows": count_if(is_training).over(series_window()),
    }
    features_df = (
        passed_rows(fact_df)
        .withColumn("naive", F.lag("value").over(ordered_series_window()))
        .withColumns(series_stats)
        .filter(
            (col("training_rows") >= min_rows)
            & (col("scale") > 0)
            & col("naive").isNotNull()
        )
        .withColumn("move", clip(change / col("scale"), 3.0))
        .withColumns(lags)
        .withColumns(weighted_lags)
    )
    predicted = col("naive") + col("scale") * fit_regression(
        features_df.filter(is_training), [*lags, *weighted_lags], scaled_change
    )
    return features_df.filter(~is_training).select(
        *FACT_KEY,
        col("value").alias("actual"),
        "naive",
        "scale",
        predicted.alias("predicted"),
    )
