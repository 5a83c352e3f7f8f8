"""Entry points that fit the statistical models to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bellwether.learning import (
    breaks,
    classifiers,
    factors,
    filters,
    forecasts,
    lockstep,
    nowcast,
    seasonal,
    similarity,
    switching,
)
from bellwether.sources.tables import read_table, read_tables

FACT, DIM = "fact_observations", "dim_series"


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed level, slope and one-step-ahead forecast for each row of every series."""
    return filters.exponential_smoothing(read_table(spark, data_dir, FACT))


def trend_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' quarterly means into a long-run trend and a business cycle."""
    return filters.trend_and_cycle(read_table(spark, data_dir, FACT))


def structural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at level shifts to detect rebasings and methodology changes."""
    return breaks.level_segments(read_table(spark, data_dir, FACT))


def regime_switching_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly downturn probabilities for unemployment rate series with a two-state regime-switching model."""
    return switching.downturn_regimes(*read_tables(spark, data_dir, FACT, DIM))


def common_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monthly factor that explains the most variance across all series."""
    return factors.common_factor(read_table(spark, data_dir, FACT))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series that were highly correlated from 2020 to 2024, directly or transitively."""
    return lockstep.correlated_groups(
        similarity.change_vectors(read_table(spark, data_dir, FACT))
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of series that were strongly correlated from 2020 to 2024. The approximate search may miss a few."""
    return similarity.correlated_pairs(
        similarity.change_vectors(read_table(spark, data_dir, FACT))
    )


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign series to eight clusters based on their change vectors from 2020 to 2024."""
    return similarity.cluster_series(
        similarity.change_vectors(read_table(spark, data_dir, FACT))
    )


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next three observations of each series with a per-series AR(3) model."""
    return forecasts.autoregressive_forecast(read_table(spark, data_dir, FACT))


def pooled_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a pooled model's one-step-ahead forecasts from 2024 onwards against a naive last-value baseline."""
    return forecasts.pooled_backtest(read_table(spark, data_dir, FACT))


def seasonal_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a seasonal model per series and return year-ahead forecasts with prediction intervals."""
    return seasonal.seasonal_forecasts(*read_tables(spark, data_dir, FACT, DIM))


def mixed_frequency_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily nowcasts of each quarterly series' unpublished quarters from higher-frequency series."""
    return nowcast.nowcasts(
        *read_tables(spark, data_dir, FACT, "raw_observations", DIM)
    )


def downturn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict downturn probabilities from 2020 onwards with a model trained on earlier downturn labels."""
    return classifiers.downturn_probabilities(
        *read_tables(spark, data_dir, FACT, "downturn_labels")
    )


def quality_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fault probabilities for stored values from 2020 onwards with a model trained on earlier quality flags."""
    return classifiers.fault_probabilities(read_table(spark, data_dir, FACT))
