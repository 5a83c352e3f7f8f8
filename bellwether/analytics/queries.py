"""Entry points that run each report against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bellwether.analytics import (
    cycles,
    headlines,
    indices,
    inventory,
    landing_audit,
    load_quality,
    regimes,
    resampling,
    revisions,
    sketches,
    timing,
)
from bellwether.jobs.exports import export_csv, write_table
from bellwether.operators.series import passed_rows
from bellwether.session import run_folder
from bellwether.sources.tables import read_table, read_tables

FACT = "fact_observations"
FEED = "raw_observations"
DIM = "dim_series"
CATALOG = "series_catalog"


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed file and check its name, folder and record count against its content."""
    return landing_audit.file_audit(read_table(spark, data_dir, "landing_files"))


def run_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile run summaries with the files in the landing area."""
    return landing_audit.summary_reconciliation(
        read_table(spark, data_dir, "landing_files")
    )


def quality_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day load quality metrics."""
    return load_quality.daily_scorecard(read_table(spark, data_dir, "quality_run_log"))


def quality_warning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that were below the quality threshold for three or more consecutive logged days."""
    return load_quality.warning_streaks(read_table(spark, data_dir, "quality_run_log"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orphaned and missing series across the catalog, dimension and fact tables."""
    return inventory.coverage(*read_tables(spark, data_dir, CATALOG, DIM, FACT))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, date range and summary statistics for every stored series."""
    return inventory.profile(read_table(spark, data_dir, FACT))


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' median observation interval and whether the series is stale."""
    return inventory.freshness(read_table(spark, data_dir, FACT))


def frequency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each series' declared frequency against the spacing of its observation dates."""
    return inventory.frequency_audit(*read_tables(spark, data_dir, FACT, DIM))


def monthly_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months in monthly series, which misalign the models' row-based lags."""
    return inventory.monthly_gaps(*read_tables(spark, data_dir, FACT, DIM))


def duplicate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical series stored under different IDs."""
    return inventory.find_duplicate_series(read_table(spark, data_dir, FACT))


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each series using a rolling z-score."""
    return inventory.find_outliers(read_table(spark, data_dir, FACT))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of every observation, with its validity interval."""
    return write_table(
        revisions.version_history(read_table(spark, data_dir, FEED)),
        run_folder(spark, "history"),
    )


def point_in_time_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots as of the backtest cutoffs."""
    return revisions.values_as_of(read_table(spark, data_dir, FEED))


def revision_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency, magnitude and direction of revisions per series."""
    return revisions.revision_statistics(read_table(spark, data_dir, FEED))


def transient_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that were wrong in a single capture, indicating delivery errors rather than revisions."""
    return revisions.transient_values(
        revisions.version_history(read_table(spark, data_dir, FEED))
    )


def release_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' publication lag to help schedule polling."""
    return revisions.release_lags(read_table(spark, data_dir, FEED))


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserts, updates and deletes between consecutive captures of each series."""
    return revisions.capture_changes(read_table(spark, data_dir, FEED))


def realtime_signal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each capture's real-time regime with the regime after revisions."""
    return revisions.realtime_regimes(read_table(spark, data_dir, FEED))


def recession_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recession signal and regime for every series."""
    return regimes.signal_by_series(read_table(spark, data_dir, FACT))


def regime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each unemployment rate series into contiguous regime episodes."""
    return regimes.episodes(*read_tables(spark, data_dir, FACT, DIM))


def regime_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly regime counts and the share of unemployment rate series signaling a recession."""
    return regimes.breadth(*read_tables(spark, data_dir, FACT, DIM))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month regime transition probabilities for unemployment rate series."""
    return regimes.transitions(*read_tables(spark, data_dir, FACT, DIM))


def regime_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every passed observation to the national regime as of its observation date."""
    fact_df = read_table(spark, data_dir, FACT)
    return regimes.with_national_regime(passed_rows(fact_df), fact_df)


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the three regime thresholds against labeled downturns."""
    return regimes.backtest(*read_tables(spark, data_dir, FACT, "downturn_labels"))


def signal_detection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the signal detected each labeled downturn, and the detection lag."""
    return regimes.detection_lag(*read_tables(spark, data_dir, FACT, "downturn_labels"))


def dashboard_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest value, changes, trend, status and historical percentile rank for dashboard tiles."""
    return headlines.latest_observations(*read_tables(spark, data_dir, FACT, CATALOG))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest year-over-year changes in each direction per month."""
    return headlines.top_movers(read_table(spark, data_dir, FACT))


def trend_diffusion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diffusion index of rising versus falling series per source and month."""
    return headlines.diffusion_index(*read_tables(spark, data_dir, FACT, DIM))


def calendar_yoy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-based year-over-year changes for series of any frequency."""
    return resampling.calendar_changes(read_table(spark, data_dir, FACT))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every series by month, quarter and year."""
    return resampling.period_aggregates(read_table(spark, data_dir, FACT))


def monthly_panel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a monthly panel and fill missing months."""
    return resampling.monthly_panel(read_table(spark, data_dir, FACT))


def year_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a year-by-month pivot table of every series to CSV and return it."""
    return export_csv(
        resampling.pivot_year_by_month(read_table(spark, data_dir, FACT)),
        run_folder(spark, "cross_table"),
    )


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend, seasonal component and seasonally adjusted value per series and month."""
    return resampling.seasonal_adjustment(read_table(spark, data_dir, FACT))


def rebased_index_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase every series to 100 and compute its drawdown from the running peak."""
    return indices.rebased_drawdown(read_table(spark, data_dir, FACT))


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' lead-lag correlation with the national unemployment rate."""
    return timing.lead_lag_correlation(read_table(spark, data_dir, FACT))


def granger_causality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each series Granger-causes changes in the national unemployment rate, using one lag."""
    return timing.granger_tests(read_table(spark, data_dir, FACT))


def downturn_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every series on the start of each national downturn and compare its path with earlier downturns."""
    return cycles.downturn_paths(*read_tables(spark, data_dir, FACT, "downturn_labels"))


def turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each series' alternating cyclical peaks and troughs, with the duration and change of each phase."""
    return cycles.turning_points(read_table(spark, data_dir, FACT))


def composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly composite index per source from its series' standardized changes."""
    return indices.composite_index(*read_tables(spark, data_dir, FACT, DIM))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of percentage changes per year, for dashboard bands and alert thresholds."""
    return sketches.change_quantiles(read_table(spark, data_dir, FACT))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and observation counts in the feed, per month and overall."""
    return sketches.distinct_counts(read_table(spark, data_dir, FEED))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter series in the feed, with estimated row counts."""
    return sketches.heavy_series(read_table(spark, data_dir, FEED))
