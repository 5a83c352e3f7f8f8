"""Entry points that build and test the models from the tables in a data directory."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from bellwether.jobs.flags import apply_reviews
from bellwether.jobs.load import catch_up, load_day
from bellwether.plans import data_tests
from bellwether.plans.build import (
    Layers,
    build_models,
    publish_views,
    create_scratch_layers,
)
from bellwether.plans.data_tests import ModelTest
from bellwether.plans.models import (
    CHANGES,
    DASHBOARD,
    MODELS,
    RECESSION,
    STAGING,
    Model,
    View,
)
from bellwether.plans.refresh import refresh_dashboard
from bellwether.rules import DEFAULT_RULES
from bellwether.schemas import FACT_KEY
from bellwether.session import checkpoint, run_folder
from bellwether.sources.catalog import TABLE, VIEW
from bellwether.sources.landing import landing_table
from bellwether.sources.stored import DIM, FACT
from bellwether.sources.tables import empty_frame, read_table

DECLARED_TESTS = (
    ModelTest(STAGING.name, "observation_value", "not_null"),
    ModelTest(STAGING.name, "is_revised", "not_null"),
    ModelTest(STAGING.name, "series_id,observation_date", "unique"),
    ModelTest(CHANGES.name, "yoy_change_pct", "not_null"),
    ModelTest(CHANGES.name, "mom_change_pct", "not_null"),
    ModelTest(CHANGES.name, "series_id,obs_year,obs_month", "unique"),
    ModelTest(RECESSION.name, "observation_date", "not_null"),
    ModelTest(RECESSION.name, "observation_date", "unique"),
    ModelTest(DASHBOARD.name, "frequency", "not_null"),
    ModelTest(DASHBOARD.name, "source", "not_null"),
    ModelTest(DASHBOARD.name, "series_name,observation_date", "unique"),
)

_MEASURES = (
    "current_value",
    "yoy_change_pct",
    "mom_change_pct",
    "rolling_12mo_avg",
    "rolling_3mo_avg",
)


def _publish_and_read(spark: SparkSession, data_dir: str, view: View) -> DataFrame:
    layers = create_scratch_layers(spark, data_dir)
    publish_views(layers, data_dir, up_to=view)
    return layers.read(view)


def _build_scratch_models(spark: SparkSession, data_dir: str) -> Layers:
    layers = create_scratch_layers(spark, data_dir, FACT, DIM)
    build_models(layers)
    return layers


def _summary_aggregates(model: Model) -> list[Column]:
    value_column = {STAGING: "observation_value", RECESSION: "unrate"}.get(
        model, "current_value"
    )
    last_date = F.max("observation_date").alias("last_date")
    return [
        count("*").alias("model_rows"),
        last_date,
        F.sum(value_column).alias("value_sum"),
    ]


def staging_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: observations that passed quality checks, with calendar fields."""
    return _publish_and_read(spark, data_dir, STAGING)


def yoy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate view of year-ago and month-ago values, percentage changes and rolling means."""
    return _publish_and_read(spark, data_dir, CHANGES)


def recession_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate view of the national unemployment rate's recession signal and regime."""
    return _publish_and_read(spark, data_dir, RECESSION)


def economic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard table from the mart layer, with all metrics per series and date."""
    layers = create_scratch_layers(spark, data_dir)
    build_models(layers, data_dir)
    return layers.read(DASHBOARD)


def model_build_with_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and report their unique and not-null tests."""
    layers = create_scratch_layers(spark, data_dir)
    build_models(layers, data_dir)
    return data_tests.run_model_tests(layers)


def declared_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and run a list of unique and not-null tests declared per model and column."""
    layers = create_scratch_layers(spark, data_dir)
    build_models(layers, data_dir)
    return data_tests.run_declared_tests(layers, DECLARED_TESTS)


def model_views_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build once, then summarize every model after each daily load: views stay current while the table goes stale."""
    layers = _build_scratch_models(spark, data_dir)
    landing = landing_table(spark, data_dir)
    schema = "run_date date, model string, series_id string, model_rows long, last_date date, value_sum double"
    daily_summaries = [empty_frame(spark, schema)]
    for day in landing.days():
        load_day(layers.warehouse, landing, day)
        model_summaries = []
        for model in MODELS:
            series = (
                lit(DEFAULT_RULES.focus_series) if model is RECESSION else "series_id"
            )
            model_summaries.append(
                layers.read(model)
                .groupBy(lit(day), lit(model.name), series)
                .agg(*_summary_aggregates(model))
            )
        daily_summaries.append(checkpoint(reduce(DataFrame.union, model_summaries)))
    return reduce(DataFrame.union, daily_summaries)


def model_storage_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the changes as a table and the dashboard as a view, and summarize all models across a load and rebuild."""
    layers = _build_scratch_models(spark, data_dir)
    overrides = {CHANGES.name: TABLE, DASHBOARD.name: VIEW}
    steps = {
        "default": lambda: None,
        "overridden": lambda: build_models(layers, stored_as=overrides),
        "loaded": lambda: catch_up(layers.warehouse, landing_table(spark, data_dir)),
        "rebuilt": lambda: build_models(layers, stored_as=overrides),
    }
    stage_summaries = []
    for stage, step in steps.items():
        step()
        model_summaries = []
        for model in MODELS:
            labels = {
                "stage": stage,
                "model": model.name,
                "stored_as": layers.stored_as(model),
            }
            label_columns = [lit(label).alias(name) for name, label in labels.items()]
            model_summaries.append(
                layers.read(model).select(*label_columns, *_summary_aggregates(model))
            )
        stage_summaries.append(checkpoint(reduce(DataFrame.union, model_summaries)))
    return reduce(DataFrame.union, stage_summaries)


def dashboard_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard, load the landed files, then merge and return only the affected rows."""
    layers = _build_scratch_models(spark, data_dir)
    catch_up(layers.warehouse, landing_table(spark, data_dir))
    return refresh_dashboard(layers).select(*FACT_KEY, "change_type", *_MEASURES)


def dashboard_refresh_after_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality flag reviews and return the dashboard rows that are deleted, inserted or updated as a result."""
    layers = _build_scratch_models(spark, data_dir)
    apply_reviews(layers.warehouse, read_table(spark, data_dir, "flag_reviews"))
    affected_keys = refresh_dashboard(layers).select(*FACT_KEY, "change_type")
    metric_aggs = (
        F.max(name).alias(name)
        for name in (*_MEASURES, "sahm_rule_value", "economic_regime")
    )
    grouped = affected_keys.join(
        layers.read(DASHBOARD), list(FACT_KEY), "left"
    ).groupBy(affected_keys.columns)
    return grouped.agg(count("current_value").alias("dashboard_rows"), *metric_aggs)


def data_test_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates that occur more than once in a feed capture. An empty result means the test passed."""
    return data_tests.find_duplicate_dates(
        read_table(spark, data_dir, "raw_observations")
    )


def data_test_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared not-null tests on the input tables and write failing rows to the shared folder."""
    tables = {
        name: read_table(spark, data_dir, name) for name in data_tests.NOT_NULL_TESTS
    }
    return data_tests.run_not_null_tests(tables, run_folder(spark, "null_rows"))


def data_test_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags, statuses and frequencies outside their accepted values, which exact comparisons silently miss."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name, _ in data_tests.ACCEPTED_VALUES
    }
    return data_tests.run_accepted_values_tests(tables)
