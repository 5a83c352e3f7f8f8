"""Tests for the layered models on small, hand-checkable series, and for their materialization in the catalog."""

from decimal import Decimal

import pytest

from bellwether.jobs.load import backfill
from bellwether.plans import data_tests, models
from bellwether.plans.build import Layers, build_models, publish_warehouse
from bellwether.rules import Rules
from bellwether.sources.stored import DIM, FACT, import_tables
from tests.helpers import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    collect_column,
    make_fact_df,
    fact_row,
    make_df,
    month,
    to_sorted_rows,
)


def create_metadata_df(spark, *series_ids):
    return make_df(
        spark,
        [(series_id, "Name", "Monthly", "Index", "Office") for series_id in series_ids],
        "dim_series",
    )


def test_staging_keeps_only_values_flagged_exactly_passed(spark):
    flags = ["PASSED", "passed", "PASSED ", "FAILED", None]
    rows = [
        fact_row("A", month(10 + index), 1, flag) for index, flag in enumerate(flags)
    ]
    staged_df = models.staging_observations(
        make_df(spark, [*rows, fact_row("A", month(0), None)], "fact_observations")
    )
    assert staged_df.select(
        "observation_value", "obs_year", "obs_month", "obs_quarter"
    ).collect() == [(1.0, 2020, 11, 4)]


def test_yoy_lag_is_twelve_rows_regardless_of_frequency(spark):
    quarterly_df = make_df(
        spark,
        [fact_row("Q", month(3 * index), index + 1) for index in range(14)],
        "fact_observations",
    )
    changes_df = models.yoy_changes(quarterly_df)
    assert collect_column(changes_df, "value_1yr_ago") == [None] * 12 + [1.0, 2.0]
    assert collect_column(changes_df, "yoy_change_pct")[-2:] == [
        Decimal(1200),
        Decimal(600),
    ]


def test_rolling_means_include_partial_windows_for_every_series(spark):
    changes_df = models.yoy_changes(make_fact_df(spark, A=[3, 6, 9, 12], B=[100]))
    assert collect_column(
        changes_df, "rolling_3mo_avg", "series_id", "observation_date"
    ) == [3.0, 4.5, 6.0, 9.0, 100.0]
    assert collect_column(
        changes_df, "rolling_12mo_avg", "series_id", "observation_date"
    ) == [3.0, 4.5, 6.0, 7.5, 100.0]


def test_sahm_gap_uses_minimum_value_not_minimum_rolling_mean(spark):
    indicator_df = models.recession_indicator(
        make_fact_df(spark, UNRATE=[4, 4, 3, *[4] * 12], OTHER=[0, 9])
    )
    assert collect_column(indicator_df, "unrate_12mo_min") == [
        4.0,
        4.0,
        *[3.0] * 12,
        4.0,
    ]
    assert collect_column(indicator_df, "recession_signal") == [
        False,
        False,
        *[True] * 12,
        False,
    ]


def test_sahm_gap_rounded_up_to_threshold_does_not_trigger_signal(spark):
    last_row = (
        models.recession_indicator(make_fact_df(spark, UNRATE=[4, 4.998]))
        .orderBy("observation_date")
        .tail(1)[0]
    )
    assert (last_row.sahm_rule_value, last_row.recession_signal) == (
        Decimal("0.50"),
        False,
    )
    assert last_row.economic_regime == "ELEVATED RISK"


def test_trend_uses_rounded_change_and_status_uses_band_around_average(spark):
    dashboard_df = models.economic_dashboard(
        make_fact_df(spark, A=[1000, 1000.01, 1200, 0, 5]), create_metadata_df(spark)
    )
    assert collect_column(dashboard_df, "trend_direction") == [
        "FLAT",
        "FLAT",
        "UP",
        "DOWN",
        "FLAT",
    ]
    assert (
        collect_column(dashboard_df, "value_status")
        == ["NORMAL"] * 2 + ["ABOVE_AVERAGE"] + ["BELOW_AVERAGE"] * 2
    )


def test_dashboard_keeps_all_rows_and_sets_regime_only_for_focus_series(spark):
    fact_df = make_fact_df(spark, UNRATE=[4], TWICE=[1], UNLISTED=[2])
    dashboard_df = models.economic_dashboard(
        fact_df, create_metadata_df(spark, "UNRATE", "TWICE", "TWICE", "twice", None)
    )
    assert sorted(
        dashboard_df.select("series_id", "series_name", "economic_regime").collect()
    ) == [
        ("TWICE", "Name", None),
        ("TWICE", "Name", None),
        ("UNLISTED", None, None),
        ("UNRATE", "Name", "NORMAL"),
    ]


@pytest.mark.parametrize("focus", ["STATE", "it's {odd}"])
def test_rules_configure_focus_series_and_thresholds(spark, focus):
    rules = Rules(focus, year_rows=2, short_rows=1, regime_thresholds=(3, 2, 1))
    indicator_df = models.recession_indicator(
        make_fact_df(spark, **{focus: [1, 2, 4, 7]}, UNRATE=[1]), rules
    )
    assert collect_column(indicator_df, "economic_regime") == [
        "NORMAL",
        "WATCH",
        "ELEVATED RISK",
        "RECESSION SIGNAL",
    ]


def test_build_creates_views_and_table_in_their_layers_and_rebuild_replaces_them(
    spark, layers
):
    dim_df = create_metadata_df(spark, "UNRATE", "UNRATE")
    for fact_df in (
        make_fact_df(spark, UNRATE=[4, 5, 6], OLD=[1]),
        make_fact_df(spark, UNRATE=[4, 5], NEW=[1, 2, 3]),
    ):
        import_tables(layers.warehouse, {FACT: fact_df, DIM: dim_df})
        build_models(layers)
        assert_same_rows(
            layers.read(models.DASHBOARD), models.economic_dashboard(fact_df, dim_df)
        )
        assert_same_rows(layers.read(models.CHANGES), models.yoy_changes(fact_df))

    entries = [
        spark.catalog.getTable(layers.name(model.layer, model.name))
        for model in models.MODELS
    ]
    assert [
        (entry.database.removeprefix(layers.prefix), entry.tableType)
        for entry in entries
    ] == [
        ("staging", "VIEW"),
        ("intermediate", "VIEW"),
        ("intermediate", "VIEW"),
        ("mart", "EXTERNAL"),
    ]
    failed_df = (
        data_tests.run_model_tests(layers)
        .filter("status = 'fail'")
        .select("model", "test_name", "failures")
    )
    assert sorted(failed_df.collect()) == [
        ("economic_dashboard", "not_null", 3),
        ("economic_dashboard", "unique", 2),
    ]


def test_views_reflect_loads_immediately_while_tables_stay_stale(spark, layers):
    def get_storage_and_row_counts(target_layers: Layers) -> list[tuple]:
        return [
            (target_layers.stored_as(model), target_layers.read(model).count())
            for model in models.MODELS
        ]

    import_tables(
        layers.warehouse,
        {
            FACT: make_fact_df(spark, UNRATE=[4, 5]),
            DIM: create_metadata_df(spark, "UNRATE", "UNRATE"),
        },
    )
    build_models(
        layers, stored_as={"yoy_changes": "table", "economic_dashboard": "view"}
    )
    expected_df = models.economic_dashboard(
        layers.warehouse.read(FACT), layers.warehouse.read(DIM)
    )
    backfill(
        layers.warehouse,
        make_df(
            spark,
            [("UNRATE", DEFAULT_TIMESTAMP, 0, "2020-03-01", "6", DEFAULT_TIMESTAMP)],
            "raw_observations",
        ),
    )
    assert get_storage_and_row_counts(layers) == [
        ("view", 3),
        ("table", 2),
        ("view", 2),
        ("view", 4),
    ]
    assert_same_rows(layers.read(models.DASHBOARD), expected_df)

    other_layers = Layers(layers.warehouse, f"other_{layers.prefix}")
    publish_warehouse(other_layers)
    assert get_storage_and_row_counts(other_layers) == get_storage_and_row_counts(
        layers
    )
    with pytest.raises(ValueError, match="cannot store"):
        build_models(layers, stored_as={"yoy": "table"})


def test_custom_data_tests_run_on_arbitrary_columns(spark, layers):
    import_tables(
        layers.warehouse, {FACT: make_fact_df(spark, A=[1, 1, 1, 1], B=[2, 2])}
    )
    build_models(layers)
    test_specs = [
        ("value_1mo_ago", "not_null"),
        ("value_1mo_ago", "unique"),
        ("series_id,obs_month", "unique"),
    ]
    report_df = data_tests.run_declared_tests(
        layers, [data_tests.ModelTest("yoy_changes", *spec) for spec in test_specs]
    )
    assert [row[1:] for row in to_sorted_rows(report_df)] == [
        ("series_id,obs_month", "unique", 6, 0, 0, "pass"),
        ("value_1mo_ago", "not_null", 6, 2, 2, "fail"),
        ("value_1mo_ago", "unique", 6, 1, 3, "fail"),
    ]


def test_not_null_tests_store_failing_rows(spark, tmp_path):
    dim_df = make_df(
        spark,
        [("A", None, "", None, "null"), ("B", "Name", "Daily", None, "Office")],
        "dim_series",
    )
    report_df = data_tests.run_not_null_tests({"dim_series": dim_df}, str(tmp_path))
    assert dict(
        report_df.filter("status = 'fail'").select("column_name", "failures").collect()
    ) == {
        "series_name": 1,
        "units": 2,
    }
    failures_df = spark.read.parquet(str(tmp_path / "dim_series")).select(
        "column_name", "series_id"
    )
    assert sorted(failures_df.collect()) == [
        ("series_name", "A"),
        ("units", "A"),
        ("units", "B"),
    ]


def test_find_duplicate_keys_ignores_nulls(spark):
    df = make_df(spark, [(1,), (1,), (2,), (None,), (None,)], "id int")
    assert data_tests.find_duplicate_keys(df, ["id"]).collect() == [(1, 2)]


@pytest.mark.parametrize(
    "nonsense",
    [{"short_rows": 0}, {"short_rows": 13}, {"regime_thresholds": (0.1, 0.3, 0.5)}],
)
def test_invalid_rules_are_rejected(nonsense):
    with pytest.raises(ValueError):
        Rules(**nonsense)
