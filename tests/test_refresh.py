"""Tests that an incremental refresh produces the same table as a full rebuild while rewriting less data."""

from datetime import date

import pytest

from bellwether.jobs.dimension import merge_catalog
from bellwether.jobs.flags import apply_reviews, flag_decimal_errors
from bellwether.jobs.load import backfill, load_day
from bellwether.jobs.upkeep import tidy_up
from bellwether.plans.build import Layers, build_models
from bellwether.plans.models import (
    CHANGES,
    DASHBOARD,
    DASHBOARD_TABLE,
    economic_dashboard,
    yoy_changes,
)
from bellwether.plans.refresh import RebuildNeededError, refresh_dashboard
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.sources.landing import landing_table
from bellwether.sources.stored import DIM, FACT, import_tables
from bellwether.sources.tables import read_table
from tests.helpers import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    changed_partitions,
    collect_column,
    make_fact_df,
    make_df,
    month,
    monthly_fact,
    to_sorted_rows,
)


def assert_equals_rebuild(layers: Layers, rules: Rules = DEFAULT_RULES) -> None:
    fact_df = layers.warehouse.read(FACT)
    dim_df = layers.warehouse.read(DIM)
    assert_same_rows(layers.read(DASHBOARD), economic_dashboard(fact_df, dim_df, rules))
    assert_same_rows(layers.read(CHANGES), yoy_changes(fact_df, rules))


def test_refreshes_between_loads_match_full_rebuild(spark, layers, odd_dir):
    import_tables(
        layers.warehouse,
        {table: read_table(spark, odd_dir, table.name) for table in (FACT, DIM)},
    )
    build_models(layers)
    for day in (date(2025, 7, 1), date(2025, 7, 3)):
        load_day(layers.warehouse, landing_table(spark, odd_dir), day)
        assert not refresh_dashboard(layers).isEmpty()
    assert refresh_dashboard(layers).isEmpty()
    assert_equals_rebuild(layers)


def test_revision_refreshes_yoy_window_across_partitions_using_build_rules(
    spark, layers
):
    rules = Rules("A", year_rows=4)
    warehouse = layers.warehouse
    rows = monthly_fact("A", range(1, 200), first_year=2009) + monthly_fact(
        "B", range(1, 200), first_year=2009
    )
    import_tables(warehouse, {FACT: make_df(spark, rows, "fact_observations")})
    build_models(layers, rules=rules)
    build_snapshot = warehouse.snapshot()
    backfill(
        warehouse,
        make_df(
            spark,
            [("A", DEFAULT_TIMESTAMP, 0, "2009-11-01", "0.5", DEFAULT_TIMESTAMP)],
            "raw_observations",
        ),
    )

    assert collect_column(refresh_dashboard(layers), "observation_date") == [
        month(index, 2009) for index in range(10, 15)
    ]
    assert (
        changed_partitions(build_snapshot, warehouse.snapshot(), DASHBOARD_TABLE) == []
    )
    assert warehouse.read(DASHBOARD_TABLE.patches).count() == 5
    assert_equals_rebuild(layers, rules)


def test_value_flagged_for_review_is_deleted_from_dashboard(spark, layers):
    import_tables(
        layers.warehouse,
        {FACT: make_fact_df(spark, UNRATE=[4.0, 41.0, 4.2, 4.3], JUMP=[1, 10, 10])},
    )
    build_models(layers)
    assert to_sorted_rows(flag_decimal_errors(layers.warehouse)) == [
        ("UNRATE", month(1), 41.0, 1, 4.1)
    ]
    flagged_df = layers.warehouse.read(FACT).filter("quality_flag <> 'PASSED'")
    assert to_sorted_rows(flagged_df.select("quality_flag", "value")) == [
        ("REVIEW", 41.0)
    ]
    assert collect_column(refresh_dashboard(layers), "change_type") == [
        "delete",
        "update",
        "update",
    ]
    assert_equals_rebuild(layers)


def test_flag_reviews_delete_and_restore_rows_idempotently(spark, layers, odd_dir):
    import_tables(
        layers.warehouse,
        {table: read_table(spark, odd_dir, table.name) for table in (FACT, DIM)},
    )
    build_models(layers)
    for expected_change_types in ({"delete", "insert", "update"}, set()):
        apply_reviews(layers.warehouse, read_table(spark, odd_dir, "flag_reviews"))
        assert (
            set(collect_column(refresh_dashboard(layers), "change_type"))
            == expected_change_types
        )
    assert layers.read(DASHBOARD).filter("series_id = 'TWIN1'").isEmpty()
    assert_equals_rebuild(layers)


@pytest.mark.parametrize(("months", "is_folded"), [(3, True), (3000, False)])
def test_compacting_or_merging_patches_preserves_change_tracking(
    spark, layers, months, is_folded
):
    warehouse = layers.warehouse
    import_tables(warehouse, {FACT: make_fact_df(spark, UNRATE=range(months))})
    build_models(layers)
    build_snapshot = warehouse.snapshot()
    for value in ("7", "8"):
        backfill(
            warehouse,
            make_df(
                spark,
                [
                    (
                        "UNRATE",
                        DEFAULT_TIMESTAMP,
                        0,
                        "2020-02-01",
                        value,
                        DEFAULT_TIMESTAMP,
                    )
                ],
                "raw_observations",
            ),
        )
        tidy_up(warehouse, max_writes=2)
    assert len(warehouse.snapshot().writes(FACT.patches)) == 1
    assert (
        warehouse.snapshot().writes(FACT) != build_snapshot.writes(FACT)
    ) == is_folded
    assert refresh_dashboard(layers).count() == min(months - 1, 13)
    assert_equals_rebuild(layers)


def test_refresh_raises_before_first_build_or_after_metadata_change(spark, layers):
    import_tables(layers.warehouse, {FACT: make_fact_df(spark, A=[1])})
    with pytest.raises(RebuildNeededError, match="not been built"):
        refresh_dashboard(layers)
    build_models(layers)
    merge_catalog(layers.warehouse, make_df(spark, [("A", "Name")], "series_catalog"))
    with pytest.raises(RebuildNeededError, match="metadata"):
        refresh_dashboard(layers)
