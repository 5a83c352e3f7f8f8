"""Incrementally refresh the stored dashboard from the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_first,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    when,
)

from bellwether.functions.metrics import is_passed
from bellwether.operators.series import ordered_series_window, passed_rows
from bellwether.plans.build import DASHBOARD_BASIS, LAST_BUILD, Layers, base_tables
from bellwether.plans.models import (
    CHANGES,
    DASHBOARD,
    DASHBOARD_TABLE,
    build_dashboard_rows,
    recession_indicator,
)
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.schemas import FACT_KEY
from bellwether.session import broadcast_if_small, checkpoint
from bellwether.sources.stored import BY_DECADE, DIM, FACT
from bellwether.sources.warehouse import Snapshot, Table

# The rows that the latest refresh inserted, updated or deleted.
LAST_REFRESH = Table(
    "dashboard_last_refresh",
    "series_id string, observation_date date, change_type string, current_value double, value_1yr_ago double, "
    "value_1mo_ago double, rolling_12mo_avg double, rolling_3mo_avg double, obs_year int, obs_month int, "
    "obs_quarter int, yoy_change_pct decimal(18,2), mom_change_pct decimal(18,2)",
    FACT_KEY,
    BY_DECADE,
)


class RebuildNeededError(RuntimeError):
    """Raised when the stored dashboard cannot be refreshed incrementally."""


def find_changed_keys(snapshot: Snapshot, since_version: int) -> DataFrame:
    """Return keys whose passed value was added, changed or removed after `since_version`, with their `old_value`."""
    return (
        snapshot.read_base(FACT.patches)
        .filter(col("patch") > since_version)
        .repartition("series_id")
        .groupBy(*FACT_KEY)
        .agg(
            min_by("passed_before", "patch").alias("old_value"),
            max_by(when(is_passed(), col("value")), "patch").alias("new_value"),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .drop("new_value")
    )


def _get_neighboring_rows(
    fact: DataFrame, changed_keys: DataFrame, num_rows: int
) -> DataFrame:
    """Return the changed keys and the `num_rows` passed rows before and after each, with `old_value` and `value`.

    History is trimmed only after the shuffle, since sorting before it would buffer all the rows of a scan task.
    """
    first_changes = changed_keys.groupBy("series_id").agg(
        F.min("observation_date").alias("first_change")
    )
    histories = passed_rows(fact).join(broadcast_if_small(first_changes), "series_id")
    is_earlier = col("observation_date") < col("first_change")
    desc_window = Window.partitionBy("series_id").orderBy(
        desc_nulls_first("observation_date")
    )
    lookback_offset = count_if(is_earlier).over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_changed = count("is_changed") > 0
    return (
        histories.filter(is_earlier.isNotNull())
        .unionByName(
            changed_keys.withColumn("is_changed", lit(True)), allowMissingColumns=True
        )
        .withColumn("steps_back", lookback_offset)
        .filter(col("steps_back") <= num_rows)
        .groupBy(*FACT_KEY)
        .agg(
            is_changed.alias("is_changed"),
            when(is_changed, F.max("old_value"))
            .otherwise(F.max("value"))
            .alias("old_value"),
            F.max("value").alias("value"),
        )
        .withColumn(
            "is_near",
            F.max("is_changed").over(
                ordered_series_window().rowsBetween(-num_rows, num_rows)
            ),
        )
        .filter("is_near")
    )


def compute_affected_rows(
    fact: DataFrame, changed_keys: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the dashboard keys invalidated by `changed_keys`, with their `change_type` and recomputed metrics.

    A dashboard row depends only on its own value and the preceding year of values. A row included only as lookback
    context therefore has identical old and new trailing windows, even if those windows are truncated.
    """
    neighbors = checkpoint(_get_neighboring_rows(fact, changed_keys, rules.year_rows))
    versions = neighbors.select(
        *FACT_KEY,
        posexplode(array("old_value", "value")).alias("is_new", "observation_value")
    )
    versions = versions.filter(isnotnull("observation_value")).repartition("series_id")
    year_window = (
        Window.partitionBy("series_id", "is_new")
        .orderBy("observation_date")
        .rowsBetween(-rules.year_rows, 0)
    )
    old, new = (F.max(when(col("is_new") == is_new, col("trail"))) for is_new in (0, 1))
    change_type = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
    )
    return (
        versions.withColumn(
            "trail", collect_list("observation_value").over(year_window)
        )
        .groupBy(*FACT_KEY)
        .agg(change_type.alias("change_type"))
        .filter(isnotnull("change_type"))
        .join(
            CHANGES.over(versions.filter("is_new = 1"), rules), list(FACT_KEY), "left"
        )
    )


def refresh_dashboard(layers: Layers) -> DataFrame:
    """Patch and return the rows affected by changes since the last build or refresh.

    Changed keys come from the fact table's patches, so the stored dashboard is never read. Until the next
    build, the catalog exposes it as a view over its base table and patches. No other model is modified.
    """
    transaction = layers.warehouse.begin()
    snapshot = transaction.base
    basis = transaction.base.progress.get(DASHBOARD_BASIS)
    if basis is None:
        raise RebuildNeededError(
            "the dashboard has not been built as a table from this warehouse; build it first"
        )
    if basis.get("tables") != base_tables(snapshot):
        raise RebuildNeededError(
            "the fact table or the metadata was replaced since the last build; build again"
        )

    rules = Rules(**snapshot.progress[LAST_BUILD]["rules"])
    fact = snapshot.read(FACT)
    transaction.replace(
        LAST_REFRESH,
        compute_affected_rows(
            fact, find_changed_keys(snapshot, basis["version"]), rules
        ),
    )

    affected = transaction.staged.read(LAST_REFRESH)
    is_deleted = col("change_type") == "delete"
    upserts = build_dashboard_rows(
        affected.filter(~is_deleted),
        snapshot.read(DIM),
        recession_indicator(fact, rules),
        rules,
    )
    patch = upserts.unionByName(
        affected.filter(is_deleted).select(*FACT_KEY), allowMissingColumns=True
    )
    transaction.patch(
        DASHBOARD_TABLE, patch.withColumn("is_deleted", isnull("current_value"))
    )
    transaction.progress[DASHBOARD_BASIS] = basis | {"version": snapshot.version}
    transaction.commit()
    layers.create_databases()
    transaction.staged.publish(DASHBOARD_TABLE, layers.name_of(DASHBOARD))
    return affected
