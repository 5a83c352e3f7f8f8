"""Publish the models in the Spark catalog, one database per layer."""

import posixpath
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from bellwether.functions.formulas import quote_literal
from bellwether.plans.models import (
    CHANGES,
    DASHBOARD,
    DASHBOARD_TABLE,
    MODELS,
    RECESSION,
    VIEWS,
    Model,
    View,
    dashboard_sql,
    whole_dashboard,
)
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.schemas import INPUT_SCHEMAS
from bellwether.session import tuned, scale_shuffle_partitions
from bellwether.sources import catalog
from bellwether.sources.catalog import TABLE, VIEW
from bellwether.sources.files import Folder
from bellwether.sources.stored import (
    BY_DECADE,
    DIM,
    FACT,
    QUALITY_LOG,
    create_scratch_warehouse,
)
from bellwether.sources.tables import table_path, table_size
from bellwether.sources.warehouse import FOLLOWERS, Snapshot, Table, Warehouse

SOURCE_LAYER = "raw"
LAYER_STORAGE = {"staging": VIEW, "intermediate": VIEW, "mart": TABLE}

# Progress key for the rules and materializations used by the last build.
LAST_BUILD = "last_build"
# Progress key for the base tables and patch version that the stored dashboard reflects.
DASHBOARD_BASIS = "dashboard_basis"


class Layers:
    """The databases `<prefix>raw`, `<prefix>staging`, `<prefix>intermediate` and `<prefix>mart`.

    Tables are external: they point at warehouse folders and are replaced by updating their location.
    """

    def __init__(self, warehouse: Warehouse, prefix: str = ""):
        self.spark = tuned(warehouse.spark)
        self.warehouse = warehouse
        self.prefix = prefix

    def name(self, layer: str, name: str) -> str:
        return f"`{self.prefix}{layer}`.`{name}`"

    def name_of(self, model: Model) -> str:
        return self.name(model.layer, model.name)

    def read(self, model: Model) -> DataFrame:
        return self.spark.table(self.name_of(model))

    def stored_as(self, model: Model) -> str | None:
        """Return the model's relation type in the catalog: `view` or `table`."""
        return catalog.get_relation_type(self.spark, self.name_of(model))

    def create_databases(self) -> None:
        for layer in (SOURCE_LAYER, *LAYER_STORAGE):
            location = quote_literal(self.warehouse.root / f"_layers/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}` LOCATION {location}"
            )


def create_scratch_layers(spark: SparkSession, data_dir: str, *tables: Table) -> Layers:
    """Create layers over a scratch warehouse, prefixed with its name to avoid overwriting existing models."""
    warehouse = create_scratch_warehouse(spark, data_dir, "models", *tables)
    return Layers(warehouse, prefix=f"{posixpath.basename(warehouse.root.path)}_")


def base_tables(snapshot: Snapshot) -> dict[str, list[str]]:
    """Return the writes that make up each of the dashboard's source tables, excluding patches."""
    return {table.name: snapshot.writes(table) for table in (FACT, DIM)}


def _fact_size(spark: SparkSession, source: Snapshot | str) -> int:
    """Return the size in bytes of the fact table in a warehouse (excluding patches) or a data folder."""
    if isinstance(source, Snapshot):
        return sum(
            source.root.size(f"{FACT.name}/{write}") for write in source.writes(FACT)
        )
    return table_size(spark, source, FACT.name)


def _publish_sources(layers: Layers, source: Snapshot | str, *tables: Table) -> None:
    """Register tables from a warehouse or a data folder in the source layer."""
    scale_shuffle_partitions(layers.spark, _fact_size(layers.spark, source))
    layers.create_databases()
    for table in tables:
        name = layers.name(SOURCE_LAYER, table.name)
        if isinstance(source, Snapshot):
            source.publish(table, name)
        else:
            # The catalog would resolve a relative path against the database location.
            absolute_path = Folder(layers.spark, table_path(source, table.name)).path
            catalog.publish_table(
                layers.spark, name, INPUT_SCHEMAS[table.name], absolute_path
            )


def _model_sql(layers: Layers, model: Model, rules: Rules) -> str:
    """Render a model's SQL with the catalog names of its upstream relations."""
    if model is DASHBOARD:
        dim = layers.name(SOURCE_LAYER, DIM.name)
        changes = layers.name_of(CHANGES)
        recession = layers.name_of(RECESSION)
        return dashboard_sql(rules).format(
            changes=changes, recession=recession, dim=dim
        )
    sources = [layers.name(SOURCE_LAYER, FACT.name), *map(layers.name_of, VIEWS)]
    return model.sql(rules).format(source=sources[VIEWS.index(model)])


def _model_table(layers: Layers, model: Model, rules: Rules) -> Table:
    if model is DASHBOARD:
        return DASHBOARD_TABLE
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in layers.spark.sql(_model_sql(layers, model, rules)).dtypes
    )
    return Table(
        model.name, schema, model.key, BY_DECADE, bucketed="series_id" in model.key
    )


def publish_views(
    layers: Layers, data_dir: str, up_to: View, rules: Rules = DEFAULT_RULES
) -> None:
    """Create or replace the `up_to` view and its upstream views over the fact table in `data_dir`."""
    _publish_sources(layers, data_dir, FACT)
    for view in VIEWS[: VIEWS.index(up_to) + 1]:
        catalog.publish_view(
            layers.spark, layers.name_of(view), _model_sql(layers, view, rules)
        )


def _resolve_storage(overrides: Mapping[str, str]) -> dict[str, str]:
    storage = {model.name: LAYER_STORAGE[model.layer] for model in MODELS}
    for name, relation_type in overrides.items():
        if name not in storage or relation_type not in (VIEW, TABLE):
            raise ValueError(
                f"cannot store {name} as {relation_type}; the models are {', '.join(storage)}"
            )
    return storage | dict(overrides)


def publish_warehouse(layers: Layers) -> None:
    """Register the stored tables and last-built models in a new catalog, without recomputing anything."""
    snapshot = layers.warehouse.snapshot()
    last_build = snapshot.progress.get(LAST_BUILD, {})
    rules = Rules(**last_build.get("rules", {}))
    storage = _resolve_storage(last_build.get("storage", {}))
    _publish_sources(layers, snapshot, FACT, DIM, QUALITY_LOG)
    for model in MODELS:
        if storage[model.name] == VIEW:
            catalog.publish_view(
                layers.spark, layers.name_of(model), _model_sql(layers, model, rules)
            )
        else:
            snapshot.publish(_model_table(layers, model, rules), layers.name_of(model))


def build_models(
    layers: Layers,
    data_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    stored_as: Mapping[str, str] | None = None,
) -> None:
    """Create or replace all models in dependency order. Readers see the old table until the new one is complete.

    `stored_as` overrides a model's default materialization with `view` or `table`. Models read from `data_dir`
    if it is given. Otherwise they read the warehouse tables: views then reflect later loads immediately,
    tables are updated by the next build, and a dashboard table can be refreshed incrementally.
    """
    storage = _resolve_storage(stored_as or {})
    transaction = layers.warehouse.begin()
    snapshot = transaction.base
    use_warehouse = data_dir is None
    sources = (FACT, DIM, QUALITY_LOG) if use_warehouse else (FACT, DIM)
    _publish_sources(layers, snapshot if use_warehouse else data_dir, *sources)
    for model in MODELS:
        name = layers.name_of(model)
        sql = _model_sql(layers, model, rules)
        if storage[model.name] == VIEW:
            catalog.publish_view(layers.spark, name, sql)
            continue
        if model is DASHBOARD:
            dim = layers.spark.table(layers.name(SOURCE_LAYER, DIM.name))
            model_df = whole_dashboard(*map(layers.read, VIEWS), dim, rules)
        else:
            model_df = layers.spark.sql(sql)
        is_shuffled = model is CHANGES or (
            model is DASHBOARD and storage[CHANGES.name] == VIEW
        )
        table = _model_table(layers, model, rules)
        transaction.replace(table, model_df, shuffled=is_shuffled)
        transaction.staged.publish(table, name)

    catalog_bindings = {
        layers.name(SOURCE_LAYER, table.name): table.name if use_warehouse else None
        for table in sources
    }
    can_refresh = use_warehouse and storage[DASHBOARD.name] == TABLE
    transaction.progress |= {
        FOLLOWERS: snapshot.progress.get(FOLLOWERS, {}) | catalog_bindings,
        LAST_BUILD: {"rules": asdict(rules), "storage": storage},
        DASHBOARD_BASIS: (
            {"tables": base_tables(snapshot), "version": snapshot.version}
            if can_refresh
            else None
        ),
    }
    transaction.commit()
