"""Deduplicate the series dimension to one row per id, so that dashboard joins don't fan out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, when

from bellwether.operators.upsert import first_per_key
from bellwether.sources.stored import DIM
from bellwether.sources.warehouse import Warehouse

_ATTRIBUTE_COLUMNS = ("frequency", "units", "source")


def merge_dimension(dim: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert catalogue names into the dimension, returning one row per id in either input with its merge `action`.

    Dimension rows with a null id are dropped. Duplicates keep the first row sorted by name and attributes, nulls last.
    """
    sort_order = [asc_nulls_last(name) for name in ("series_name", *_ATTRIBUTE_COLUMNS)]
    deduped_df = first_per_key(
        dim.filter(col("series_id").isNotNull()), ["series_id"], sort_order
    )
    name = coalesce("catalog_name", "series_name")
    action = (
        when(col("place").isNull(), "inserted")
        .when(name.eqNullSafe(col("series_name")), "unchanged")
        .otherwise("updated")
    )
    joined_df = deduped_df.join(
        catalog.withColumnRenamed("series_name", "catalog_name"), "series_id", "full"
    )
    return joined_df.select(
        "series_id",
        name.alias("series_name"),
        *_ATTRIBUTE_COLUMNS,
        action.alias("action")
    )


def merge_catalog(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Merge the catalogue into the stored dimension, and return its rows with their actions."""
    transaction = warehouse.begin()
    merged_df = merge_dimension(transaction.base.read(DIM), catalog)
    transaction.replace(DIM, merged_df)
    transaction.commit()
    return merged_df
