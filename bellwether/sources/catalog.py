"""Register views and external Parquet tables in the session catalog. Either type can replace the other."""

from pyspark.sql import SparkSession

from bellwether.functions.formulas import quote_literal

VIEW, TABLE = "view", "table"


def get_relation_type(spark: SparkSession, name: str) -> str | None:
    """Return `view` or `table`, or None if `name` is not in the catalog."""
    if not spark.catalog.tableExists(name):
        return None
    return VIEW if spark.catalog.getTable(name).tableType == "VIEW" else TABLE


def publish_view(spark: SparkSession, name: str, sql: str) -> None:
    # Only drop external tables, since their files are preserved. Any other table is kept and makes CREATE VIEW fail.
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def publish_table(spark: SparkSession, name: str, schema: str, location: str) -> None:
    relation_type = get_relation_type(spark, name)
    if relation_type == TABLE:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_literal(location)}")
        return
    if relation_type == VIEW:
        spark.sql(f"DROP VIEW {name}")
    options = "OPTIONS (recursiveFileLookup 'true')"
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {options} LOCATION {quote_literal(location)}"
    )
