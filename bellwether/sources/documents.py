"""Parse provider responses, payloads and run summaries from JSON strings using explicit schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    inline,
    inline_outer,
    isnotnull,
    json_object_keys,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    when,
    xxhash64,
)

from bellwether.functions import keys
from bellwether.functions.parsing import parse_date, parse_instant
from bellwether.schemas import OBSERVATION_LIST

PAYLOAD = "payload"
SUMMARY = "summary"
BROKEN = "broken"

# Read scalars as string or variant and validate them later, so one malformed field can't invalidate a document.
RESPONSE_FIELDS = f"observations: {OBSERVATION_LIST}"
PAYLOAD_FIELDS = (
    "series_id: variant, series_name: string, captured_date: string, captured_ts: string, "
    f"record_count: variant, observations: {OBSERVATION_LIST}"
)
SUMMARY_FIELDS = "series_results: array<struct<records: string, s3_key: string>>"

_UNQUOTED_NUMBER = r"""("(?:date|value)"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])"""

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _with_document(df: DataFrame, body: Column, fields: str) -> DataFrame:
    """Add a `document` column: the parsed body if it is exactly one JSON object matching `fields`, else null."""
    # Quote numeric literals to preserve their original text. Spark would otherwise normalise 4.20 to 4.2.
    text = regexp_replace(body, _UNQUOTED_NUMBER, '$1"$2"')
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the body in an array between
    # two hash-based sentinels that it cannot forge. Both keep their positions only if it is one complete value.
    sentinel = concat(lit('{"seal":'), xxhash64(body).cast("string"), lit("}"))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<seal: long, {fields}>>, corrupt string",
        _STRICT_JSON,
    )
    sentinels_match = (get("items", 0).seal == xxhash64(body)) & (
        get("items", 2).seal == get("items", 0).seal
    )
    is_valid = col("corrupt").isNull() & (array_size("items") == 3) & sentinels_match
    # Generator expressions stop the optimiser from inlining the parsing and validation into every downstream filter.
    parsed_df = df.select("*", inline_outer(array(parsed)))
    return parsed_df.select(
        *df.columns, explode(array(when(is_valid, get("items", 1)))).alias("document")
    )


def _is_object_list(entries: Column) -> Column:
    return entries.isNotNull() & forall(entries, lambda entry: entry.isNotNull())


def _cast_variant(field: Column, json_type: str, sql_type: str) -> Column:
    return when(schema_of_variant(field) == json_type, field.try_cast(sql_type))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with `succeeded` and `observations` (null for a failed response).

    A response succeeds if its status is below 400 and its body is a JSON object whose `observations`
    field is either a list of objects or missing. A missing field is treated as an empty list.
    """
    success_body = when(col("http_status") < 400, col("body"))
    entries = col("document.observations")
    is_missing = col("document").isNotNull() & ~array_contains(
        json_object_keys("body"), "observations"
    )
    observations = when(_is_object_list(entries), entries).when(
        is_missing, array().cast(OBSERVATION_LIST)
    )
    return (
        _with_document(responses, success_body, RESPONSE_FIELDS)
        .withColumn("observations", observations)
        .withColumn("succeeded", col("observations").isNotNull())
        .drop("body", "document")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse landed files (`object_key`, `body`) and classify them by `kind`.

    A summary is identified by its key. A payload is a JSON object with a string `series_id`, a valid
    `captured_date` and `captured_ts`, and a list of objects as `observations`. Any other file is
    classified as broken. Payload columns are null for summaries and broken files.
    """
    key = col("object_key")
    fields = {
        "series_id": _cast_variant(col("document.series_id"), "STRING", "string"),
        "series_name": col("document.series_name"),
        "captured_date": parse_date(col("document.captured_date")),
        "captured_ts": parse_instant(col("document.captured_ts")),
        "record_count": _cast_variant(col("document.record_count"), "BIGINT", "int"),
        "observations": col("document.observations"),
    }
    is_complete = (
        isnotnull("series_id")
        & isnotnull("captured_date")
        & isnotnull("captured_ts")
        & _is_object_list(col("observations"))
    )
    is_payload = col("kind") == PAYLOAD
    return (
        _with_document(files, when(~keys.is_summary(key), col("body")), PAYLOAD_FIELDS)
        .withColumns(fields)
        .withColumn(
            "kind",
            when(keys.is_summary(key), SUMMARY)
            .when(is_complete, PAYLOAD)
            .otherwise(BROKEN),
        )
        .select(
            *files.drop("body").columns,
            keys.folder_date(key).alias("folder_date"),
            "kind",
            *[when(is_payload, col(name)).alias(name) for name in fields],
        )
    )


def parse_loadable_files(files: DataFrame) -> DataFrame:
    """Apply `parse_files` to loadable files, filtering out summaries and files outside day folders first."""
    return parse_files(files.filter(keys.is_loadable(col("object_key"))))


def explode_observations(documents: DataFrame) -> DataFrame:
    """Explode `observations` to one row per entry. A document without entries keeps one row with null `obs_index`."""
    header_columns = [name for name in documents.columns if name != "observations"]
    entries = documents.select(
        *header_columns, posexplode_outer("observations").alias("obs_index", "entry")
    )
    text_columns = (
        col("entry.date").alias("date_text"),
        col("entry.value").alias("value_text"),
    )
    return entries.select(*header_columns, "obs_index", *text_columns)


def parse_summary_entries(files: DataFrame) -> DataFrame:
    """Return one row (`object_key`, `records`) per landed file entry in the parseable run summaries."""
    summaries = files.filter(keys.is_summary(col("object_key")))
    return (
        _with_document(summaries, col("body"), SUMMARY_FIELDS)
        .select(inline("document.series_results"))
        .filter(col("s3_key").isNotNull())
        .select(
            col("s3_key").alias("object_key"),
            col("records").try_cast("int").alias("records"),
        )
    )
