"""Serialize and parse the JSON Lines in the landing folders: cleaned records and raw envelopes.

Parsers take rows with a `line` column and add a `problem` column, which is null for accepted
lines. Blank lines are skipped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    regexp_extract,
    replace,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from playshelf.functions.columns import bind_expression, prevent_filter_pushdown
from playshelf.functions.json_values import (
    JsonField,
    parse_object,
    build_variant_schema,
    with_decoded_keys,
)
from playshelf.functions.text import is_blank
from playshelf.operators.payloads import PAYLOAD_KEYS, classify_payload, with_attributes
from playshelf.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FILE_PREFIXES,
    RECORD_SCHEMA,
    STRING_ARRAY,
    VARIANT,
    build_schema,
)

REQUIRED_KEYS = ("appid", "load_date")
ENVELOPE_KEYS = build_schema(
    appid=VARIANT, load_date=VARIANT, data=build_variant_schema(PAYLOAD_KEYS)
)
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def filter_completed_files(lines: DataFrame, prefix: str) -> DataFrame:
    """Keep lines from files named `<prefix>*.json`; incomplete files end in `.tmp`."""
    return lines.filter(
        col("file_name").startswith(prefix) & col("file_name").endswith(".json")
    )


def filter_cleaned_files(lines: DataFrame, run_date: date | None = None) -> DataFrame:
    """Keep lines from completed files of cleaned records, optionally for a single run date."""
    prefix = FILE_PREFIXES["processed"] + run_date.isoformat() if run_date else ""
    return filter_completed_files(lines, f"processed/{prefix}")


def extract_file_run_date() -> Column:
    """Extract the run date from `file_name`, or null if it has none."""
    return regexp_extract("file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def serialize_record(*extra_keys: str) -> Column:
    """Serialize a cleaned record as one line of JSON."""
    return to_json(struct(*RECORD_SCHEMA.names, *extra_keys), KEEP_NULLS_OPTIONS)


def serialize_envelope() -> Column:
    """Serialize a valid response and its `name` as one JSON line, with the raw body under `data`.

    Line breaks in valid JSON only occur between tokens, so replacing them with spaces is safe.
    """
    return concat(
        lit('{"appid":'),
        col("appid").cast("string"),
        lit(',"name":'),
        coalesce(to_json(col("name").cast("variant")), lit("null")),
        lit(',"data":'),
        replace(replace("body", lit("\n"), lit(" ")), lit("\r"), lit(" ")),
        lit(',"load_date":"'),
        col("load_date").cast("string"),
        lit('"}'),
    )


def read_envelopes(lines: DataFrame) -> DataFrame:
    """Read archived envelopes, returning each payload as JSON text along with its sorted keys."""
    envelope = from_json(
        "line", "appid bigint, name string, data string, load_date date"
    )
    return lines.select(inline(array(envelope))).select(
        "appid",
        "name",
        "data",
        sort_array(json_object_keys("data")).alias("data_keys"),
        "load_date",
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into staging columns, enforcing their declared types. Unknown keys are ignored.

    For rejected lines, `problem` is 'not_object' or 'bad_<column>'.
    """
    values = {}
    problem = when(isnull("parsed"), "not_object")
    for column in RECORD_SCHEMA:
        values[column.name], is_valid = _cast_and_validate(column)
        problem = problem.when(~is_valid, f"bad_{column.name}")
    scalar_columns = [
        column.name for column in RECORD_SCHEMA if column.dataType != STRING_ARRAY
    ]
    return (
        with_decoded_keys(
            _parse_json_lines(lines, build_variant_schema(RECORD_SCHEMA.names)),
            "parsed",
            scalar_columns,
        )
        .withColumns(values)
        .select(
            *lines.columns,
            *RECORD_SCHEMA.names,
            prevent_filter_pushdown(problem).alias("problem"),
        )
    )


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse raw envelopes and recompute the staging columns from their payloads."""
    envelope_problem = (
        when(isnull("payload"), "not_envelope")
        .when(isnull("appid"), "bad_appid")
        .when(isnull("load_date"), "bad_load_date")
        .when(col("verdict") != "valid", concat(lit("data_"), "verdict"))
    )
    envelopes = (
        with_decoded_keys(
            _parse_json_lines(lines, ENVELOPE_KEYS), "parsed", REQUIRED_KEYS
        )
        .select(
            *lines.columns,
            JsonField.of("appid").integer.alias("appid"),
            JsonField.of("load_date").date.alias("load_date"),
            col("parsed.data").alias("payload"),
        )
        .withColumn("verdict", classify_payload("line", "$.data"))
        .withColumn("problem", prevent_filter_pushdown(envelope_problem))
    )
    problem = coalesce("problem", concat(lit("bad_"), get("malformed", 0)))
    return with_attributes(envelopes, "line", "$.data").select(
        *lines.columns, *RECORD_SCHEMA.names, problem.alias("problem")
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(isnull("problem"))


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(isnotnull("problem")).select(
        "line_id", "file_name", "problem", "line"
    )


def _parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    line = col("line")
    return lines.filter(~is_blank(line)).withColumn(
        "parsed", parse_object(line, schema)
    )


def _cast_and_validate(column: StructField) -> tuple[Column, Column]:
    """Return a JSON field cast to its column type, and a validity check that reads that column."""
    if column.dataType == STRING_ARRAY:
        return _parse_string_array(column.name)
    field = JsonField.of(column.name)
    if column.dataType == BIGINT:
        value = field.integer
    elif column.dataType == DOUBLE:
        value = field.number
    elif column.dataType == DATE:
        value = field.date
    else:
        value = when(
            field.is_string | field.is_number, field.as_text("line", f"$.{column.name}")
        )
    cast_succeeded = isnotnull(column.name)
    return value, (
        cast_succeeded
        if column.name in REQUIRED_KEYS
        else cast_succeeded | field.is_absent
    )


def _parse_string_array(column_name: str) -> tuple[Column, Column]:
    field = col(f"parsed.{column_name}")
    variant_type = coalesce(schema_of_variant(field), lit("VOID"))

    def null_if_invalid(items: Column) -> Column:
        # The array's type does not reveal null elements, so check for them separately.
        is_valid = variant_type.isin("ARRAY<STRING>", "ARRAY<VOID>", "VOID") & ~exists(
            items, isnull
        )
        return when(is_valid, items)

    items = coalesce(field.try_cast("array<string>"), array())
    return bind_expression(items, null_if_invalid), isnotnull(column_name)
