"""Schema evolution: add unknown JSON keys to the staging table as nullable columns.

A key that collides with a reserved column name is escaped with an extra trailing underscore.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    explode,
    get,
    inline,
    is_variant_null,
    isnull,
    lit,
    lower,
    map_filter,
    map_values,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from playshelf.functions.columns import quote_identifier
from playshelf.functions.json_values import JsonField, parse_variant_map
from playshelf.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    RECORD_SCHEMA,
    STRING,
    build_schema,
)
from playshelf.sources.table import WRITE_ID

# More distinct keys than this means that the producer is broken, not that its schema has grown.
MAX_EXTRA_COLUMNS = 10_000
RESERVED_NAME_PATTERN = re.compile(f"(row_id|line_id|{WRITE_ID})_*")

COLUMN_STATS_SCHEMA = build_schema(
    column_name=STRING,
    data_type=STRING,
    n_values=BIGINT,
    n_nulls=BIGINT,
    first_date=DATE,
)


def with_unknown_fields(parsed: DataFrame) -> DataFrame:
    """Add `members`, a map of each accepted line's non-null fields not in the staging schema."""

    def is_unknown(key: Column, value: Column) -> Column:
        return ~lower(key).isin(RECORD_SCHEMA.names) & ~is_variant_null(value)

    members = parse_variant_map(when(isnull("problem"), col("line")))
    return parsed.withColumn("members", map_filter(members, is_unknown))


def evolve_schema(schema: StructType, records: DataFrame) -> StructType:
    """Extend `schema` with a column of the narrowest type for each new lowercased `members` key.

    Columns added by earlier loads keep their types, and new values must be compatible with them.
    """
    existing_types = {column.name: column.dataType for column in schema}
    inferred_columns = _infer_new_columns(records)
    for column in inferred_columns:
        target_type = existing_types.get(column.name, column.dataType)
        if target_type not in (column.dataType, STRING) and (
            target_type,
            column.dataType,
        ) != (DOUBLE, BIGINT):
            raise ValueError(
                f"the values of {column.name!r} no longer fit {target_type.simpleString()}"
            )
    return StructType(
        [
            *schema,
            *(
                column
                for column in inferred_columns
                if column.name not in existing_types
            ),
        ]
    )


def get_added_columns(schema: StructType) -> list[StructField]:
    """Return the staging columns appended after the declared ones."""
    return schema.fields[schema.names.index(RECORD_SCHEMA.names[-1]) + 1 :]


def extract_added_value(column: StructField) -> Column:
    """Extract an added column's value from `members`, matching the key case-insensitively."""
    matches = map_filter("members", lambda key, _: lower(key) == _column_to_key(column))
    return get(map_values(matches), 0)


def describe_added_columns(df: DataFrame) -> DataFrame:
    """Return each added column's type, non-null and null counts, and first populated load date."""

    def build_column_stats(column: StructField) -> Column:
        value = col(quote_identifier(column.name))
        return struct(
            lit(_column_to_key(column)),
            lit(column.dataType.simpleString()),
            count(value),
            count_if(value.isNull()),
            F.min(when(value.isNotNull(), col("load_date"))),
        )

    stats = array(
        [
            build_column_stats(column).cast(COLUMN_STATS_SCHEMA)
            for column in get_added_columns(df.schema)
        ]
    )
    summary = df.select(stats.cast(ArrayType(COLUMN_STATS_SCHEMA)).alias("facts"))
    return summary.select(inline("facts"))


def _infer_new_columns(records: DataFrame) -> list[StructField]:
    value = JsonField.of_variant("value")
    key_profiles = (
        records.select(explode("members"))
        .groupBy(lower("key").alias("name"))
        .agg(every(value.is_integer), every(value.is_number), every(value.is_boolean))
        .orderBy("name")
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(key_profiles) > MAX_EXTRA_COLUMNS:
        raise ValueError(f"the lines hold more than {MAX_EXTRA_COLUMNS} unknown keys")
    return [
        _key_to_column(
            key,
            (
                BIGINT
                if is_integer
                else DOUBLE if is_number else BOOLEAN if is_boolean else STRING
            ),
        )
        for key, is_integer, is_number, is_boolean in key_profiles
    ]


def _key_to_column(key: str, data_type: DataType) -> StructField:
    return StructField(
        f"{key}_" if RESERVED_NAME_PATTERN.fullmatch(key) else key, data_type
    )


def _column_to_key(column: StructField) -> str:
    return (
        column.name[:-1]
        if RESERVED_NAME_PATTERN.fullmatch(column.name)
        else column.name
    )
