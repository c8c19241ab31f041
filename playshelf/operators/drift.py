"""Profile payload keys and JSON types to detect schema drift. Absent keys have type 'missing'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    map_entries,
    map_zip_with,
    nullif,
    struct,
    try_element_at,
)

from playshelf.functions.columns import map_of, total
from playshelf.functions.json_values import json_type, parse_variant_map
from playshelf.functions.payload_rules import COUNT_KEYS, SCALAR_KEYS
from playshelf.operators.payloads import with_verdict
from playshelf.operators.relational import union_by_name
from playshelf.sources.scratch import materialize

# Types the service normally sends; other keys are expected to be missing. Only affects performance.
EXPECTED_TYPES = {
    **dict.fromkeys(SCALAR_KEYS, "string"),
    **dict.fromkeys(("appid", *COUNT_KEYS), "number"),
    "tags": "object",
}


def profile_payload_keys(responses: DataFrame) -> DataFrame:
    """Count distinct valid responses and games per top-level key and JSON type.

    Only deviations from the expected types are exploded into rows. Counts for the expected types
    are derived by subtraction, which avoids a cross join of payloads and keys.
    """
    valid = with_verdict(responses).filter(col("verdict") == "valid")
    profiled = valid.select(
        "response_id", "appid", "load_date", _type_deviations().alias("deviations")
    )
    schema_counts = materialize(
        profiled.distinct().groupBy("appid", "load_date", "deviations").count()
    )
    deviations = schema_counts.select(
        "*", inline("deviations").alias("payload_key", "json_type")
    )
    deviation_stats = deviations.groupBy("payload_key", "json_type").agg(
        F.sum("count").alias("n_responses"),
        count_distinct("appid").alias("n_apps"),
        F.min("load_date").alias("first_date"),
    )
    total_responses = schema_counts.select(F.sum("count")).scalar()
    is_always_missing = (col("json_type") == "missing") & (
        col("n_responses") == total_responses
    )
    return deviation_stats.filter(~is_always_missing).unionByName(
        _count_expected_types(schema_counts, deviations)
    )


def _expected_type_map() -> Column:
    return map_of({key: lit(type_name) for key, type_name in EXPECTED_TYPES.items()})


def _type_deviations() -> Column:
    """Return (key, actual type) entries for keys whose type in `body` is unexpected."""

    def type_if_unexpected(key: Column, expected_type: Column, value: Column) -> Column:
        return nullif(json_type(value), expected_type)

    unexpected_types = map_zip_with(
        _expected_type_map(), parse_variant_map("body"), type_if_unexpected
    )
    return F.filter(
        map_entries(unexpected_types), lambda entry: entry["value"].isNotNull()
    )


def _count_expected_types(schema_counts: DataFrame, deviations: DataFrame) -> DataFrame:
    """Compute expected-type stats per key, excluding games and dates whose responses all deviate."""

    def find_fully_deviating_groups(group_column: str) -> DataFrame:
        deviation_counts = deviations.groupBy("payload_key", group_column).agg(
            F.sum("count").alias("count")
        )
        group_totals = schema_counts.groupBy(group_column).agg(
            F.sum("count").alias("count")
        )
        return deviation_counts.join(
            group_totals, [group_column, "count"], "semi"
        ).drop("count")

    exclusions = union_by_name(
        schema_counts.sparkSession.range(1).select(
            explode(lit([*EXPECTED_TYPES])).alias("payload_key")
        ),
        deviations.select("payload_key", "count"),
        find_fully_deviating_groups("appid"),
        find_fully_deviating_groups("load_date"),
    )
    exclusions_by_key = exclusions.groupBy("payload_key").agg(
        total("count").alias("responses"),
        count("appid").alias("apps"),
        collect_set("load_date").alias("days"),
    )
    totals = schema_counts.select(
        struct(
            F.sum("count").alias("responses"),
            count_distinct("appid").alias("apps"),
            collect_set("load_date").alias("days"),
        )
    ).scalar()
    expected_type = coalesce(
        try_element_at(_expected_type_map(), "payload_key"), lit("missing")
    )
    return exclusions_by_key.select(
        "payload_key",
        expected_type.alias("json_type"),
        (totals["responses"] - col("responses")).alias("n_responses"),
        (totals["apps"] - col("apps")).alias("n_apps"),
        array_min(array_except(totals["days"], "days")).alias("first_date"),
    ).filter("n_responses > 0")
