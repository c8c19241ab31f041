"""Data quality checks and profiling for staged and incoming records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    size,
    struct,
    unix_date,
    when,
)

from playshelf.functions.columns import any_of, true_condition_names
from playshelf.schemas import (
    ATTRIBUTE_TYPES,
    NUMERIC_ATTRIBUTES,
    STRING_DEFAULTS,
    STRING_ARRAY,
)

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
SKETCH_BUCKET_BITS = 14
# Category codes that replace string and array values during profiling.
DEFAULTED, EMPTY, FILLED = 0, 1, 2


def deduplicate_staged_rows(staged: DataFrame) -> DataFrame:
    """Deduplicate redelivered staged rows by `row_id`."""
    return staged.dropDuplicates(["row_id"])


def with_failed_checks(parsed: DataFrame) -> DataFrame:
    """Add each parsed line's sorted `failed_checks` and a `loaded` flag, true if none failed."""
    checks = {
        "bad_discount": col("discount") > 100,
        "negative_value": any_of(col(name) < 0 for name in NUMERIC_ATTRIBUTES),
        "null_value": any_of(isnull(name) for name in ATTRIBUTE_TYPES),
        "owners_reversed": col("min_owners") > col("max_owners"),
    }
    failed = when(isnull("problem"), true_condition_names(checks)).otherwise(
        lit(["unreadable"])
    )
    checked = parsed.withColumn("failed_checks", failed)
    return checked.withColumn("loaded", size("failed_checks") == 0)


def profile_attributes(staged: DataFrame) -> DataFrame:
    """Compute null, empty and default counts and min/max values per attribute and load date.

    Strings and arrays are encoded as integers before deduplication to avoid shuffling them.
    """
    encoded = staged.select(
        "row_id",
        "load_date",
        *[_encode_attribute(name).alias(name) for name in ATTRIBUTE_TYPES]
    )
    profiles = array([_attribute_stats(name) for name in ATTRIBUTE_TYPES])
    daily_profiles = (
        encoded.distinct().groupBy("load_date").agg(profiles.alias("profiles"))
    )
    return daily_profiles.select("load_date", inline("profiles"))


def estimate_daily_reach(staged: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct game counts per load date."""
    daily_sketches = staged.groupBy("load_date").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("appid", SKETCH_BUCKET_BITS).alias("games"),
    )
    # An unpartitioned window is safe here: there is only one sketch per day.
    date_window = Window.orderBy(unix_date("load_date"))

    def estimate_reach_since(start_offset: int) -> Column:
        merged = hll_union_agg("games").over(date_window.rangeBetween(start_offset, 0))
        return hll_sketch_estimate(merged)

    return daily_sketches.select(
        "load_date",
        "n_rows",
        hll_sketch_estimate("games").alias("apps_day"),
        estimate_reach_since(-6).alias("apps_week"),
        estimate_reach_since(Window.unboundedPreceding).alias("apps_total"),
    )


def _encode_attribute(name: str) -> Column:
    value = col(name)
    if name in NUMERIC_ATTRIBUTES:
        return value
    code = when(
        size(value) == 0 if ATTRIBUTE_TYPES[name] == STRING_ARRAY else value == "",
        EMPTY,
    )
    if name in STRING_DEFAULTS:
        code = code.when(value == STRING_DEFAULTS[name], DEFAULTED)
    return code.when(value.isNotNull(), FILLED)


def _attribute_stats(name: str) -> Column:
    value = col(name)
    is_numeric = name in NUMERIC_ATTRIBUTES
    n_empty = lit(0) if is_numeric else count_if(value == EMPTY)
    min_value, max_value = (
        (F.min(value), F.max(value)) if is_numeric else (lit(None), lit(None))
    )
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("n_rows"),
        (count("*") - count(value)).alias("n_null"),
        n_empty.cast("bigint").alias("n_empty"),
        count_if(value == (0 if is_numeric else DEFAULTED)).alias("n_default"),
        min_value.cast("double").alias("min_value"),
        max_value.cast("double").alias("max_value"),
    )
