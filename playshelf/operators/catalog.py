"""Parse the store's app id catalog and reconcile it with the games already stored."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    try_variant_get,
    when,
)

from playshelf.functions.columns import prevent_filter_pushdown
from playshelf.functions.json_values import JsonField, parse_value
from playshelf.operators.relational import NumberedRows, number_rows, union_by_name


def _parse_entries(document: Column) -> Column:
    """Extract the app list entries, keeping appids as variants so that "7" is not coerced to 7."""
    return try_variant_get(document, "$.applist.apps", "array<struct<appid:variant>>")


def extract_valid_ids(pages: DataFrame) -> DataFrame:
    """Return the non-zero integer appids in `pages`, preserving duplicates and row order."""
    entries = pages.select(inline(_parse_entries(parse_value(col("body")))))
    ids = entries.select(
        prevent_filter_pushdown(JsonField.of_variant("appid").integer).alias("appid")
    )
    return ids.filter(col("appid") != 0)


def extract_listed_ids(pages: DataFrame) -> NumberedRows:
    """Return the valid appids in `pages`, numbered by `pos` in list order."""
    numbered = number_rows(extract_valid_ids(pages.orderBy("page_id")), "pos")
    return NumberedRows(numbered.rows.select("pos", "appid"), numbered.total)


def find_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return pages with no app list and their `problem`: 'no_body', 'not_json' or 'no_list'."""
    failure_reason = (
        when(isnull("body"), "no_body")
        .when(isnull("document"), "not_json")
        .when(_parse_entries(col("document")).isNull(), "no_list")
    )
    return (
        pages.withColumn("document", parse_value(col("body")))
        .select(
            "page_id", prevent_filter_pushdown(failure_reason).alias("problem"), "body"
        )
        .filter(isnotnull("problem"))
    )


def reconcile_catalog(listed_ids: DataFrame, versions: DataFrame) -> DataFrame:
    """Classify each id as 'new' (only listed), 'known' or 'delisted' (only stored)."""
    combined = union_by_name(listed_ids, versions.select("appid", "is_active"))
    status = (
        when(count("is_active") == 0, "new")
        .when(count("pos") == 0, "delisted")
        .otherwise("known")
    )
    return combined.groupBy("appid").agg(
        status.alias("status"),
        count("pos").alias("times_listed"),
        F.min("pos").alias("first_pos"),
        count("is_active").alias("n_versions"),
        (count_if("is_active") > 0).alias("has_active"),
    )


def compute_record_ages(
    versions: DataFrame, staged: DataFrame, today: date
) -> DataFrame:
    """Return each stored game's `last_seen` date, `age_days` since then, and `has_active` flag."""
    stored = versions.select("appid", col("valid_from").alias("load_date"), "is_active")
    return (
        union_by_name(stored, staged.select("appid", "load_date"))
        .groupBy("appid")
        .agg(
            F.max("load_date").alias("last_seen"),
            F.max("is_active").alias("has_active"),
        )
        .filter(isnotnull("has_active"))
        .withColumn("age_days", greatest(datediff(lit(today), "last_seen"), lit(0)))
    )


def build_staleness_histogram(ages: DataFrame) -> DataFrame:
    """Bucket the output of `compute_record_ages` by age in whole weeks."""
    weekly_counts = ages.groupBy(
        floor(col("age_days") / 7).cast("int").alias("age_weeks")
    ).agg(
        count("*").alias("n_games"),
        count_if(~col("has_active")).alias("n_without_active"),
    )
    # Unpartitioned windows are safe here because there is only one row per week.
    cumulative_games = F.sum("n_games").over(Window.orderBy(desc("age_weeks")))
    total_games = F.sum("n_games").over(Window.partitionBy())
    return weekly_counts.withColumn("share_this_old", cumulative_games / total_games)
