"""Changes in price, reviews, tags and discounts between consecutive versions of a game.

Only start dates are used, so results are also correct for games with corrupt validity periods.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    explode_outer,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    size,
    try_divide,
)

from playshelf.functions.changes import changed_columns, comparable_state
from playshelf.functions.columns import map_of
from playshelf.operators.temporal import version_window, deduplicate_daily_versions


def _build_time_series(versions: DataFrame, *attributes: str) -> DataFrame:
    return deduplicate_daily_versions(
        versions.select("appid", "valid_from", "version_id", *attributes)
    )


def _previous(column: str) -> Column:
    return lag(column).over(version_window())


def find_price_changes(versions: DataFrame) -> DataFrame:
    """Return each change between non-null prices and how many days the old price was in effect."""
    old_price = col("old_price")
    new_price = col("price")
    return (
        _build_time_series(versions, "price")
        .filter(new_price.isNotNull())
        .withColumn("old_price", _previous("price"))
        .filter(~old_price.eqNullSafe(new_price))
        .select(
            "appid",
            col("valid_from").alias("changed_on"),
            old_price,
            new_price.alias("new_price"),
            try_divide(100 * (new_price - old_price), old_price).alias("change_pct"),
            datediff("valid_from", _previous("valid_from")).alias("days_held"),
        )
        .filter(old_price.isNotNull())
    )


def compute_review_growth(versions: DataFrame) -> DataFrame:
    """Compute each version's review growth since the previous version with non-null counts."""
    positive = col("positive")
    negative = col("negative")
    positive_gain = positive - _previous("positive")
    negative_gain = negative - _previous("negative")
    elapsed_days = datediff("valid_from", _previous("valid_from"))
    return (
        _build_time_series(versions, "positive", "negative")
        .dropna(subset=["positive", "negative"])
        .select(
            "appid",
            "valid_from",
            positive_gain.alias("positive_gain"),
            negative_gain.alias("negative_gain"),
            ((positive_gain.cast("double") + negative_gain) / elapsed_days).alias(
                "reviews_per_day"
            ),
            try_divide(positive, positive.cast("double") + negative).alias(
                "positive_share"
            ),
        )
    )


def find_tag_changes(versions: DataFrame) -> DataFrame:
    """Return one row per tag 'added' or 'removed' since the previous version."""
    added = array_except("tags", "old_tags")
    removed = array_except("old_tags", "tags")
    tags_by_change_type = explode(map_of({"added": added, "removed": removed})).alias(
        "change", "moved"
    )
    return (
        _build_time_series(versions, "tags")
        .withColumn("old_tags", _previous("tags"))
        .select("appid", col("valid_from").alias("changed_on"), tags_by_change_type)
        .select("appid", "changed_on", explode("moved").alias("tag"), "change")
    )


def find_discount_periods(versions: DataFrame) -> DataFrame:
    """Group consecutive discounted versions into periods; ongoing periods have a null end date."""
    is_discounted = coalesce(col("discount") > 0, lit(False))
    start_date = F.min("valid_from")
    end_date = max_by("next_start", "valid_from")
    return (
        _build_time_series(versions, "discount", "price")
        .withColumn("next_start", lead("valid_from").over(version_window()))
        .withColumn("sale", count_if(~is_discounted).over(version_window()))
        .filter(is_discounted)
        .groupBy("appid", "sale")
        .agg(
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            datediff(end_date, start_date).alias("days"),
            count("*").alias("n_versions"),
            F.max("discount").alias("max_discount"),
            F.min("price").alias("min_price"),
        )
        .drop("sale")
    )


def compute_attribute_churn(versions: DataFrame) -> DataFrame:
    """Count, per attribute, the versions changing it, those changing only it, and affected games.

    Versions identical to the previous one are counted under the attribute 'nothing'.
    """
    version_diffs = (
        _build_time_series(versions.withColumn("state", comparable_state()), "state")
        .withColumn("old_state", _previous("state"))
        .filter(isnotnull("old_state"))
        .select("appid", changed_columns("old_state", "state").alias("changed"))
    )
    counts_by_game = (
        version_diffs.withColumn("attribute", explode_outer("changed"))
        .groupBy("appid", coalesce("attribute", lit("nothing")).alias("attribute"))
        .agg(
            count("*").alias("n_versions"),
            count_if(size("changed") <= 1).alias("n_alone"),
        )
    )
    return counts_by_game.groupBy("attribute").agg(
        F.sum("n_versions").alias("n_versions"),
        F.sum("n_alone").alias("n_sole_cause"),
        count("*").alias("n_games"),
    )
