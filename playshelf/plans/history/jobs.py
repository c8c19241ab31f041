"""Jobs that read the versioned table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from playshelf.operators import temporal, trends
from playshelf.operators.relational import number_rows
from playshelf.plans.dates import (
    AS_OF_DATE,
    COMPARISON_DATE,
    HISTORY_END,
    HISTORY_START,
)
from playshelf.plans.versions.publishing import read_live_versions
from playshelf.schemas import ATTRIBUTE_TYPES
from playshelf.sources.inputs import fingerprint_input_files, read_input
from playshelf.sources.warehouse import Warehouse

BY_GAME_TABLE = "versions_by_game"


def current_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current record per game, deduplicating active rows left by faulty merges."""
    columns = ("version_id", *ATTRIBUTE_TYPES, "valid_from", "n_active")
    return temporal.get_current_games(_read_versions(spark, data_dir), *columns)


def catalog_as_of(
    spark: SparkSession, data_dir: str, day: date = AS_OF_DATE
) -> DataFrame:
    """Reconstruct the full catalog as of the given date."""
    return temporal.get_versions_as_of(_read_versions(spark, data_dir), day)


def point_in_time_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup to the game's state as of the requested date."""
    lookups = read_input(spark, data_dir, "state_lookups")
    return temporal.resolve_lookups(lookups, _read_versions(spark, data_dir))


def app_history_lookup(
    spark: SparkSession, data_dir: str, top: int = 20, store: str | None = None
) -> DataFrame:
    """Fetch the histories of the most requested games from a stored copy clustered by `appid`.

    The copy is rebuilt only when the versioned table has changed.
    """
    warehouse = Warehouse(spark, store)
    versions = read_live_versions(warehouse, data_dir)
    if not warehouse.is_made_from(
        BY_GAME_TABLE, fingerprint := fingerprint_input_files(versions)
    ):
        warehouse.save(BY_GAME_TABLE, versions, fingerprint, cluster_by="appid")
    by_game = warehouse.find(BY_GAME_TABLE).read()
    requested_ids = temporal.get_most_requested_ids(
        read_input(spark, data_dir, "state_lookups"), top
    )
    columns = (
        "name",
        "price",
        "positive",
        "negative",
        "ccu",
        "valid_from",
        "valid_to",
        "is_active",
    )
    histories = temporal.get_version_histories(
        by_game.select("appid", "version_id", *columns), requested_ids
    )
    return histories.select("appid", "version_no", "version_id", *columns)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old_day: date = COMPARISON_DATE,
    new_day: date = HISTORY_END,
) -> DataFrame:
    """List the games that were added, removed or changed between two dates."""
    return temporal.diff_snapshots(_read_versions(spark, data_dir), old_day, new_day)


def daily_catalog_totals(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Aggregate versions into a daily time series of catalog size, discounts, prices and players."""
    return temporal.compute_daily_totals(
        _read_versions(spark, data_dir), first_day, last_day
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each game's price changes between consecutive versions."""
    return trends.find_price_changes(_read_versions(spark, data_dir))


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's review growth between consecutive versions."""
    return trends.compute_review_growth(_read_versions(spark, data_dir))


def tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags added to or removed from each game between versions."""
    return trends.find_tag_changes(_read_versions(spark, data_dir))


def discount_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's discount periods, with their duration and maximum discount."""
    return trends.find_discount_periods(_read_versions(spark, data_dir))


def attribute_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attributes trigger new versions and drive the versioned table's growth."""
    return trends.compute_attribute_churn(_read_versions(spark, data_dir))


def sorted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all names in code-point order for the game selection list."""
    # version_id breaks ties, so that a very common name can span several range partitions.
    by_name = _read_versions(spark, data_dir).orderBy(
        asc_nulls_last("name"), "version_id"
    )
    return number_rows(by_name.select("name"), "pos").rows.select("pos", "name")


def load_cached_versions(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Read the versioned table from the warehouse cache, populating the cache on a miss.

    On a cache hit, `served_from` is 'cache' and the source is not read.
    """
    warehouse = Warehouse(spark, store)
    if cached := warehouse.find("versions_cache"):
        return cached.read().withColumn("served_from", lit("cache"))
    saved = warehouse.save("versions_cache", _read_versions(spark, data_dir))
    return saved.withColumn("served_from", lit("source"))


def versions_snapshot_cache(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Warm the recommender's cache of the versioned table, then serve the table from it."""
    root = Warehouse(spark, store).root
    load_cached_versions(spark, data_dir, root)
    return load_cached_versions(spark, data_dir, root)


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "game_versions")
