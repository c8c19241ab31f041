"""Jobs that feed the analytics dashboard."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from playshelf.operators import summaries
from playshelf.operators.temporal import get_current_games
from playshelf.sources.inputs import read_input
from playshelf.sources.warehouse import Warehouse


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize game counts, prices, reviews and players by genre."""
    games = _read_current_games(
        spark, data_dir, "genre", "price", "positive", "negative", "ccu"
    )
    return summaries.summarize_genres(games)


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price, playtime and player count by genre."""
    return summaries.estimate_genre_quantiles(
        _read_current_games(spark, data_dir, "genre", *summaries.QUANTILE_METRICS)
    )


def publisher_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by estimated owners, including each publisher's most played game."""
    games = _read_current_games(
        spark, data_dir, "publisher", "min_owners", "max_owners", "ccu"
    )
    return summaries.rank_publishers(games)


def price_owner_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by price band and owner range, with subtotals and a grand total."""
    games = _read_current_games(
        spark, data_dir, "price", "min_owners", "max_owners", "average_forever"
    )
    return summaries.build_price_owner_cube(games)


def facet_counts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """List the most common genres, tags and languages."""
    return summaries.count_facet_values(
        _read_current_games(spark, data_dir, *summaries.FACETS), top
    )


def tag_pairs(
    spark: SparkSession,
    data_dir: str,
    min_share: Fraction = Fraction(1, 200),
    min_games: int = 2,
) -> DataFrame:
    """Find frequently co-occurring tag pairs and compute their lift."""
    return summaries.find_frequent_tag_pairs(
        _read_current_games(spark, data_dir, "tags"), min_share, min_games
    )


def dashboard_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the source table for the dashboard's KPIs and charts."""
    games = _read_current_games(spark, data_dir, *summaries.PANEL_ATTRIBUTES)
    return Warehouse(spark, store).save(
        "dashboard", summaries.build_dashboard_panels(games)
    )


def _read_current_games(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_current_games(read_input(spark, data_dir, "game_versions"), *columns)
