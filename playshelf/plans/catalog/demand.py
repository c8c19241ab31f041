"""Refresh priorities for stored games, based on the request traffic in a data directory."""

from datetime import date

from pyspark.sql import DataFrame

from playshelf.operators.catalog import compute_record_ages
from playshelf.operators.names import match_names
from playshelf.operators.selection import compute_refresh_priorities
from playshelf.operators.temporal import get_current_games
from playshelf.sources.inputs import read_input


def compute_demand_priorities(
    versions: DataFrame, staged: DataFrame, data_dir: str, today: date
) -> DataFrame:
    """Compute refresh priorities, counting state lookups and name-matched requests as demand."""
    spark = versions.sparkSession
    game_names = get_current_games(versions, "name").withColumnRenamed("appid", "id")
    matched_requests = match_names(
        read_input(spark, data_dir, "rec_requests"), game_names
    )
    return compute_refresh_priorities(
        compute_record_ages(versions, staged, today),
        read_input(spark, data_dir, "state_lookups"),
        matched_requests.withColumnRenamed("id", "appid"),
    )
