"""Streaming job that serves recommendation requests."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.operators import recommend
from playshelf.operators.names import match_names
from playshelf.plans.features.model import load_or_refresh_model, select_current_games
from playshelf.plans.recommender.requests import ANSWER_NAMES
from playshelf.plans.versions.publishing import read_live_versions
from playshelf.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from playshelf.sources.inputs import stream_input
from playshelf.sources.scratch import materialize
from playshelf.sources.warehouse import Warehouse
from playshelf.streaming.batches import process_available_batches

RECOMMENDATIONS_NAME = "recommendations"
RECOMMENDATION_SCHEMA = build_schema(
    request_id=BIGINT,
    rank=INT,
    requested_at=TIMESTAMP,
    status=STRING,
    appid=BIGINT,
    similarity_score=DOUBLE,
)


def stream_recommendations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Process each request exactly once, using a model fitted before the stream starts."""
    warehouse = Warehouse(spark, store)
    vectors = load_or_refresh_model(warehouse, data_dir).vectors
    names_df = materialize(
        select_current_games(read_live_versions(warehouse, data_dir), "name")
    )

    def write_recommendations(
        batch_warehouse: Warehouse, requests_df: DataFrame, batch_id: int
    ) -> None:
        recommendations_df = recommend.answer_requests(
            match_names(requests_df, names_df), vectors
        )
        output_df = recommendations_df.withColumnsRenamed(ANSWER_NAMES)
        batch_warehouse.table(RECOMMENDATIONS_NAME, RECOMMENDATION_SCHEMA).append_once(
            output_df, RECOMMENDATIONS_NAME, batch_id
        )

    process_available_batches(
        warehouse,
        RECOMMENDATIONS_NAME,
        stream_input(spark, data_dir, "rec_requests"),
        write_recommendations,
    )
    return warehouse.table(RECOMMENDATIONS_NAME, RECOMMENDATION_SCHEMA).read()
