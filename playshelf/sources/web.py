"""The game store's web API as a data source. Each row is a request executed in a Spark task."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playshelf.schemas import INT, STRING, TIMESTAMP, build_schema
from playshelf.sources.http import RateLimitedClient

ATTEMPT_SCHEMA = build_schema(
    attempt=INT, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)


@dataclass(frozen=True)
class WebService:
    """The catalog and details endpoints, with their concurrency and rate limits.

    `details_url` contains an `{appid}` placeholder. At most `lanes` requests run concurrently,
    regardless of cluster size. Responses are written after `ids_per_lane` ids per partition,
    which limits the work repeated after an executor failure.
    """

    catalog_url: str
    details_url: str
    lanes: int = 3
    ids_per_lane: int = 200
    client: RateLimitedClient = RateLimitedClient()

    def catalog_requests(self, spark: SparkSession) -> DataFrame:
        """Return the request `url` for each catalog `page_id`."""
        return spark.range(1).toDF("page_id").withColumn("url", lit(self.catalog_url))

    def detail_requests(self, ids_df: DataFrame) -> DataFrame:
        """Add the details `url` for each `appid`."""
        url = replace(
            lit(self.details_url), lit("{appid}"), col("appid").cast("string")
        )
        return ids_df.withColumn("url", url)

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each `url` and return one row per attempt, without the `url` column.

        Write the result exactly once, because every action resends the requests.
        """
        client = self.client
        schema = StructType([*requests_df.drop("url").schema, *ATTEMPT_SCHEMA])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                attempts = [
                    row | attempt
                    for row in rows
                    for attempt in client.attempts(row["url"])
                ]
                yield pa.RecordBatch.from_pylist(attempts, arrow_schema)

        return requests_df.repartition(self.lanes).mapInArrow(fetch_partition, schema)
