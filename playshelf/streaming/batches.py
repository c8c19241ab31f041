"""Run a streaming query with a `foreachBatch` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playshelf.sources.inputs import InputStream
from playshelf.sources.warehouse import Warehouse

BatchHandler = Callable[[Warehouse, DataFrame, int], None]


def process_available_batches(
    warehouse: Warehouse, name: str, stream: InputStream, handler: BatchHandler
) -> None:
    """Call `handler` on each micro-batch of new input since the stream `name` last ran.

    After a failure, Spark replays the last batch with the same batch id, so `handler` must be
    idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            Warehouse(batch_df.sparkSession, warehouse.root),
            stream.rows_of(batch_df),
            batch_id,
        )

    query = (
        stream.events.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{warehouse.root}/progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
