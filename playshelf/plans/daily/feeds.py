"""Sources of catalog pages and detail responses for a run: landed tables or live web services."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playshelf.operators.payloads import MIN_HTTP_ERROR_STATUS
from playshelf.operators.relational import get_latest_per_key, number_rows
from playshelf.schemas import INPUT_SCHEMAS
from playshelf.sources.http import MAX_REQUEST_RETRIES
from playshelf.sources.inputs import STORED_INPUT_PATHS, read_input
from playshelf.sources.scratch import materialize
from playshelf.sources.warehouse import Warehouse
from playshelf.sources.web import WebService


class CatalogUnavailable(RuntimeError):
    """Raised when the catalog cannot be fetched, so the run does not silently process nothing."""


class Feed(Protocol):
    def pages(self) -> DataFrame:
        """Return the catalog pages."""

    def responses(self, ids: DataFrame) -> DataFrame:
        """Return all detail service responses for the appids in `ids`, and possibly others."""


@dataclass(frozen=True)
class LandedFeed:
    """Reads data that an upstream process has landed in the input tables."""

    spark: SparkSession
    data_dir: str

    def pages(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "catalog_pages")

    def responses(self, ids: DataFrame) -> DataFrame:
        return read_input(self.spark, self.data_dir, "detail_responses")


@dataclass(frozen=True)
class LiveFeed:
    """Fetches data on demand and lands it in the warehouse.

    Data already landed for the run date is not refetched, so a restart resumes where the
    previous attempt stopped.
    """

    warehouse: Warehouse
    run_date: date
    service: WebService

    def pages(self) -> DataFrame:
        table_name = "catalog_pages"
        batch_id = self.run_date.toordinal()
        table = self.warehouse.table(
            STORED_INPUT_PATHS[table_name], INPUT_SCHEMAS[table_name]
        )
        if not table.revision.holds("fetch", batch_id):
            table.publish(table.draft(self._fetch_pages()).holding("fetch", batch_id))
        return table.read()

    def responses(self, ids: DataFrame) -> DataFrame:
        table_name = "detail_responses"
        is_run_date = col("load_date") == self.run_date
        table = self.warehouse.table(
            STORED_INPUT_PATHS[table_name],
            INPUT_SCHEMAS[table_name],
            partition_by="load_date",
        )
        fetched_ids = table.read().filter(is_run_date).select("appid").distinct()
        unfetched_ids = (
            ids.select("appid").distinct().join(fetched_ids, "appid", "anti")
        )
        pending = number_rows(unfetched_ids.orderBy("appid"), "turn")
        base_response_id = table.last_id("response_id") + col("turn") * (
            MAX_REQUEST_RETRIES + 1
        )
        metadata_columns = {
            "response_id": base_response_id + col("attempt"),
            "load_date": lit(self.run_date),
        }
        batch_size = self.service.lanes * self.service.ids_per_lane
        for offset in range(0, pending.total, batch_size):
            batch = pending.rows.filter(
                col("turn").between(offset + 1, offset + batch_size)
            )
            table.append(
                self.service.fetch(self.service.detail_requests(batch)).withColumns(
                    metadata_columns
                )
            )
        return table.read().filter(is_run_date)

    def _fetch_pages(self) -> DataFrame:
        attempts = self.service.fetch(
            self.service.catalog_requests(self.warehouse.spark)
        )
        pages = materialize(get_latest_per_key(attempts, ["page_id"], ["attempt"]))
        if not pages.filter(
            f"http_status is null or http_status >= {MIN_HTTP_ERROR_STATUS}"
        ).isEmpty():
            raise CatalogUnavailable(
                f"the catalog list of {self.run_date} could not be fetched"
            )
        return pages
