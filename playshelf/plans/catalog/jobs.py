"""Jobs that process the app id catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playshelf.operators import catalog, responses, selection
from playshelf.operators.relational import NumberedRows
from playshelf.plans.catalog.demand import compute_demand_priorities
from playshelf.plans.dates import RUN_DATE
from playshelf.sources.inputs import read_input
from playshelf.sources.warehouse import Warehouse


def catalog_ids(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List the catalog's valid app ids in order, and save a report of its unreadable pages."""
    Warehouse(spark, store).save(
        "reports/unreadable_pages", unreadable_pages(spark, data_dir)
    )
    return _listed(spark, data_dir).rows


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog pages that runs skip because they contain no parseable id list."""
    return catalog.find_unreadable_pages(_read_pages(spark, data_dir))


def last_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final fetch outcome for each listed id, after all retries."""
    ids = catalog.extract_valid_ids(_read_pages(spark, data_dir))
    return responses.summarize_fetch_outcomes(_read_responses(spark, data_dir), ids)


def validated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog prefix to fetch, sized by the success rate of the head sample."""
    listed_ids = _listed(spark, data_dir)
    success_rate = selection.compute_head_success_rate(
        listed_ids, _read_responses(spark, data_dir)
    )
    candidates = selection.select_validated_prefix(listed_ids, success_rate)
    return candidates.rows.withColumn("success_rate", lit(float(success_rate)))


def select_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ids for an incremental run: all new ids, then 1% of the stored ids to refresh."""
    versions = read_input(spark, data_dir, "game_versions")
    return selection.select_incremental_ids(_candidates(spark, data_dir), versions).rows


def batch_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches a legacy run skips by stopping at the first batch with no valid id."""
    selected_ids = selection.select_initial_ids(_candidates(spark, data_dir))
    return selection.summarize_batch_outcomes(
        selected_ids.rows, _read_responses(spark, data_dir)
    )


def run_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run configuration and report what it would process, without executing it."""
    candidates = _candidates(spark, data_dir)
    return selection.plan_runs(
        selection.parse_run_options(read_input(spark, data_dir, "run_configs")),
        selection.select_initial_ids(candidates),
        selection.select_incremental_ids(
            candidates, read_input(spark, data_dir, "game_versions")
        ),
    )


def catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with the versioned table to find new, known and delisted ids."""
    versions = read_input(spark, data_dir, "game_versions")
    return catalog.reconcile_catalog(_listed(spark, data_dir).rows, versions)


def validity_estimate(
    spark: SparkSession, data_dir: str, sample_size: int = 2500
) -> DataFrame:
    """Estimate the share of valid ids from a uniform sample, since the head sample is biased."""
    ids = catalog.extract_valid_ids(_read_pages(spark, data_dir))
    return selection.estimate_valid_share(
        ids, _read_responses(spark, data_dir), sample_size
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids whose fetch ended in a retryable failure, and whether retries are exhausted."""
    return responses.find_pending_retries(_read_responses(spark, data_dir))


def service_outages(
    spark: SparkSession, data_dir: str, slot_minutes: int = 15, min_share: float = 0.5
) -> DataFrame:
    """Detect detail service outages from the failure rate, and count the affected games."""
    return responses.detect_outages(
        _read_responses(spark, data_dir), 60 * slot_minutes, min_share
    )


def refresh_staleness(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Build a histogram of stored games by weeks since they were last recorded."""
    return catalog.build_staleness_histogram(
        catalog.compute_record_ages(*_read_versions_and_staged(spark, data_dir), today)
    )


def refresh_priority(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Rank the stored games by refresh priority, based on staleness and demand.

    A standard run samples by a hash of the id, so it refreshes mostly the same games every day.
    `daily_run_prioritized` uses this ranking instead.
    """
    return selection.build_refresh_queue(
        compute_demand_priorities(
            *_read_versions_and_staged(spark, data_dir), data_dir, today
        )
    )


def _read_versions_and_staged(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name) for name in ("game_versions", "staged_games")
    ]


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "catalog_pages")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "detail_responses")


def _listed(spark: SparkSession, data_dir: str) -> NumberedRows:
    return catalog.extract_listed_ids(_read_pages(spark, data_dir))


def _candidates(spark: SparkSession, data_dir: str) -> NumberedRows:
    return selection.get_candidate_ids(
        _listed(spark, data_dir), _read_responses(spark, data_dir)
    )
