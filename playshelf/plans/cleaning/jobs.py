"""Jobs that validate, clean and archive detail service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from playshelf.operators import drift, lines, payloads
from playshelf.operators.relational import ensure_parallelism
from playshelf.plans.staging.loading import quarantine_rejects
from playshelf.schemas import RECORD_SCHEMA
from playshelf.sources.inputs import read_input
from playshelf.sources.scratch import materialize
from playshelf.sources.warehouse import Warehouse


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response's payload and return its verdict: valid, or the rejection reason."""
    validated = payloads.with_verdict(_read_responses(spark, data_dir))
    return validated.select("response_id", "appid", "verdict").distinct()


def clean_records(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flatten clean payloads into typed records, and save the rejects with their reasons."""
    flattened = payloads.flatten(_read_distinct_responses(spark, data_dir))
    validated = materialize(payloads.keep_rejected_bodies_only(flattened))
    Warehouse(spark, store).save(
        "rejected/payloads", payloads.get_rejected_payloads(validated)
    )
    return validated.filter("is_clean").select("response_id", *RECORD_SCHEMA.names)


def parse_rejects(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save the valid payloads with fields that fail type conversion, and list those fields."""
    rejects = payloads.get_rejected_payloads(
        payloads.flatten(_read_responses(spark, data_dir))
    )
    malformed = payloads.deduplicate_responses(
        rejects.filter(col("verdict") == "valid")
    )
    saved_rejects = Warehouse(spark, store).save(
        "rejected/malformed_payloads", malformed
    )
    return saved_rejects.select(
        "response_id", explode("malformed").alias("field"), "appid"
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types observed in valid payloads to detect schema drift."""
    return drift.profile_payload_keys(_read_responses(spark, data_dir))


def raw_archive_write(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Archive valid payloads verbatim under raw/, partitioned by load date; return the archive."""
    valid_payloads = payloads.get_valid_payloads_with_name(
        _read_distinct_responses(spark, data_dir)
    )
    archive = Warehouse(spark, store).raw()
    archive.replace_partitions(
        valid_payloads.withColumn("line", lines.serialize_envelope())
    )
    return lines.read_envelopes(archive.read())


def raw_archive_replay(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rebuild cleaned records under processed/ from archived envelopes, without refetching.

    Overwrites the partitions for the replayed files' run dates, regardless of the records' dates.
    """
    warehouse = Warehouse(spark, store)
    archived_lines = lines.filter_completed_files(
        read_input(spark, data_dir, "landed_lines"), "raw/"
    )
    parsed = lines.parse_envelopes(ensure_parallelism(archived_lines))
    records = quarantine_rejects(warehouse, parsed, "raw_archive")
    output_columns = {
        "line": lines.serialize_record(),
        "load_date": lines.extract_file_run_date(),
    }
    warehouse.processed().replace_partitions(records.withColumns(output_columns))
    return records.select("line_id", *RECORD_SCHEMA.names)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "detail_responses"))


def _read_distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.deduplicate_responses(
        read_input(spark, data_dir, "detail_responses")
    )
