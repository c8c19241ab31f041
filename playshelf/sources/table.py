"""File-based tables with atomic commits.

Plain Parquet folders cannot be updated safely in place: a failed overwrite loses data, and
readers see partial writes. Each change is therefore written to a new folder and committed with a
small numbered pointer file that lists the table's folders. Nothing is ever deleted, and
concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    inline,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from playshelf.functions.columns import quote_identifier, row_hash
from playshelf.sources.folder import Folder
from playshelf.sources.scratch import materialize

# Used as a partition column in paths, so Spark can read the folders of many writes in one scan.
WRITE_ID = "playshelf_write"
POINTER_DIR = "_revisions"
# A rewrite also compacts any partition that is fragmented across more folders than this.
MAX_PARTITION_FOLDERS = 16

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Revision:
    """The table metadata in one pointer file. `facts` describe the data and reset on each write."""

    schema: dict
    partition_by: str | None = None
    cluster_by: str | None = None
    file_format: str = "parquet"
    number: int = 0
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    last_batches: dict[str, int] = field(default_factory=dict)
    facts: dict[str, int] = field(default_factory=dict)

    def holds(self, writer_id: str, batch_id: int = 0) -> bool:
        """Return whether the writer has already committed this batch."""
        return batch_id <= self.last_batches.get(writer_id, -1)

    def holding(self, writer_id: str, batch_id: int = 0) -> "Revision":
        return replace(self, last_batches=self.last_batches | {writer_id: batch_id})

    def noting(self, **facts: int) -> "Revision":
        return replace(self, facts=facts)


class Table:
    """A handle to a stored table, pinned to the revision that it opened or last committed."""

    def __init__(self, spark: SparkSession, path: str, revision: Revision):
        self.spark = spark
        self.path = path
        self.revision = revision

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "Table | None":
        """Return the table at `path`, or None if it has no committed revision."""
        pointer_names = _pointer_folder(spark, path).names()
        return (
            cls(spark, path, _read_pointer(spark, path, pointer_names[-1]))
            if pointer_names
            else None
        )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: StructType, **layout: str
    ) -> "Table":
        """Return the table at `path`, or an empty one with this layout, created on first write."""
        return cls.find(spark, path) or cls(
            spark, path, Revision(schema.jsonValue(), **layout)
        )

    def at(self, revision_number: int) -> "Table":
        """Return the table as of the given revision (time travel)."""
        revision = _read_pointer(self.spark, self.path, _pointer_name(revision_number))
        return Table(self.spark, self.path, revision)

    def bookmarked(self, name: str) -> "Table":
        """Return the table as of a bookmark, created on first use. Its folders never expire."""
        if name not in self._bookmarks.names():
            self._bookmarks.create(name, str(self.revision.number))
        return self.at(int(self._bookmarks.read(name)))

    def with_schema(self, schema: StructType) -> "Table":
        """Return a handle whose next write commits `schema`. New columns are null in old rows."""
        return Table(
            self.spark, self.path, replace(self.revision, schema=schema.jsonValue())
        )

    @property
    def exists(self) -> bool:
        return self.revision.number > 0

    @property
    def pointer_folder(self) -> str:
        return f"{self.path}/{POINTER_DIR}"

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.revision.schema)

    def read(self) -> DataFrame:
        """Read the table. Filters on the partition column benefit from partition pruning."""
        revision = self.revision
        if revision.adopted:
            return self.spark.read.load(
                revision.adopted, revision.file_format, self.schema
            )
        return self._in_column_order(self._scan(revision.folders))

    def added_since(self, revision_number: int) -> DataFrame:
        """Read the folders added after the given revision."""
        previous_folders = set(
            self.at(revision_number).revision.folders if revision_number else ()
        )
        return self._in_column_order(
            self._scan(set(self.revision.folders) - previous_folders)
        )

    def last_id(self, column: str) -> int:
        """Return the maximum of an id column, or 0 if empty. Ids must increase across writes."""
        if not self.revision.folders:
            return 0
        last_write = self.revision.folders[-1].partition("/")[0]
        latest_folders = [
            folder for folder in self.revision.folders if folder.startswith(last_write)
        ]
        return self._scan(latest_folders).agg(F.max(column)).first()[0] or 0

    def create(self, df: DataFrame | None = None) -> "Table":
        """Create the table if it does not exist, optionally populated from `df`."""
        if not self.exists:
            self.publish(self.revision if df is None else self.draft(df))
        return self

    def adopt(self, source_path: str) -> "Table":
        """Create the table if it does not exist, referencing the files at `source_path` in place.

        The source files are never modified. The first change copies them into the table's layout.
        """
        if not self.exists:
            self.publish(replace(self.revision, adopted=source_path))
        return self

    def overwrite(self, df: DataFrame) -> None:
        self.publish(self.draft(df))

    def append(self, df: DataFrame) -> None:
        self.publish(self._draft_replacing([], df))

    def append_once(self, df: DataFrame, writer_id: str, batch_id: int = 0) -> None:
        """Append a batch idempotently, skipping it if the writer has already committed it."""
        if not self.revision.holds(writer_id, batch_id):
            self.publish(self._draft_replacing([], df).holding(writer_id, batch_id))

    def replace_partitions(self, df: DataFrame, partitions: list | None = None) -> None:
        """Overwrite `partitions` with `df`. Defaults to the partitions present in `df`."""
        self.publish(self._draft_replacing(partitions, df))

    def draft(self, df: DataFrame, is_final: Column | None = None) -> Revision:
        """Write `df` to new folders and return an uncommitted revision that lists only those.

        A draft is invisible to readers until it is committed. Rows matching `is_final` are
        written to separate folders, which later rewrites can skip.
        """
        partition_by = self.revision.partition_by
        cluster_by = self.revision.cluster_by
        write_ids = [f"r{self.revision.number + 1}-{uuid.uuid4().hex[:12]}"]
        df = self._in_column_order(df)
        partition_cols = [partition_by] if partition_by else []
        path = f"{self.path}/{WRITE_ID}={write_ids[0]}"
        if is_final is not None:
            write_ids.append(f"{write_ids[0]}-final")
            df = df.withColumn(
                WRITE_ID, when(is_final, write_ids[1]).otherwise(write_ids[0])
            )
            path = self.path
            partition_cols = [WRITE_ID, *partition_cols]
        if cluster_by:
            # Range-partition and sort so that each file covers its own key range.
            sort_keys = [*partition_cols, cluster_by]
            df = df.repartitionByRange(*sort_keys, row_hash(df)).sortWithinPartitions(
                *sort_keys
            )
        df.write.save(path, self.revision.file_format, "append", partition_cols or None)
        folders = [f"{WRITE_ID}={write_id}" for write_id in write_ids]
        if partition_by:
            folders = [
                f"{folder}/{partition}"
                for folder in folders
                for partition in Folder(self.spark, f"{self.path}/{folder}").names()
            ]
        return replace(self.revision, folders=folders, adopted=None, facts={})

    def draft_rewrite(
        self, touched: Transform, change: Transform, is_final: Column | None = None
    ) -> Revision:
        """Draft a copy-on-write update: apply `change` to folders with rows selected by `touched`.

        The result is checkpointed because clustering samples it before the write. A table without
        folders is instead written as in `create`, and sampling recomputes the result: a checkpoint
        of an entire externally referenced history would be several times the size of its files.
        """
        if not self.revision.folders:
            return self.draft(change(self.read()))
        stale_folders = self._folders_holding(touched) | self._scattered_folders()
        draft = self.draft(
            materialize(change(self._in_column_order(self._scan(stale_folders)))),
            is_final,
        )
        retained_folders = [
            folder for folder in self.revision.folders if folder not in stale_folders
        ]
        return replace(draft, folders=retained_folders + draft.folders)

    def publish(self, draft: Revision) -> None:
        """Commit `draft` as the next revision. Fail if another writer has committed first."""
        revision = replace(draft, number=draft.number + 1)
        pointer_json = json.dumps(asdict(revision))
        _pointer_folder(self.spark, self.path).create(
            _pointer_name(revision.number), pointer_json
        )
        self.revision = revision

    def expired_folders(self, keep: int) -> DataFrame:
        """List folders, with sizes, not referenced by a bookmark or the latest `keep` revisions.

        Drafts of the next revision are excluded because they may still be committed.
        """
        latest = self.revision.number
        retained_tables = [
            self.at(number) for number in range(latest, max(0, latest - keep), -1)
        ]
        retained_tables += [self, *map(self.bookmarked, self._bookmarks.names())]
        referenced_folders = {
            (folder,) for table in retained_tables for folder in table.revision.folders
        }
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        pattern = rf"/({WRITE_ID}=r(\d+)-.*)/[^/]*$"
        return (
            files_df.filter(
                regexp_extract("path", pattern, 2).try_cast("int") <= latest
            )
            .groupBy(regexp_extract("path", pattern, 1).alias("folder"))
            .agg(count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
            .join(
                self.spark.createDataFrame(list(referenced_folders), "folder string"),
                "folder",
                "anti",
            )
            .withColumn("folder", concat(lit(f"{self.path}/"), "folder"))
        )

    @property
    def _bookmarks(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_bookmarks")

    def _scan(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders. The result includes `WRITE_ID` unless `folders` is empty."""
        schema = self.schema
        if not folders:
            return (
                self.spark.range(1)
                .select(inline(array().cast(ArrayType(schema))))
                .limit(0)
            )
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        return self.spark.read.load(
            paths, self.revision.file_format, schema, basePath=self.path
        )

    def _folders_holding(self, touched: Transform) -> set[str]:
        partition_col = self.revision.partition_by
        partitions_df = (
            touched(self._scan(self.revision.folders))
            .select(WRITE_ID, partition_col)
            .distinct()
        )
        return {
            f"{WRITE_ID}={write_id}/{partition_col}={value}"
            for write_id, value in partitions_df.collect()
        }

    def _scattered_folders(self) -> set[str]:
        folders = self.revision.folders
        counts = Counter(map(_parse_partition_value, folders))
        return {
            name
            for name in folders
            if counts[_parse_partition_value(name)] > MAX_PARTITION_FOLDERS
        }

    def _draft_replacing(self, partitions: list | None, df: DataFrame) -> Revision:
        if self.revision.adopted:
            self.overwrite(self.read())
        draft = self.draft(df)
        replaced_partitions = set(
            map(_parse_partition_value, draft.folders)
            if partitions is None
            else map(str, partitions)
        )
        retained_folders = [
            folder
            for folder in self.revision.folders
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        return replace(draft, folders=retained_folders + draft.folders)

    def _in_column_order(self, df: DataFrame) -> DataFrame:
        return df.selectExpr([quote_identifier(name) for name in self.schema.names])


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, one per day or bucket."""
    return [value for (value,) in df.select(column).distinct().collect()]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _pointer_folder(spark: SparkSession, path: str) -> Folder:
    return Folder(spark, f"{path}/{POINTER_DIR}")


def _pointer_name(revision_number: int) -> str:
    return f"{revision_number:010d}.json"


def _read_pointer(spark: SparkSession, path: str, name: str) -> Revision:
    return Revision(**json.loads(_pointer_folder(spark, path).read(name)))
