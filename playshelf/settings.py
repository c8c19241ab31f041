"""Size thresholds that control jobs' physical plans. None of them affects exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join key with more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.playshelf.hotKeyRows", 100_000)

# Inputs smaller than this on disk skip hot key detection and pruning.
SMALL_INPUT_BYTES = Setting("spark.playshelf.smallInputBytes", 8 * 2**20)

# Broadcast threshold, in rows, for a narrow lookup table with a known row count.
BROADCAST_ROWS = Setting("spark.playshelf.broadcastRows", 500_000)

# Size of the key bitmap that is broadcast to filter out non-matching rows before a shuffle.
KEY_FILTER_BITS = Setting("spark.playshelf.keyFilterBits", 2**26)

# Broadcast threshold for similarity queries, in total vector entries (12 B each).
BROADCAST_ENTRIES = Setting("spark.playshelf.broadcastEntries", 300_000)

# Upper bound on the average number of queries, and of candidates, per tile of a similarity join.
TILE_ROWS = Setting("spark.playshelf.tileRows", 32_768)

# Vector entries (12 B each) per task for each side, queries and candidates, of a large catalog search.
BLOCK_ENTRIES = Setting("spark.playshelf.blockEntries", 2**22)

# Number of vectors with adjacent signatures that approximate similarity search compares as one batch.
RUN_ROWS = Setting("spark.playshelf.runRows", 1_024)

# A link graph is contracted until at most this many edges (16 B each) remain for a single task.
TASK_EDGES = Setting("spark.playshelf.taskEdges", 200_000)

# Maximum number of a game's active versions that a staged row is compared with pairwise.
DIRECT_COMPARISONS = Setting("spark.playshelf.directComparisons", 16)

# Width of the version_id ranges into which compaction splits the rows for one game and day.
COMPACTION_SLICE = Setting("spark.playshelf.compactionSlice", 100_000)

# Maximum number of input files per streaming micro-batch.
FILES_PER_BATCH = Setting("spark.playshelf.filesPerBatch", 1_000)
