"""Size thresholds that control the physical plan of a job. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Size:
    """A positive integer setting read from the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Skew threshold: only keys with more rows are split across tasks in joins and ordered scans.
HOT_KEY_ROWS = Size("spark.placeloom.hotKeyRows", 25_000)

# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = Size("spark.placeloom.broadcastRows", 300_000)

# Target number of points per task in a nearest-neighbour search.
TILE_ROWS = Size("spark.placeloom.tileRows", 100_000)

# Number of listings on each side of a tile in all-pairs scoring.
MATCH_TILE_ROWS = Size("spark.placeloom.matchTileRows", 200)

# Target number of edges per task when computing connected components.
LINKS_PER_TASK = Size("spark.placeloom.linksPerTask", 500_000)

# Number of lines of a multiline JSON array that are concatenated and parsed as one chunk.
SLICE_LINES = Size("spark.placeloom.sliceLines", 2_000)

# Maximum on-disk bytes that one task parses and caches. Parsed data can be ten times as large.
PARSE_BYTES = Size("spark.placeloom.parseBytes", 16 * 1024 * 1024)

# Maximum number of postal code ranges to inline in an expression; above this, a join is used.
INLINE_BANDS = Size("spark.placeloom.inlineBands", 1_000)

# Inputs up to this size are repartitioned by brand before writing to reduce the file count.
SMALL_INPUT_BYTES = Size("spark.placeloom.smallInputBytes", 16 * 1024 * 1024)

# When rows are replaced, files below this size are compacted. Larger ones are rewritten unshuffled.
SMALL_FILE_BYTES = Size("spark.placeloom.smallFileBytes", 4 * 1024 * 1024)

# Initial size of each ID bucket in a dataset that receives row-level updates.
BUCKET_BYTES = Size("spark.placeloom.bucketBytes", 512 * 1024 * 1024)


def input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of `df` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
