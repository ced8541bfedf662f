"""Positional deletes: identify rows by file and row index so scans can drop them without a shuffle.

A large batch has too many IDs to broadcast, but a deletion bitmap needs only one bit per stored row.
Positions are valid only while the underlying files are unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = "_position"

_WORD_ROWS, _BLOCK_WORDS = 64, 16


def position(partition_columns: Sequence[str]) -> Column:
    """Return a scanned row's position: a hash of its partition and file name, and its row index."""
    file_hash = F.xxhash64(F.concat_ws("/", *partition_columns, "_metadata.file_name"))
    return F.struct(file_hash.alias("file"), F.col("_metadata.row_index").alias("row"))


def as_bitmaps(positions_df: DataFrame) -> DataFrame:
    """Aggregate non-null `POSITION` values into one bitmap per affected file block."""
    pos = F.col(POSITION)
    block, word, bit = _split(pos["row"])
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    words = (
        F.bit_or(F.when(word == n, mask).otherwise(0)) for n in range(_BLOCK_WORDS)
    )
    return (
        positions_df.filter(pos.isNotNull())
        .groupBy(pos["file"].alias("file"), block.alias("block"))
        .agg(F.array(*words).alias("words"))
    )


def drop_marked_rows(
    scan_df: DataFrame, partition_columns: Sequence[str], bitmaps_df: DataFrame
) -> DataFrame:
    """Return the rows of `scan_df` whose positions are not set in `bitmaps_df`."""
    pos = position(partition_columns)
    block, word, bit = _split(pos["row"])
    is_deleted = F.getbit(F.get(bitmaps_df["words"], word), bit) == 1
    same_block = (pos["file"] == bitmaps_df["file"]) & (block == bitmaps_df["block"])
    return scan_df.join(bitmaps_df, same_block & is_deleted, "anti")


def _split(row_index: Column) -> tuple[Column, Column, Column]:
    """Split a row index into its block index, word offset in the block and bit offset in the word."""
    word = F.floor(row_index / _WORD_ROWS)
    offsets = (word % _BLOCK_WORDS).cast("int"), (row_index % _WORD_ROWS).cast("int")
    return F.floor(word / _BLOCK_WORDS), *offsets
