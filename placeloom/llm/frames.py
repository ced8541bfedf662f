"""Spark helpers shared by the operators for reading documents and for storing and grouping rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeloom.llm import arrays
from placeloom.runtime.session import session_conf
from placeloom.runtime.workspace import new_folder, store_table

# Rank assigned to documents with a null id.
MAX_RANK = 2**63 - 1

# The characters that separate words.
WHITE_SPACE = " \t\n\v\f\r"


def sanitize_text(column: str = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_rank() -> Column:
    """Return a non-null sort key that orders documents by id, with null ids last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_RANK))


def document_key() -> list[Column]:
    """Return `rank` and `tag`, which order documents and distinguish those with duplicate or null ids."""
    return [document_rank().alias("rank"), F.xxhash64("text").alias("tag")]


def digest(value: Column | str) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, used in place of the full text in shuffles."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def pack_rows(
    docs: DataFrame, *columns: Column, without: tuple[str, ...] = ()
) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and select `columns` alongside it."""
    return docs.drop(*without).select(F.struct("*").alias("row"), *columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def map_texts(
    docs: DataFrame,
    batch_func: Callable[[pa.Array], pa.StructArray],
    fields: str,
    slice_bytes: int,
) -> DataFrame:
    """Add the `fields` computed by `batch_func`, passing it whole texts in batches of about `slice_bytes`."""
    schema = StructType.fromDDL(fields)

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                batch_func(texts[row_slice])
                for row_slice in arrays.iter_slices(texts, slice_bytes)
            )

    # Wrap the UDF in a generator expression so a downstream filter on its fields can't evaluate it twice.
    return docs.drop(*schema.names).select(
        "*", F.inline(F.array(process_batches(sanitize_text())))
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and let Spark clean up the shuffle files used to compute it."""
    spark = df.sparkSession
    with session_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return store_table(df, new_folder(spark, label))
