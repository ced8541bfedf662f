"""Process erasure requests for sensitive place data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeloom.errors import IncompleteRewriteError
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint, checkpoint_with_count
from placeloom.sinks.batch_log import BATCH_NO, BatchLog
from placeloom.sinks.brand_dataset import BrandDataset, get_partition_columns
from placeloom.sinks.row_positions import POSITION, position
from placeloom.sinks.store import PlaceStore

_OUTCOME_SCHEMA = (
    "erasure_id bigint, place_id bigint, requested_at timestamp, outcome string"
)


def erase(
    store: PlaceStore,
    requests: DataFrame,
    *,
    id_column: str = "place_id",
    schema: StructType | None = None,
) -> DataFrame:
    """Delete the requested places from the sensitive dataset and return each request's outcome.

    The outcome is 'erased' for a place's earliest request, 'already_erased' for later ones, and
    'unknown_place' or 'no_place' if there is nothing to erase. Outcomes depend on the existing
    rows, so they are logged before the delete, once per request. The delete always covers all of
    `requests`, so rerunning the job completes an interrupted run and also removes places that a
    reload has restored.

    Only partitions containing a requested place are rewritten, and the public dataset is never
    modified. If an interrupted job left a copy of the rows behind, the delete runs but the job
    then fails, because the erasure is incomplete until an operator removes that copy.

    Quarantined lines have no parseable ID and are not searched.

    `id_column` is the dataset column that matches a request's `place_id`. `schema` is the schema
    of the sensitive dataset, if known.
    """
    store.sensitive.recover()
    sensitive_df = store.sensitive.read(schema=schema)
    id_schema = sensitive_df.select(id_column).schema
    requests = requests.withColumn(
        id_column, F.col("place_id").cast(id_schema[id_column].dataType)
    )
    join_target_ids = _make_id_join(requests.select(id_column))
    sensitive_ids, public_ids = (
        join_target_ids(dataset.read(schema=id_schema), how="semi").select(id_column)
        for dataset in (store.sensitive, store.public)
    )

    log = BatchLog(store.root / "erasure_outcomes.parquet", _OUTCOME_SCHEMA)
    new_requests = requests.join(log.read().select("erasure_id"), "erasure_id", "anti")
    log.write(
        _request_outcomes(new_requests, sensitive_ids, public_ids, id_column),
        log.batch_count() + 1,
    )
    _delete_matching_rows(store.sensitive, sensitive_df, join_target_ids)
    return log.read().drop(BATCH_NO)


def remove_places(dataset: BrandDataset, ids: DataFrame) -> None:
    """Delete rows matching the single-column DataFrame `ids` and verify that no copies remain."""
    dataset.recover()
    _delete_matching_rows(dataset, dataset.read(), _make_id_join(ids))


def _make_id_join(ids: DataFrame) -> Callable[..., DataFrame]:
    """Return a function that joins a file scan to `ids`, avoiding a shuffle if `ids` is small."""
    target_ids, id_count = checkpoint_with_count(ids.distinct())
    return partial(
        lookup_join,
        lookup=target_ids,
        keys=ids.columns,
        spread_by="_metadata.row_index",
        lookup_rows=id_count,
    )


def _delete_matching_rows(
    dataset: BrandDataset,
    stored_df: DataFrame,
    join_target_ids: Callable[..., DataFrame],
) -> None:
    partition_columns = get_partition_columns(stored_df)
    rows_with_position = stored_df.withColumn(POSITION, position(partition_columns))
    rows_to_delete = checkpoint(
        join_target_ids(rows_with_position, how="semi").select(
            *partition_columns, POSITION
        )
    )
    if (
        affected_partitions := rows_to_delete.select(partition_columns)
        .distinct()
        .collect()
    ):
        dataset.replace_rows(
            affected_partitions, stored_df.schema, rows_to_delete.select(POSITION)
        )
    if leftover_copies := dataset.leftovers():
        raise IncompleteRewriteError(
            f"Erased rows may remain in {dataset.path}: {leftover_copies}"
        )


def _request_outcomes(
    requests: DataFrame, sensitive_ids: DataFrame, public_ids: DataFrame, id_column: str
) -> DataFrame:
    first_request_id = F.min_by("erasure_id", F.struct("requested_at", "erasure_id"))
    first_requests = requests.groupBy(id_column).agg(
        first_request_id.alias("first_request")
    )
    known_places = (
        sensitive_ids.withColumn("is_stored", F.lit(True))
        .union(public_ids.withColumn("is_stored", F.lit(False)))
        .groupBy(id_column)
        .agg(F.max("is_stored").alias("is_stored"))
        .join(first_requests, id_column)
    )
    outcome = (
        F.when(F.isnull("place_id"), "no_place")
        .when(F.isnull("is_stored"), "unknown_place")
        .when(
            F.col("is_stored") & (F.col("erasure_id") == F.col("first_request")),
            "erased",
        )
        .otherwise("already_erased")
    )
    joined_df = lookup_join(
        requests, known_places, [id_column], spread_by="erasure_id", how="left"
    )
    return joined_df.select(
        "erasure_id", "place_id", "requested_at", outcome.alias("outcome")
    )
