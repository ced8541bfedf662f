"""Recover quarantined records and append them to the public and sensitive datasets."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.salvage import shortened
from placeloom.operators.skew import lookup_join
from placeloom.plans.etl import DEFAULT_OPTIONS, EtlOptions, RunReport, prepare
from placeloom.runtime.session import write_concurrently
from placeloom.runtime.workspace import checkpoint, checkpoint_with_count
from placeloom.sinks.brand_dataset import BrandDataset, in_few_files
from placeloom.sinks.store import PlaceStore
from placeloom.sources.mixed import assemble_documents, explode_document_parts

REPAIR = "repair"

_LINE_KEY = ["file_name", "line_id"]


def replay_quarantine(
    store: PlaceStore, options: EtlOptions = DEFAULT_OPTIONS
) -> RunReport | None:
    """Load repairable quarantined lines and return a report, or None if the quarantine is empty.

    If a file's quarantined lines form a single JSON document, its objects are extracted
    (`rejoined`). Any other line that starts a JSON object is truncated to its complete fields
    (`shortened`). The `repair` column records the method, and `record_no` numbers the records
    within a `line_id`.

    Recovered lines are removed from quarantine only after their records are appended, so an
    interrupted replay can be rerun without creating duplicates. The store must have been populated
    by full loads, not by append jobs.
    """
    for dataset in (*store.datasets.values(), store.quarantine):
        dataset.prepare_to_write(by_run=False)
    if not store.quarantine.brands():
        return None
    lines = store.quarantine.read().select(*_LINE_KEY, "delivered_at", "line_text")
    documents, document_count = checkpoint_with_count(assemble_documents(lines))
    exclude_files = partial(
        lookup_join,
        keys=["file_name"],
        spread_by="line_id",
        how="anti",
        lookup_rows=document_count,
    )
    truncated_df = exclude_files(lines, documents.select("file_name")).withColumns(
        {
            "line_text": shortened(F.col("line_text")),
            "record_no": F.lit(1),
            REPAIR: F.lit("shortened"),
        }
    )
    reassembled_df = explode_document_parts(documents).withColumn(
        REPAIR, F.lit("rejoined")
    )
    recovered_df = checkpoint(reassembled_df.unionByName(truncated_df)).dropna(
        subset="line_text"
    )

    with prepare(recovered_df, options.known_brands, options, store) as batch:
        if batch.report.total:
            views = store.views(batch.places).items()
            append_jobs = (
                partial(_append_new, store.datasets[name], rows) for name, rows in views
            )
            write_concurrently(lines.sparkSession, *append_jobs)
            reassembled_files = reassembled_df.select("file_name").distinct()
            store.quarantine.revise(
                [(brand,) for brand in batch.report.by_brand],
                lambda rows: exclude_files(rows, reassembled_files).join(
                    recovered_df, _LINE_KEY, "anti"
                ),
            )
    return batch.report


def _append_new(dataset: BrandDataset, rows: DataFrame) -> None:
    join_keys = [*_LINE_KEY, "record_no", REPAIR]
    existing_keys = dataset.read(schema=rows.select(join_keys).schema).dropna(
        subset=REPAIR
    )
    dataset.append(in_few_files(rows.join(existing_keys, join_keys, "anti")))
