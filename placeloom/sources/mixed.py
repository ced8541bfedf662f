"""Classify files as JSON Lines, multi-line JSON or unreadable using only their lines.

No task collects an entire array. Each file's lines are grouped into bounded slices, and a running
sum over per-slice aggregates gives the nesting depth at the start of each slice. Each slice is then
split at its first top-level comma, turning one large array into many small ones.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from placeloom.functions.json_values import (
    bracket_balance,
    find_top_level_comma,
    strip_string_literals,
    with_json_items,
)
from placeloom.functions.text import is_blank
from placeloom.operators.skew import broadcast_if_small, lookup_join
from placeloom.runtime import tuning
from placeloom.runtime.workspace import checkpoint, checkpoint_with_count
from placeloom.sources import records

BLANK = "blank"
DOCUMENT = "document"
LINES = "lines"
UNREADABLE = "unreadable"

_SLICE_KEY = ["file_name", "slice"]


def assemble_documents(lines_df: DataFrame) -> DataFrame:
    """Return the parts of each file whose lines, ordered by `line_id`, form a JSON object or array.

    Each part has its file's first `line_id` and `delivered_at`, a subset of complete `items`, and
    their record offset in `records_before`. A file is included only if all its parts are valid.
    """
    parts_df = checkpoint(
        with_json_items(_split_into_parts(lines_df), "items", F.col("text")).drop(
            "text"
        )
    )
    file_window = Window.partitionBy("file_name")
    # An empty part in a multi-part file indicates a comma with no element on one side.
    is_valid_part = F.isnotnull("size") & (
        (F.col("size") > 0) | (F.count("*").over(file_window) == 1)
    )
    record_offset = F.nvl(F.sum("records").over(_before("part")), F.lit(0))
    valid_df = (
        parts_df.withColumns(
            {"size": F.array_size("items"), "records": records.item_record_count()}
        )
        .withColumns(
            {"is_sound": is_valid_part, "records_before": record_offset.cast("int")}
        )
        .withColumn("is_valid", F.bool_and("is_sound").over(file_window))
        .filter("is_valid")
        .select("file_name", "part", "records_before")
    )
    return parts_df.join(valid_df, ["file_name", "part"]).drop("part")


def explode_document_parts(parts_df: DataFrame) -> DataFrame:
    """Explode `assemble_documents` output into one line per record with a file-wide `record_no`."""
    record_no = F.col("record_no") + F.col("records_before")
    return (
        records.item_lines(parts_df)
        .withColumn("record_no", record_no)
        .drop("records_before")
    )


def _before(order_by: str, partition_by: Sequence[str] = ("file_name",)) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _candidate_slices(lines_df: DataFrame) -> DataFrame:
    """Compute the nesting `depth` at the start of each slice, and whether its file `is_array`.

    Only includes files that start with a bracket, stay nested within it, and close all brackets
    and strings.
    """
    text = F.col("line_text")
    structure = F.col("structure")
    depth = F.col("depth")
    opening_bracket = F.regexp_extract(text, r"^[ \t\r\n]*+([{\[])", 1)
    is_non_blank = F.isnotnull("opening")
    slices_df = (
        lines_df.withColumn("structure", strip_string_literals(text))
        .select(
            *(*_SLICE_KEY, "line_id", "delivered_at"),
            F.when(~is_blank(text), opening_bracket).alias("opening"),
            bracket_balance(structure).alias("balance"),
            structure.contains('"').alias("is_cut"),
        )
        .withColumn(
            "depth",
            F.nvl(F.sum("balance").over(_before("line_id", _SLICE_KEY)), F.lit(0)),
        )
        .groupBy(*_SLICE_KEY)
        .agg(
            *(F.min(name).alias(name) for name in ("line_id", "delivered_at")),
            F.sum("balance").alias("balance"),
            F.bool_or("is_cut").alias("is_cut"),
            F.min(F.when(is_non_blank, F.struct("line_id", "opening"))).alias("first"),
            F.max(
                F.when(is_non_blank, F.struct((-depth).alias("height"), "line_id"))
            ).alias("top"),
        )
        .withColumn("depth", F.nvl(F.sum("balance").over(_before("slice")), F.lit(0)))
    )
    file_window = Window.partitionBy("file_name")
    first_non_blank = F.min("first").over(file_window)
    last_outermost = F.max(F.struct(F.col("top.height") - depth, "top.line_id")).over(
        file_window
    )
    is_candidate = (
        (first_non_blank["opening"] != "")
        & (last_outermost["line_id"] == first_non_blank["line_id"])
        & (F.sum("balance").over(file_window) == 0)
        & ~F.bool_or("is_cut").over(file_window)
    )
    return slices_df.select(
        *(*_SLICE_KEY, "depth"),
        F.min("line_id").over(file_window).alias("first_line"),
        F.min("delivered_at").over(file_window).alias("delivered_at"),
        (first_non_blank["opening"] == "[").alias("is_array"),
        is_candidate.alias("is_plausible"),
    ).filter("is_plausible")


def _split_into_parts(lines_df: DataFrame) -> DataFrame:
    """Split candidate documents into one `text` row per `part`. Objects are never split."""
    slice_size = tuning.SLICE_LINES.of(lines_df.sparkSession)
    lines_df = lines_df.withColumn("slice", F.expr(f"line_id div {slice_size}"))
    candidates_df, slice_count = checkpoint_with_count(_candidate_slices(lines_df))
    text = F.col("text")
    split_pos = F.col("cut")
    depth = F.col("depth")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line_text")))[
        "line_text"
    ]
    slices_df = checkpoint(
        lines_df.select(*_SLICE_KEY, "line_id", "line_text")
        .join(broadcast_if_small(candidates_df, slice_count), _SLICE_KEY)
        .groupBy(*candidates_df.columns)
        .agg(F.make_valid_utf8(F.array_join(sorted_lines, "\n")).alias("text"))
        .withColumn(
            "cut",
            F.when(F.col("is_array") & (depth > 0), find_top_level_comma(text, depth)),
        )
    )
    offsets_df = slices_df.select(
        *_SLICE_KEY, F.count("cut").over(_before("slice")).alias("cuts_before")
    )
    head = F.left(text, split_pos - 1)
    tail = F.substr(text, split_pos + 1)
    halves = F.array(F.concat(head, F.lit("]")), F.concat(F.lit("["), tail))
    fragments = F.when(split_pos.isNull(), F.array(text)).otherwise(halves)
    sorted_fragments = F.sort_array(F.collect_list(F.struct("slice", "piece")))["piece"]
    return (
        slices_df.join(broadcast_if_small(offsets_df, slice_count), _SLICE_KEY)
        .select("*", F.posexplode(fragments).alias("half", "piece"))
        .withColumns(
            {
                "part": F.col("cuts_before") + F.col("half"),
                "line_id": F.col("first_line"),
            }
        )
        .groupBy("file_name", "part", "line_id", "delivered_at")
        .agg(F.array_join(sorted_fragments, "\n").alias("text"))
    )


def classify_files(
    lines_df: DataFrame, brands: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines to load (one per record or malformed line) and each brand file's `verdict`.

    The verdict is the first match among `blank`, `document` (a single JSON document), `lines`
    (at least one line is a record) and `unreadable`.
    """
    parsed_df = records.parse_lines(lines_df, brands)
    counts_df, file_count = checkpoint_with_count(
        parsed_df.groupBy("file_name", "brand").agg(
            F.count_if(records.is_record()).alias("records"),
            F.count_if(records.is_bad_line()).alias("others"),
        )
    )
    get_file_lines = partial(
        lookup_join,
        lines_df,
        keys=["file_name"],
        spread_by="line_id",
        how="semi",
        lookup_rows=file_count,
    )
    # In a multi-line document, a line holding a complete object is followed by one that doesn't.
    may_be_document = F.col("records") <= F.greatest("others", F.lit(1))
    documents_df = checkpoint(
        assemble_documents(get_file_lines(counts_df.filter(may_be_document)))
    )
    verdict = (
        F.when(F.col("records") + F.col("others") == 0, BLANK)
        .when(F.isnotnull("line_id"), DOCUMENT)
        .when(F.col("records") > 0, LINES)
        .otherwise(UNREADABLE)
    )
    files_df = counts_df.join(
        documents_df.select("file_name", "line_id").distinct(), "file_name", "left"
    )
    classified_df = checkpoint(
        files_df.select("file_name", "brand", verdict.alias("verdict"))
    )
    jsonl_df = get_file_lines(classified_df.filter(F.col("verdict") == LINES))
    document_lines_df = explode_document_parts(documents_df)
    output_df = jsonl_df.withColumn("record_no", F.lit(1)).unionByName(
        document_lines_df
    )
    return output_df, classified_df
