"""Deduplicate lines within edit distance 1 using a deletion-neighbourhood join.

Two lines are within one edit if and only if they become equal after deleting a gap of zero or one
character from each at the same position. The hashes of these deletion variants are the join keys.
All lines that share a key are within one edit, so each is paired only with the earliest.

One key per character would be far larger than the corpus itself, so gap positions are narrowed
iteratively. The first keys exclude half of a line, later keys exclude progressively shorter
segments, and the final keys exclude a single gap. A segment is split further only if another line
shares its key. Equal variants match outside any segment containing their gap, so no pair is missed.

Uses only built-in Spark functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm.frames import (
    WHITE_SPACE,
    digest,
    document_key,
    let,
    pack_rows,
    materialize,
)
from placeloom.operators.skew import join_group_summary, lookup_join

_DOCUMENT_KEY = ["rank", "tag"]

# Number of characters a gap can delete.
_WIDTHS = [0, 1]

# Approximate maximum number of parts per segment split. Each part's key hashes all the other parts.
_MAX_PARTS = 100

# Edit distance is computed within this many characters of a gap. The rest must match exactly.
_MARGIN = 64


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from `text` each line within `max_edits` (0 or 1) of an earlier line in the corpus.

    An edit inserts, deletes or replaces a character. Lines are split on line feeds and ordered by
    document, then by position, so duplicates within a document are also removed. Matching uses the
    original input, so a removed line still counts as an earlier line. Blank lines are always kept.
    Adds `n_lines`, the number of non-blank lines, and `n_removed_lines`.

    Null texts stay null. Rows with the same id and text are treated as one document and keep the
    same lines. Different texts with the same id, or with no id, are ordered by hash.
    """
    if max_edits not in (0, 1):
        raise ValueError(f"max_edits must be 0 or 1, not {max_edits}")
    deduped = materialize(_first_occurrences(docs), "distinct-lines")
    if max_edits:
        deduped = deduped.join(
            _find_near_duplicate_lines(_find_candidate_lines(docs, deduped)),
            "place",
            "anti",
        )
    retained_lines = (
        deduped.select("place.*")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list("number").alias("kept"))
    )
    rows = pack_rows(docs, *document_key(), without=("n_lines", "n_removed_lines"))
    rebuilt = let(
        _split_lines(F.col("row.text")),
        lambda lines: _rebuild_text(lines, F.col("kept")),
    )
    return (
        rows.join(retained_lines, _DOCUMENT_KEY, "left")
        .select("row", F.inline(F.array(rebuilt)))
        .withColumn("row", F.col("row").withField("text", F.col("text")))
        .select("row.*", "n_lines", "n_removed_lines")
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(WHITE_SPACE)) == ""


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct line's first location (`place`) and half-line join keys (`halves`)."""
    line = F.col("line")
    lines = (
        docs.select(*document_key(), "text")
        .select(
            *_DOCUMENT_KEY,
            F.posexplode(_split_lines(F.col("text"))).alias("number", "line"),
        )
        .filter(~_is_blank(line))
        .withColumn("length", F.length(line))
    )
    half_keys = []
    for width in _WIDTHS:
        variant_length = F.col("length") - width
        midpoint = F.shiftright(variant_length, 1)
        half_keys.append(
            F.xxhash64(variant_length, F.lit("head"), F.left(line, midpoint + 1))
        )
        half_keys.append(
            F.xxhash64(
                variant_length, F.lit("tail"), F.substr(line, midpoint + width + 1)
            )
        )
    location = F.struct(*_DOCUMENT_KEY, "number").alias("place")
    return (
        lines.select(
            digest(line).alias("digest"),
            F.struct(location, F.array(*half_keys).alias("halves")).alias("line"),
        )
        .groupBy("digest")
        .agg(F.min("line").alias("first"))
        .select("first.*")
    )


def _filter_shared_gaps(gaps: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Keep gaps whose join key is shared by more than one line."""
    line_count = F.count("*").alias("holders")
    is_shared = F.col("holders") > 1
    return join_group_summary(
        gaps, "key", line_count, *agg_exprs, spread_by="place", having=is_shared
    )


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that share a half-line key with another line, keyed by `place`."""
    half_keys = distinct_lines.select("place", F.explode("halves").alias("key"))
    candidate_locations = (
        _filter_shared_gaps(half_keys)
        .select("place.*")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set("number").alias("numbers"))
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers", lambda n: F.struct(n.alias("number"), lines[n].alias("line"))
        )

    candidates = (
        docs.select(*document_key(), "text")
        .join(materialize(candidate_locations, "suspect-places"), _DOCUMENT_KEY)
        .select(
            *_DOCUMENT_KEY, F.inline(let(_split_lines(F.col("text")), select_lines))
        )
        .select(F.struct(*_DOCUMENT_KEY, "number").alias("place"), "line")
    )
    return materialize(candidates.distinct(), "suspect-lines")


def _split_segments(gaps: DataFrame, span: Column) -> DataFrame:
    """Split each segment (`stretch`, starting at line offset `at`) into parts of `span` gap positions.

    The parent's text outside each new segment is hashed into that segment's `key`.
    """
    segment = F.col("stretch")
    width = F.col("width")
    start = F.col("start")
    end = F.least(start + F.col("span") - 1, F.col("last")) + width
    context = F.left(segment, start), F.substr(segment, end + 1)
    return (
        gaps.withColumns({"last": F.length(segment) - width, "span": span})
        .withColumn("start", F.explode(F.sequence(F.lit(0), "last", "span")))
        .select(
            "place",
            "width",
            (F.col("at") + start).alias("at"),
            F.xxhash64("key", "last", start, *context).alias("key"),
            F.substr(segment, start + 1, end - start).alias("stretch"),
        )
    )


def _find_near_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return the location (`place`) of each candidate line within one edit of an earlier one."""
    gaps = candidates.select(
        "place",
        F.explode(F.lit(_WIDTHS)).alias("width"),
        F.lit(0).alias("at"),
        F.lit(0).alias("key"),
        F.col("line").alias("stretch"),
    )
    max_length = candidates.agg(F.max(F.length("line"))).first()[0] or 0
    for steps_left in range(
        max(2, math.ceil(math.log(max_length + 1, _MAX_PARTS))), 1, -1
    ):
        span = F.ceil(
            F.pow(F.length("stretch") - F.col("width") + 1, 1 - 1 / steps_left)
        ).cast("int")
        gaps = materialize(
            _filter_shared_gaps(_split_segments(gaps, span)), "shared-stretches"
        )
    variants = _split_segments(gaps, F.lit(1))
    pairs = (
        _filter_shared_gaps(variants, F.min("place").alias("earliest"))
        .filter(F.col("earliest") < F.col("place"))
        .groupBy("place", "earliest")
        .agg(F.min("at").alias("at"))
    )
    earlier_lines = candidates.toDF("earliest", "earlier_line")
    return (
        lookup_join(
            materialize(pairs, "line-pairs"),
            earlier_lines,
            ["earliest"],
            spread_by="place",
        )
        .join(candidates, "place")
        .filter(_is_one_edit(F.col("line"), F.col("earlier_line"), F.col("at")))
        .select("place")
    )


def _is_one_edit(left: Column, right: Column, position: Column) -> Column:
    """Check for at most one edit near `position`. Levenshtein is quadratic, so run it on that window only."""
    prefix_len = F.greatest(position - _MARGIN, F.lit(0))
    suffix_len = F.greatest(
        F.least(F.length(left), F.length(right)) - position - _MARGIN, F.lit(0)
    )
    windows = [
        F.substr(line, prefix_len + 1, F.length(line) - prefix_len - suffix_len)
        for line in (left, right)
    ]
    return (
        (F.left(left, prefix_len) == F.left(right, prefix_len))
        & (F.right(left, suffix_len) == F.right(right, suffix_len))
        & (F.levenshtein(*windows, threshold=1) >= 0)
    )


def _rebuild_text(lines: Column, retained_idx: Column) -> Column:
    """Rebuild the text from its retained and blank lines, and return it with the line counts."""
    retained_idx = F.coalesce(retained_idx, F.array().cast("array<int>"))

    def build_result(blank_idx: Column) -> Column:
        output_lines = F.transform(
            F.sort_array(F.concat(retained_idx, blank_idx)), lambda idx: lines[idx]
        )
        line_count = F.coalesce(
            F.array_size(lines) - F.array_size(blank_idx), F.lit(0)
        ).cast("bigint")
        return F.struct(
            F.array_join(output_lines, "\n").alias("text"),
            line_count.alias("n_lines"),
            (line_count - F.array_size(retained_idx)).alias("n_removed_lines"),
        )

    blank_idx_or_null = F.transform(
        lines, lambda line, idx: F.when(_is_blank(line), idx)
    )
    return let(F.array_compact(blank_idx_or_null), build_result)
