"""Exact Jaccard self-join on word shingles using parity sketches, reduced to connected components.

1. Deduplicate identical texts.
2. Generate join keys from the cells of each text's sketches (see `parity`), a few more than the
   pigeonhole principle requires. After counting key frequencies, use that surplus to drop each
   text's most frequent keys, such as those produced by boilerplate.
3. Assign texts that still share a key to a candidate group, identified by the key's first text.
4. Search each group in tiles of bounded size, filtering by Hamming distance and then verifying on
   the shingle sets. Only spanning edges are emitted, so n near-duplicates yield about n edges.
5. In groups with several tiles, compare the texts outside the largest component against every
   tile, so that no connection is missed.

The cost is linear in the number of duplicates and near-duplicates. It is quadratic, though
distributed across tasks, only among texts that all fall just below the threshold. `count_links`
shares steps 1 to 3, but must verify every edge, so it is also quadratic in near-duplicates.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm import arrays
from placeloom.llm.frames import (
    MAX_RANK,
    WHITE_SPACE,
    digest,
    document_rank,
    pack_rows,
    materialize,
    sanitize_text,
)
from placeloom.llm.parity import Similarity
from placeloom.llm.sharing import BLOCK_BYTES, TextBlocks, SharedKeys, distinct_texts
from placeloom.operators.components import connected_components
from placeloom.operators.skew import join_group_summary, lookup_join
from placeloom.runtime import tuning

# Target bytes of text per tile. This affects the execution plan but never the results.
TILE_BYTES = tuning.Size("spark.placeloom.llm.tileBytes", 2 * 1024 * 1024)

# Fixed overhead added to each text's byte size, which limits the number of short texts per tile.
_TEXT_OVERHEAD = 256


def similarity_classes(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum id in the row's connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A text's shingles are its distinct
    sequences of `ngram` words; shorter texts form a single shingle. Shingles are compared by 64-bit
    hash. Two documents are linked if the Jaccard index of their shingle sets is at least
    `threshold`. Texts without words are never linked, and unlinked rows get their own id.
    `component_id` is null if no row in the component has an id.
    """
    clusters = _cluster_texts(docs, ngram, threshold).select(
        "digest", "n_shingles", "leader"
    )
    output_cols = ("n_shingles", "component_id")
    rows = pack_rows(docs, digest(sanitize_text()).alias("digest"), without=output_cols)
    min_id = F.when(
        F.col("n_shingles") > 0, F.nullif(F.col("leader.rank"), F.lit(MAX_RANK))
    )
    component = F.coalesce(min_id, "row.doc_id")
    joined = lookup_join(rows, clusters, ["digest"], spread_by="row.doc_id")
    return joined.select("row.*", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per cluster (see `similarity_classes`), plus all rows without words.

    The row with the lowest id is kept. Ties are broken by lowest text digest, then by lowest row
    hash, so identical rows are also deduplicated to one.
    """
    clusters = _cluster_texts(docs, ngram, threshold)
    is_leader = (F.col("digest") == F.col("leader.digest")) & (F.col("n_shingles") > 0)
    leaders = clusters.filter(is_leader).select("digest", "rank")
    has_words = F.ltrim(sanitize_text(), F.lit(WHITE_SPACE)) != ""
    keys = digest(sanitize_text()).alias("digest"), document_rank().alias("rank")
    row_without_text = F.col("row").withField("text", F.lit(""))
    return (
        pack_rows(docs.filter(has_words), *keys)
        .groupBy("digest", "rank")
        .agg(F.min_by("row", F.xxhash64(row_without_text.cast("string"))).alias("row"))
        .join(leaders, ["digest", "rank"], "semi")
        .select("row.*")
        .union(docs.filter(~has_words))
    )


def count_links(docs: DataFrame, ngram: int = 5, threshold: float = 0.8) -> DataFrame:
    """Add `n_links`, the number of other rows linked to each row (see `similarity_classes`).

    Identical texts and duplicate rows are included. Each pair of distinct texts is counted in one
    tile, and tiles emit only per-text totals. Texts without words have no links.
    """
    similarity = _build_similarity(ngram, threshold)
    key = digest(sanitize_text()).alias("digest")
    copy_counts = docs.groupBy(key).agg(F.count("*").alias("copies"))
    texts = _sketch_texts(docs, similarity)
    text_counts = materialize(
        texts.drop("homes", "text").join(copy_counts, "digest"), "copies"
    )
    link_count = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    totals = text_counts.join(
        _weighted_degrees(texts, text_counts, similarity), "address", "left"
    ).select(
        "digest",
        F.when(F.col("n_shingles") > 0, link_count).otherwise(0).alias("n_links"),
    )
    rows = pack_rows(docs, key, without=("n_links",))
    joined = lookup_join(
        rows, materialize(totals, "link-counts"), ["digest"], spread_by="row.doc_id"
    )
    return joined.select("row.*", "n_links")


def _build_similarity(ngram: int, threshold: float) -> Similarity:
    if ngram < 1 or not 0 < threshold <= 1:
        raise ValueError("ngram must be positive, and threshold above 0 and at most 1")
    return Similarity(ngram, Fraction(threshold).limit_denominator(1_000_000))


def _sketch_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each distinct text with its candidate group ids (`homes`)."""
    blocks = TextBlocks(distinct_texts(docs), BLOCK_BYTES.of(docs.sparkSession))
    texts = blocks.map_with_shared_keys(
        partial(_candidate_join_keys, similarity),
        partial(_assign_candidate_groups, similarity),
        "address bigint, digest binary, rank bigint, size bigint, n_shingles bigint,"
        " homes array<bigint>, text string",
    )
    return materialize(texts, "sketched-texts")


def _cluster_texts(docs: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Return each distinct text's `digest`, `rank`, `n_shingles` and cluster `leader`."""
    similarity = _build_similarity(ngram, threshold)
    texts = _sketch_texts(docs, similarity)
    components = _find_components(texts, similarity)
    sort_key = F.struct("rank", "digest")
    linked = texts.select("address", "rank", "digest").join(components, "address")
    leaders = join_group_summary(
        linked, "component", F.min(sort_key).alias("leader"), spread_by="address"
    )
    clusters = texts.join(
        leaders.select("address", "leader"), "address", "left"
    ).select(
        "digest", "rank", "n_shingles", F.coalesce("leader", sort_key).alias("leader")
    )
    return materialize(clusters, "similarity-classes")


def _candidate_join_keys(
    similarity: Similarity, texts: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    addresses = texts["address"].to_numpy()
    keys, key_addresses = [], []
    for batch_slice, _, candidates in similarity.join_keys(texts["text"]):
        keys.append(candidates.keys)
        key_addresses.append(
            addresses[batch_slice][candidates.text_of_sketch[candidates.sketches]]
        )
    return np.concatenate(keys), np.concatenate(key_addresses)


def _assign_candidate_groups(
    similarity: Similarity, texts: pa.RecordBatch, shared_keys: SharedKeys
) -> pa.Table:
    """Assign group ids (`homes`) from each text's required shared keys. `text` is null if it has none."""
    shingle_counts, group_lists = [], []
    for _, slice_counts, candidates in similarity.join_keys(texts["text"]):
        key_counts, group_ids = shared_keys.look_up(candidates.keys)
        key_idx = np.flatnonzero(key_counts > 1)
        key_idx = key_idx[
            np.lexsort(
                (
                    candidates.keys[key_idx],
                    -key_counts[key_idx],
                    candidates.sketches[key_idx],
                )
            )
        ]
        sketches = candidates.sketches[key_idx]
        is_required = (
            arrays.ranges(0, np.diff(arrays.run_offsets(sketches)))
            >= candidates.spare[sketches]
        )
        text_idx = candidates.text_of_sketch[sketches[is_required]]
        group_ids = group_ids[key_idx[is_required]]
        order = np.lexsort((group_ids, text_idx))
        distinct_idx = order[arrays.run_start_mask(text_idx[order], group_ids[order])]
        offsets = arrays.row_indices_to_offsets(
            text_idx[distinct_idx], len(slice_counts)
        )
        shingle_counts.append(slice_counts)
        group_lists.append(arrays.list_array(group_ids[distinct_idx], offsets))
    group_ids = pa.concat_arrays(group_lists)
    text = pc.if_else(pc.greater(group_ids.value_lengths(), 0), texts["text"], None)
    metadata = {name: texts[name] for name in ("address", "digest", "rank", "size")}
    return pa.table(
        {
            **metadata,
            "n_shingles": np.concatenate(shingle_counts),
            "homes": group_ids,
            "text": text,
        }
    )


def _build_candidate_groups(texts: DataFrame, tile_bytes: int) -> DataFrame:
    """Return each member's `address` and `weight`, with its group (`home`) and tile count (`columns`)."""
    weight = (F.col("size") + _TEXT_OVERHEAD).alias("weight")
    members = join_group_summary(
        texts.select("address", weight, F.explode("homes").alias("home")),
        "home",
        F.count("*").alias("texts"),
        _tiles(F.sum("weight"), F.count("*"), tile_bytes).alias("columns"),
        spread_by="address",
        having=F.col("texts") > 1,
    )
    return materialize(members, "candidate-groups")


def _find_components(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each linked text's `address` to the address that identifies its `component`."""
    tile_bytes = TILE_BYTES.of(texts.sparkSession)
    members = _build_candidate_groups(texts, tile_bytes)

    # Hash each text to two tiles in its group, so the overlap connects a large cluster across tiles.
    tile_ids = F.array_distinct(
        F.array(_hash_to_tile("columns", 0), _hash_to_tile("columns", 1))
    )
    tiled = members.withColumns(
        {"row": F.lit(0), "class": F.col("address"), "probe": F.lit(True)}
    )
    edges = _find_spanning_edges(
        tiled.withColumn("column", F.explode(tile_ids)), texts, similarity
    )
    components = connected_components(edges).toDF("address", "component")

    split_groups = members.filter(F.col("columns") > 1)
    if split_groups.isEmpty():
        return components
    missed_edges = _find_spanning_edges(
        _tile_unmerged_texts(split_groups, components, tile_bytes), texts, similarity
    )
    if missed_edges.isEmpty():
        return components
    return connected_components(edges.union(missed_edges)).toDF("address", "component")


def _tiles(total_weight: Column, texts: Column, tile_bytes: int) -> Column:
    """Return the number of tiles needed, capped so that even long texts average two per tile."""
    return F.least(F.ceil(total_weight / tile_bytes), F.ceil(texts / 2)).cast("int")


def _hash_to_tile(tile_count_col: str, seed: int) -> Column:
    return F.pmod(F.hash("home", "address", F.lit(seed)), F.col(tile_count_col))


def _tile_unmerged_texts(
    members: DataFrame, components: DataFrame, tile_bytes: int
) -> DataFrame:
    """Build a tile grid per group that pairs texts outside its largest component with all members."""
    labelled = members.join(components, "address", "left").select(
        "home",
        "address",
        "weight",
        "columns",
        F.coalesce("component", "address").alias("class"),
    )
    labelled = materialize(labelled, "split-groups")
    largest = F.max(F.struct("weight", "texts", "class"))
    grid_rows = _tiles(
        F.sum("weight") - largest["weight"],
        F.sum("texts") - largest["texts"],
        tile_bytes,
    )
    grids = (
        labelled.groupBy("home", "class")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("texts"))
        .groupBy("home")
        .agg(largest["class"].alias("main"), grid_rows.alias("rows"))
        .filter(F.col("rows") > 0)
    )
    grid_members = lookup_join(labelled, grids, ["home"], spread_by="address")

    def assign_tiles(hash_axis: str, replicate_axis: str, probe: bool) -> DataFrame:
        replica_idx = F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1))
        tile_cols = {
            hash_axis: _hash_to_tile(f"{hash_axis}s", 0),
            "probe": F.lit(probe),
        }
        return grid_members.withColumns(tile_cols).withColumn(
            replicate_axis, replica_idx
        )

    probes = assign_tiles("row", "column", probe=True).filter(
        F.col("class") != F.col("main")
    )
    return probes.unionByName(assign_tiles("column", "row", probe=False))


def _find_spanning_edges(
    tiled: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the spanning edges (`a`, `b`) of each tile's similarity graph."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = similarity.spanning_links(
            tile["text"].combine_chunks(),
            tile["class"].to_numpy(),
            tile["probe"].to_numpy(),
        )
        endpoints = tile["address"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    edges = (
        tiled.select("home", "row", "column", "address", "class", "probe")
        .join(texts.select("address", "text").dropna(), "address")
        .groupBy("home", "row", "column")
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )
    return materialize(edges, "similarity-links")


def _weighted_degrees(
    texts: DataFrame, copy_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each linked text's `address` and `links`, the sum of its neighbours' copy counts.

    Each group is hash-partitioned, and every pair of partitions, including self-pairs, forms a tile.
    """
    partition = F.col("part")
    other_partition = F.col("other")
    return (
        _build_candidate_groups(texts, TILE_BYTES.of(texts.sparkSession))
        .join(copy_counts.select("address", "copies"), "address")
        .join(texts.select("address", "homes", "text").dropna(), "address")
        .withColumn("part", _hash_to_tile("columns", 0))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
        .withColumns(
            {
                "row": F.least(partition, other_partition),
                "column": F.greatest(partition, other_partition),
            }
        )
        .groupBy("home", "row", "column")
        .applyInArrow(
            lambda tile: _tile_weighted_degrees(similarity, tile),
            "address bigint, links bigint",
        )
        .groupBy("address")
        .agg(F.sum("links").alias("links"))
    )


def _tile_weighted_degrees(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Compute one tile's partial `_weighted_degrees`. A pair counts only in its first shared group."""
    group_id, row, column = (
        tile[name][0].as_py() for name in ("home", "row", "column")
    )
    partitions = tile["part"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    group_ids = pc.list_flatten(tile["homes"]).to_numpy()
    offsets = arrays.sizes_to_offsets(pc.list_value_length(tile["homes"]).to_numpy())
    order = np.argsort(group_ids)
    sorted_groups = group_ids[order]
    text_idx = arrays.offsets_to_row_indices(offsets)[order]

    def get_candidates(idx: int) -> np.ndarray:
        is_candidate = (partitions != partitions[idx]) | (row == column)
        is_candidate[: idx + 1] = False
        groups = group_ids[offsets[idx] : offsets[idx + 1]]
        starts, ends = (
            sorted_groups.searchsorted(groups[groups < group_id], side)
            for side in ("left", "right")
        )
        is_candidate[text_idx[arrays.ranges(starts, ends - starts)]] = False
        return np.flatnonzero(is_candidate)

    degrees = np.zeros(len(tile), np.int64)
    for idx, neighbours in similarity.links_between(
        tile["text"].combine_chunks(), get_candidates
    ):
        degrees[idx] += copy_counts[neighbours].sum()
        degrees[neighbours] += copy_counts[idx]
    return pa.table({"address": tile["address"], "links": degrees}).filter(degrees > 0)
