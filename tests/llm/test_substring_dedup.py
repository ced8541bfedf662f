"""Test substring deduplication against brute force, and the BWT merge against a full sort."""

import gc
import hashlib
import math
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.llm import arrays, bwt, queries, sharing
from placeloom.llm.substring_dedup import _WindowPartitioner, dedup_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    edge_case_documents,
    random_text,
    with_replaced_words,
)


def make_overlapping_documents():
    rng = random.Random(1)
    source = random_text(rng, 900)
    passage = random_text(rng, 30)
    texts = [
        source,
        source,
        with_replaced_words(rng, source, 25),
        "ab" * 2_000,
        "ba" * 900,
    ]
    for _ in range(120):
        start = rng.randrange(len(source))
        quote = source[start : start + rng.choice([10, 44, 47, 49, 50, 51, 300])]
        texts.append(
            f"{random_text(rng, 3)}{quote}|{passage * rng.randint(0, 2)}{random_text(rng, 2)}"
        )
    repeated = random_text(rng, 20)
    split_text = random_text(rng, 12)
    texts += [
        repeated + repeated,
        split_text[:35],
        split_text[35:],
        split_text,
        "y" * 49,
        "y" * 49,
        "z" * 50,
        "z" * 50,
    ]
    rng.shuffle(texts)
    duplicate_id_docs = [
        (500, f"{random_text(random.Random(5), 20)} {suffix}")
        for suffix in ("left", "right")
    ]
    return [
        *enumerate(texts),
        *duplicate_id_docs,
        (None, source[:200]),
        *edge_case_documents(),
    ]


@pytest.mark.parametrize("length", [50, 13])
def test_removed_spans_match_brute_force(spark, as_if_vast, length):
    docs = make_overlapping_documents()
    docs_df = documents(spark, docs).withColumnRenamed("lang", "n_removed")
    actual = collect_row_counts(
        dedup_substrings(docs_df, length), "doc_id", "removed_spans", "kept_bytes"
    )
    assert actual == Counter(brute_force.remove_duplicate_substrings(docs, length))


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).count() == 0
    pytest.raises(ValueError, dedup_substrings, documents(spark, []), 0)


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir, sample_texts):
    expected = set()
    for doc_id, spans, kept_bytes in brute_force.remove_duplicate_substrings(
        list(sample_texts.items()), 50
    ):
        size = len(sample_texts[doc_id].encode())
        expected.add(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert set(queries.substring_dedup(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("width", [26, 50])
def test_block_memory_is_released_after_extracting_segments(width):
    rng = random.Random(2)
    partitioner = _WindowPartitioner(50, width, math.inf)
    passage = random_text(rng, 60)
    texts = [f"{random_text(rng, 100)} {passage}".encode() for _ in range(20)]

    def extract_segments():
        addresses = [10_000 * n for n in range(len(texts))]
        block = pa.record_batch(
            {"text": texts, "rank": addresses, "address": addresses}
        )
        partitioned_keys = sharing._partition_keys(
            *partitioner.keys(block), block=0, lanes=1
        )
        shared_keys = sharing.SharedKeys(
            sharing._aggregate_shared_keys(pa.table(partitioned_keys))
        )
        return partitioner.stretches(block, shared_keys).to_pylist()

    gc.collect()
    baseline_bytes = pa.total_allocated_bytes()
    segments = extract_segments()
    gc.collect()
    assert pa.total_allocated_bytes() == baseline_bytes
    assert len({row["origin"] for row in segments}) == len(texts)
    for row in segments:
        assert (
            row["text"]
            == texts[row["origin"] // 10_000][row["offset"] :][: row["size"]]
        )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=80), min_size=1, max_size=5),
    st.integers(1, 30),
)
def test_bwt_merge_sorts_rotations_and_computes_lcp(shards, depth):
    text, offsets = arrays.byte_view(pa.array(shards))
    transform = bwt.transform_shards(text, offsets, depth, stride=1)
    interleave, lcp = bwt.merge(transform, depth, stride=1)

    rotations = [
        (shard * 31)[pos : pos + depth] for shard in shards for pos in range(len(shard))
    ]
    assert [rotations[pos] for pos in transform.positions[interleave]] == sorted(
        rotations
    )
    adjacent_pairs = pairwise(sorted(rotations))
    assert list(lcp[1:]) == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("ab\0", max_size=40)),
        min_size=1,
        max_size=8,
    ),
    st.integers(1, 9),
)
def test_repeated_windows_never_cross_string_or_shard_boundaries(ranked_texts, length):
    ranks, texts = zip(*ranked_texts)
    mask = bwt.repeated_window_mask(
        *arrays.byte_view(pa.array(texts)), np.array(ranks), length, 30
    )
    assert list(mask) == [
        pos + length <= len(text)
        and any(
            text[pos : pos + length] in other_text
            for other_rank, other_text in ranked_texts
            if other_rank < rank
        )
        for rank, text in ranked_texts
        for pos in range(len(text))
    ]
