"""Test the Jaccard similarity join against a brute-force comparison of all pairs of sets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.llm import queries, statements
from placeloom.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    similarity_classes,
)
from placeloom.llm.parity import Similarity
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    edge_case_documents,
    random_text,
    with_replaced_words,
)


def near_duplicate_corpus():
    """Build near-duplicates around the threshold, a transitive chain, boilerplate and short texts."""
    rng = random.Random(1)
    texts = [
        "One Two",
        "one\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a a a",
        "A a a a a",
    ]
    for n_words, n_copies in [(20, 6), (70, 10), (130, 120), (600, 8)]:
        base = random_text(rng, n_words)
        for _ in range(n_copies):
            texts.append(with_replaced_words(rng, base, rng.randint(0, n_words // 20)))
        texts += [
            base.rsplit(" ", n_dropped)[0]
            for n_dropped in (n_words // 8, n_words // 6, n_words // 4)
        ]
    chain_words = random_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    boilerplate = random_text(rng, 60)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(3, 40))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), (3, texts[4]), *edge_case_documents()]


@pytest.mark.parametrize(("ngram", "threshold"), [(4, 0.85), (2, 0.4)])
def test_similarity_classes_match_brute_force(spark, as_if_vast, ngram, threshold):
    docs = near_duplicate_corpus()
    docs_df = documents(spark, docs).withColumnRenamed("lang", "component_id")
    classes_df = similarity_classes(docs_df, ngram, threshold)
    actual = collect_row_counts(classes_df, "doc_id", "n_shingles", "component_id")
    assert actual == Counter(brute_force.similarity_classes(docs, ngram, threshold))


@pytest.mark.parametrize(("ngram", "threshold"), [(4, 0.85), (2, 0.4)])
def test_link_counts_match_brute_force(spark, as_if_vast, ngram, threshold):
    docs = near_duplicate_corpus()
    shingle_sets = [brute_force.shingles(text, ngram) for _, text in docs]
    link_counts = Counter()
    for a, b in combinations(range(len(docs)), 2):
        if brute_force.meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            link_counts.update((a, b))
    docs_df = documents(spark, docs).withColumnRenamed("lang", "n_links")
    actual = collect_row_counts(
        count_links(docs_df, ngram, threshold), "doc_id", "n_links"
    )
    assert actual == Counter(
        (doc_id, link_counts[n]) for n, (doc_id, _) in enumerate(docs)
    )


def test_dedup_keeps_one_row_per_class_and_all_blank_documents(spark):
    rng = random.Random(2)
    base = random_text(rng, 200)
    other = random_text(rng, 200)
    near_duplicate = with_replaced_words(rng, base, 2)
    blank_docs = [(8, None), (9, " "), (9, " ")]
    docs = [
        (5, base),
        (2, near_duplicate),
        (2, near_duplicate),
        (None, base),
        (None, other),
        (None, other),
        *blank_docs,
    ]
    actual = collect_row_counts(
        drop_near_duplicates(documents(spark, docs)), "doc_id", "text"
    )
    assert actual == Counter([(2, near_duplicate), (None, other), *blank_docs])


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).count() == 0
    assert count_links(documents(spark, [])).count() == 0
    pytest.raises(ValueError, similarity_classes, documents(spark, []), threshold=0)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.jaccard_components(spark, sample_dir)
    assert_matches_sql(result_df, statements.JACCARD_COMPONENTS, sample_dir)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 85, 100]),
    st.integers(),
)
def test_sets_at_threshold_share_enough_join_keys(n_common, split, percent, salt):
    n_differing = n_common * (100 - percent) // percent
    words = [f"{salt}-{n}" for n in range(n_common + n_differing)]
    n_left_only = round(split * n_differing)
    texts = pa.array(
        [" ".join(words[: n_common + n_left_only]), " ".join(words[n_left_only:])]
    )
    similarity = Similarity(1, Fraction(percent, 100))

    ((_, _, join_keys),) = similarity.join_keys(texts)
    _, inverse, counts = np.unique(
        join_keys.keys, return_inverse=True, return_counts=True
    )
    assert (
        np.bincount(join_keys.sketches, counts[inverse] > 1) > join_keys.spare
    ).any()
    assert similarity.spanning_links(texts, np.arange(2), np.ones(2, bool)) == [(0, 1)]
    below_threshold = pa.array([texts[0].as_py(), f"{texts[1]} extra"])
    assert (
        similarity.spanning_links(below_threshold, np.arange(2), np.ones(2, bool)) == []
    )
