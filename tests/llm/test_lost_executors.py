"""Test that multi-stage operators return correct results after task failures and executor loss."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext

from placeloom.llm import frames
from placeloom.llm.jaccard_join import similarity_classes
from placeloom.llm.substring_dedup import dedup_substrings
from placeloom.runtime.workspace import store_table
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    random_text,
    with_replaced_words,
)
from tests.test_lost_work import simulate_executor_loss


@pytest.fixture
def docs(spark, monkeypatch):
    """Return near-duplicates and patch every write to fail once, then drop all shuffle output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def store_with_failures(df, path):
        stored_df = store_table(df.mapInArrow(fail_first_attempt, df.schema), path)
        simulate_executor_loss(spark)
        return stored_df

    monkeypatch.setattr(frames, "store_table", store_with_failures)
    rng = random.Random(1)
    base_texts = [random_text(rng, 100) for _ in range(8)]
    return [(n, with_replaced_words(rng, base_texts[n % 8], n % 3)) for n in range(40)]


def test_similarity_classes(spark, docs):
    classes_df = similarity_classes(documents(spark, docs))
    actual = collect_row_counts(classes_df, "doc_id", "n_shingles", "component_id")
    assert actual == Counter(brute_force.similarity_classes(docs, 5, 0.8))


def test_substring_dedup(spark, docs):
    deduped_df = dedup_substrings(documents(spark, docs))
    actual = collect_row_counts(deduped_df, "doc_id", "removed_spans", "kept_bytes")
    assert actual == Counter(brute_force.remove_duplicate_substrings(docs, 50))
