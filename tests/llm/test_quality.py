"""Test text statistics against plain Python, and robust estimates on known distributions."""

import random
from collections import Counter

import numpy as np
import pytest

from placeloom.llm import queries
from placeloom.llm.mcd import RobustEstimates, chi_square_quantile
from placeloom.llm.quality import evaluate_quality, text_statistics
from tests.builders import make_df
from tests.comparing import explain_plan
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_documents, random_text


def test_edge_case_counts_match_and_only_base_rules_apply_without_peers(spark):
    rng = random.Random(1)
    fragments = [*"abb😀   \n\t\xa0", "#|", "\r\n", "c d e f g h i j "]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(200)
    ]
    docs += [(300, "w " * 8), (301, "w " * 9), *edge_case_documents()]
    rows = evaluate_quality(documents(spark, docs), min_peers=1_000).collect()
    expected = Counter(
        (doc_id, *brute_force.text_counts(text)) for doc_id, text in docs
    )
    assert Counter(row[:7] for row in rows) == expected
    assert all(row.kept != row.base_failed and row.distance is None for row in rows)


def test_detects_outliers_within_each_peer_group(spark, as_if_large):
    rng = random.Random(2)

    def make_tabular_text():
        return random_text(rng, 200).replace(" ", " | ")

    # Synthetic outliers make up a fifth of the distinct news texts, and one is heavily duplicated.
    groups = {
        (True, "news"): [random_text(rng, rng.randint(20, 400)) for _ in range(80)],
        (False, "news"): [make_tabular_text() for _ in range(19)]
        + [random_text(rng, 200).upper()] * 100,
        (True, None): [make_tabular_text() for _ in range(60)],
        (False, None): [random_text(rng, 200)],
    }
    rows = [
        (int(should_keep), text, "aa", source)
        for (should_keep, source), texts in groups.items()
        for text in texts
    ]
    rows += [(1, random_text(rng, 200), None, f"small{n}") for n in range(60)]
    rows += [(0, make_tabular_text(), None, "small0")]
    counts = (
        evaluate_quality(documents(spark, rows))
        .groupBy("doc_id", "kept")
        .count()
        .collect()
    )
    assert sorted(counts) == [(0, False, 121), (1, True, 200)]


def test_estimates_ignore_a_cluster_of_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 0.25]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4_000)
    points = np.vstack([inliers, rng.normal([4, -1, 3], 0.3, (1_000, 3))])
    points_df = make_df(
        spark, "group bigint, x array<double>", [(1, x) for x in points.tolist()]
    )
    model = RobustEstimates(points_df, [0.01] * 3).models.first()
    assert model.centre == pytest.approx([1, 2, 3], abs=0.1)
    scatter = np.linalg.inv(np.reshape(model.precision, (3, 3)))
    assert scatter == pytest.approx(covariance, rel=0.1, abs=0.05)
    assert model.log_det == pytest.approx(np.log(np.linalg.det(scatter)))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=0.001)
    assert chi_square_quantile(0.5, 3) == pytest.approx(2.366, abs=0.001)


def test_empty_input_returns_no_rows_and_statistics_use_no_python_udfs(spark):
    empty_df = documents(spark, [])
    assert evaluate_quality(empty_df).count() == 0
    assert "Python" not in explain_plan(text_statistics(empty_df))


def test_quality_filter_matches_sample_labels(spark, sample_dir, sample_texts):
    labels = dict(
        queries.read_table(spark, sample_dir, "labels").drop("toxic").collect()
    )
    for row in queries.quality_verdicts(spark, sample_dir).collect():
        assert row[1:7] == brute_force.text_counts(sample_texts[row.doc_id])
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))
