"""Test line deduplication against a brute-force comparison of all pairs of lines."""

import operator
import random
from collections import Counter

import pytest

from placeloom.llm.line_dedup import dedup_lines
from tests.comparing import explain_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    edge_case_documents,
    random_text,
)

COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines")


def mutate_line(rng, line):
    pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
    return (
        line[:pos] + rng.choice(["", "é", "😀", "a"]) + line[pos + rng.randint(0, 1) :]
    )


def compute_expected_counts(docs, **options):
    results = brute_force.remove_duplicate_lines(docs, **options)
    return Counter((doc[0], *results[doc]) for doc in docs)


def test_removes_lines_within_one_edit_of_any_earlier_line(spark, as_if_large):
    rng = random.Random(1)
    lines = [random_text(rng, rng.choice([1, 2, 8, 60])) for _ in range(40)] + [
        "",
        " ",
        "a" * 300,
    ]
    for _ in range(500):
        lines.append(mutate_line(rng, rng.choice(lines)))
    lines += ["".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(80)]
    docs = [(n, "\n".join(["Home", *rng.choices(lines, k=4)])) for n in range(150)]
    long_line = random_text(rng, 20_000)
    docs += [
        (200, long_line),
        (201, mutate_line(rng, long_line) + "\n" + f"<{long_line}>"),
        *edge_case_documents(),
    ]
    assert collect_row_counts(
        dedup_lines(documents(spark, docs)), *COLUMNS
    ) == compute_expected_counts(docs)


def test_deduplicates_example_without_python_udfs(spark):
    texts = ["colour\n\nform", "color\n\nfrom\nfrom", "colr\ncoloured\r"]
    duplicate_id_docs = [(7, "twin\nleft side"), (7, "twin\nright half")]
    docs_df = documents(
        spark, [*enumerate(texts), *duplicate_id_docs]
    ).withColumnRenamed("lang", "N_LINES")
    result_df = dedup_lines(docs_df)
    rows = sorted(collect_row_counts(result_df, *COLUMNS))
    assert rows[:3] == [
        (0, "colour\n\nform", 2, 0),
        (1, "\nfrom", 3, 2),
        (2, "coloured\r", 2, 1),
    ]
    assert sorted(row[3] for row in rows[3:]) == [0, 1]
    assert not any(
        node in explain_plan(result_df) for node in ("Python", "Arrow", "Cartesian")
    )


def test_zero_max_edits_removes_only_exact_duplicates(spark):
    docs = [(2, "same\nsane"), (1, "same")]
    actual = collect_row_counts(
        dedup_lines(documents(spark, docs), max_edits=0), *COLUMNS
    )
    assert actual == compute_expected_counts(docs, is_near=operator.eq)
    pytest.raises(ValueError, dedup_lines, documents(spark, docs), max_edits=2)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
