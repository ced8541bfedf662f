"""Test benchmark contamination detection against a brute-force comparison of all alignments."""

import random
from collections import Counter
from itertools import combinations

import pytest

from placeloom.llm import queries
from placeloom.llm.decontamination import SeedConfig, decontaminate, find_contamination
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    edge_case_documents,
    random_text,
    with_replaced_words,
)


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize("in_blocks", [False, True])
def test_overlaps_match_brute_force(spark, request, in_blocks):
    if in_blocks:
        request.getfixturevalue("as_if_vast")
    rng = random.Random(1)
    items = list(
        enumerate(
            random_text(rng, n_words)
            for n_words in (3, 6, 7, 9, 12, 13, 14, 30, 60, 120)
        )
    )
    items += [(None, random_text(rng, 20)), (20, "la " * 20)]
    docs = [
        (1_000, "la " * 50),
        *(doc for doc in edge_case_documents() if len(doc[1] or "") < 1_000),
    ]
    for n in range(150):
        words = rng.choice(items)[1].split()
        quote = " ".join(words[rng.choice([0, 0, 2]) :][: rng.choice([12, 13, 40])])
        quote = with_replaced_words(
            rng, quote, min(rng.randint(0, 4), len(quote.split()))
        )
        variant = rng.choice([quote, quote.upper(), quote.replace(" ", ",\n“")])
        docs.append(
            (n, f"{random_text(rng, n % 3)} {variant} {random_text(rng, n % 2)}")
        )

    def compute_expected_overlaps(text):
        tolerance = SeedConfig().tolerance
        overlaps = (
            (n, brute_force.count_overlapping_words(text, item, tolerance))
            for n, item in items
        )
        return frozenset(pair for pair in overlaps if pair[1])

    docs_df = documents(spark, docs).withColumnRenamed("lang", "overlaps")
    flagged_df = find_contamination(
        docs_df, benchmark(spark, [*items, items[7], (30, None), (31, "")])
    )
    rows = collect_row_counts(flagged_df, "doc_id", "overlaps").elements()
    actual = Counter((n, frozenset(overlaps)) for n, overlaps in rows)
    assert actual == Counter((n, compute_expected_overlaps(text)) for n, text in docs)


def test_matching_tolerates_two_word_substitutions_but_not_three(spark):
    words = [f"word{n}" for n in range(13)]
    docs = [
        (
            count,
            " ".join(
                "other" if n in replaced else word for n, word in enumerate(words)
            ),
        )
        for count in range(4)
        for replaced in combinations(range(13), count)
    ]
    docs.append((0, f"{random_text(random.Random(2), 100_000)} {' '.join(words)}"))
    clean_df = decontaminate(
        documents(spark, docs), benchmark(spark, [(1, " ".join(words))])
    )
    assert collect_row_counts(clean_df, "doc_id") == {(3,): 286}


def collect_overlaps(spark, texts, items, **seed_options):
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    flagged_df = find_contamination(docs_df, benchmark_df, SeedConfig(**seed_options))
    return [
        overlaps
        for _, overlaps in sorted(collect_row_counts(flagged_df, "doc_id", "overlaps"))
    ]


def test_items_shorter_than_all_masks_require_exact_word_match(spark):
    # These questions are synthetic test data.
    items = ["Who built Zorbin?", "Name the deepest lake of Quillmark.", "Yes", "?"]
    texts = [
        "So WHO built\nZorbin, then",
        "name the deepest lake of Quillmark",
        "yes indeed",
    ]
    texts += ["Name the widest lake of Quillmark.", "who built", "Zorbin?"]
    assert collect_overlaps(spark, texts, items) == [
        ((0, 3),),
        ((1, 6),),
        (),
        (),
        (),
        (),
    ]
    assert collect_overlaps(spark, texts[2:], items, least_bytes=0) == [
        ((2, 1),),
        (),
        (),
        (),
    ]


def test_scripts_without_spaces_are_compared_by_characters(spark):
    # These questions are synthetic test data.
    question = "小明有三个苹果，吃了一个，又买五个，送人两个，丢了一个，还剩几个？"
    items = [question, "ねこはどこですか", "แมวอยู่ที่ไหน"]
    texts = [
        f"请问{question}谢谢",
        question.replace("五", "六"),
        "あのねこはどこですかと",
    ]
    texts += ["ถามว่าแมวอยู่ที่ไหนครับ", "小明有三个朋友，他们每天一起上学。"]
    expected = [((0, 27),), ((0, 27),), ((1, 8),), ((2, 9),), ()]
    assert collect_overlaps(spark, texts, items) == expected


def test_rejects_masks_that_could_miss_an_overlap():
    pytest.raises(ValueError, SeedConfig, masks=("111111",))
    assert [SeedConfig().tolerance(n_words) for n_words in (6, 7, 12, 13)] == [
        -1,
        0,
        1,
        2,
    ]


def test_empty_tables(spark):
    docs = [(1, "a b c d e f g h")]
    items = [(1, "a b c d e f g h")]
    assert decontaminate(documents(spark, docs), benchmark(spark, [])).count() == 1
    assert decontaminate(documents(spark, []), benchmark(spark, items)).count() == 0


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    for row in queries.benchmark_overlaps(spark, sample_dir).collect():
        expected_ids = [
            item.item_id for item in items if item.text in sample_texts[row.doc_id]
        ]
        assert [overlap.item_id for overlap in row.overlaps] == expected_ids
        assert row.contaminated == bool(expected_ids)
