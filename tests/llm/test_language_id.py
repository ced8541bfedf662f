"""Test language identification on synthetic languages and held-out sample documents."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest

from placeloom.llm import queries
from placeloom.llm.language_id import identify_languages, train_language_model
from placeloom.llm.mixtures import Observations, select_mixtures
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    edge_case_documents,
    random_text,
)

SYLLABLES = {
    "aa": "ka lo mi ren tu sha".split(),
    "bb": "ver ung sch ö pf keit".split(),
    "cc": "да ни ко ст ве ры".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (1, random_text(rng, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    invalid_rows = [(2, "zzz", None), (3, None, "dd"), (4, "123", "ee")]
    return train_language_model(documents(spark, [*rows, *invalid_rows]))


def collect_predictions(spark, model, texts):
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    return [
        row[1:]
        for row in sorted(
            collect_row_counts(
                predictions_df, "doc_id", "lang_pred", "score", "languages"
            )
        )
    ]


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_detects_language_mixtures_and_proportions(spark, model):
    rng = random.Random(2)
    aa, bb, cc = (random_text(rng, 300, syllables) for syllables in SYLLABLES.values())
    texts = [aa.upper(), f"{bb}\n{aa[:500]}", f"{aa} {bb} {cc}", f"{aa} verung"]
    texts.append("ελληνικά γράμματα")
    monolingual, bilingual, trilingual, loanword, unknown = collect_predictions(
        spark, model, texts
    )

    assert monolingual == ("aa", 1.0, (("aa", 1.0),))
    minority_share = 500 / len(texts[1].encode())
    assert dict(bilingual[2]) == pytest.approx(
        {"bb": 1 - minority_share, "aa": minority_share}, abs=0.03
    )
    assert [lang for lang, _ in trilingual[2]] == ["cc", "bb", "aa"]
    assert [lang for lang, _ in loanword[2]] == ["aa"]
    assert unknown[0] in SYLLABLES and unknown[1] < 0.3


def test_texts_without_letters_are_undetermined(spark, model):
    docs = edge_case_documents()
    docs_df = documents(spark, docs).withColumnRenamed("source", "SCORE")
    predictions = collect_row_counts(
        identify_languages(docs_df, model), "text", "lang_pred", "score"
    )
    assert predictions.total() == len(docs)
    for text, lang, score in predictions:
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")


def test_training_and_prediction_handle_empty_input(spark):
    empty_model = train_language_model(documents(spark, []))
    assert collect_predictions(spark, empty_model, ["some words"]) == [("und", 0.0, ())]
    assert collect_predictions(spark, empty_model, []) == []


def test_component_is_selected_only_if_gain_exceeds_penalty():
    likelihoods = np.array([[1, 0.001], [0.001, 1], [0.001, 0.001]])
    observations = Observations(likelihoods, np.array([90.0, 10.0]), np.array([0, 2]))
    assert select_mixtures(observations, 2)[:, 0] == pytest.approx([0.9, 0.1], abs=0.01)
    assert select_mixtures(observations, 20)[:, 0] == pytest.approx([1, 0], abs=0.01)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = queries.language_id(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert fmean(row.lang == row.lang_pred for row in rows if row.held_out) > 0.98
