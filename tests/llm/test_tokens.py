"""Test token encoding, decoding and counting against the `tokenizers` library."""

import hashlib
import json
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placeloom.llm import bpe, queries
from placeloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from placeloom.llm.token_counts import count_tokens, single_token_strings
from placeloom.llm.vocabulary import Vocabulary, tokenizer_file
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import collect_row_counts, documents, edge_case_documents

PARAMETRIZE_VOCABULARIES = pytest.mark.parametrize(
    "name", [BYTE_VOCABULARY, WORD_VOCABULARY]
)

TEXT_FRAGMENTS = [
    *(" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "\0"),
    *("\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "\N{ZERO WIDTH SPACE}"),
    *("the", "The", "'s", "'LL", "'", "aaaaa", "....", ",", "!", "1234"),
    *("İ", "ΣΑΣ", "e\N{COMBINING ACUTE ACCENT}", "\N{COMBINING ACUTE ACCENT}", "ß"),
    *(
        "😀",
        "世界",
        "é",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
        "Ȁ",
    ),
]


@cache
def both(name):
    return Vocabulary(tokenizer_file(name)), Tokenizer.from_file(
        str(tokenizer_file(name))
    )


def get_reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@PARAMETRIZE_VOCABULARIES
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    vocabulary, tokenizer = both(name)
    words, word_indices, offsets = vocabulary.pre_tokenize(pa.array(texts, pa.string()))
    tokens = vocabulary.merge(words).take(word_indices).to_pylist()
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert sum(tokens[start:end], []) == get_reference_token_ids(tokenizer, text)


def test_edge_case_documents_round_trip(spark):
    vocabulary, tokenizer = both(BYTE_VOCABULARY)
    docs = [*edge_case_documents(), (1, "".join(TEXT_FRAGMENTS)), (2, "a" * 100_001)]
    docs_df = documents(spark, docs).withColumnRenamed("lang", "Token_Ids")
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    expected = [
        (n, tuple(get_reference_token_ids(tokenizer, text)), text or "")
        for n, text in docs
    ]
    assert collect_row_counts(decoded_df, "doc_id", "token_ids", "decoded") == Counter(
        expected
    )


def test_decoding_malformed_ids_matches_reference_tokenizer(spark):
    vocabulary, tokenizer = both(BYTE_VOCABULARY)
    truncated_ids = get_reference_token_ids(tokenizer, "a😀")[:-1]
    id_lists = [None, [], [None, 64, -1, 10**9], [50256], truncated_ids]
    decoded_df = bpe.decode(
        make_df(spark, "n int, token_ids array<int>", enumerate(id_lists)), vocabulary
    )
    expected = ["", "", "a", "<|endoftext|>", tokenizer.decode(truncated_ids)]
    assert collect_sorted(decoded_df, "n", "decoded") == list(enumerate(expected))


@PARAMETRIZE_VOCABULARIES
def test_counts_tokens_in_edge_case_documents(spark, name):
    vocabulary, tokenizer = both(name)
    docs = [*edge_case_documents(), (1, " ".join(TEXT_FRAGMENTS))]
    docs_df = documents(spark, docs).withColumnRenamed("lang", "n_tokens")
    expected = Counter(
        (n, len(get_reference_token_ids(tokenizer, text))) for n, text in docs
    )
    assert (
        collect_row_counts(count_tokens(docs_df, vocabulary), "doc_id", "n_tokens")
        == expected
    )


def changed_vocabulary(output_dir, **model):
    spec = json.loads(tokenizer_file(BYTE_VOCABULARY).read_text("utf-8"))
    byte_tokens = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    spec["added_tokens"] = []
    spec["model"] |= {
        "vocab": byte_tokens | {"bc": 256, "ab": 257, "abc": 258},
        **model,
    }
    (output_dir / "vocabulary.json").write_text(json.dumps(spec))
    return Vocabulary(output_dir / "vocabulary.json")


def test_fast_path_excludes_tokens_unreachable_by_merges(spark, tmp_path):
    vocabulary = changed_vocabulary(tmp_path, merges=["b c", "a b", "ab c"])
    assert {"ab", "bc", "abc"} & set(single_token_strings(vocabulary).to_pylist()) == {
        "ab",
        "bc",
    }
    counts_df = count_tokens(documents(spark, [(1, "abc"), (2, "ab")]), vocabulary)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == [(1, 2), (2, 1)]
    assert count_tokens(documents(spark, []), vocabulary).count() == 0
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )


@pytest.mark.parametrize(
    "model", [{"merges": ["ab c", "a b"]}, {"merges": [], "dropout": 0.1}]
)
def test_rejects_unsupported_vocabulary(tmp_path, model):
    pytest.raises(ValueError, changed_vocabulary, tmp_path, **model)


def test_queries_match_reference_tokenizer_on_sample_documents(
    spark, sample_dir, sample_texts
):
    expected_counts, expected_digests = set(), set()
    for doc_id, text in sample_texts.items():
        n_tokens = len(get_reference_token_ids(both(WORD_VOCABULARY)[1], text))
        expected_counts.add((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
        ids = get_reference_token_ids(both(BYTE_VOCABULARY)[1], text)
        expected_digests.add(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert set(queries.token_counts(spark, sample_dir).collect()) == expected_counts
    assert set(queries.bpe_round_trip(spark, sample_dir).collect()) == expected_digests
