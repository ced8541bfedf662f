"""Test secret scanning. All credentials in this file are fake."""

import base64
import hashlib
import random
import string
import uuid
from collections import Counter

import pytest

from placeloom.llm import queries
from placeloom.llm.secret_scan import RANDOM, scan_secrets
from placeloom.llm.vocabulary import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpora import collect_row_counts, documents, edge_case_documents


def run_secret_scan(spark, docs):
    docs_df = documents(spark, docs).withColumnRenamed("lang", "secrets")
    return collect_row_counts(
        scan_secrets(docs_df, tokenizer_file(queries.BYTE_RANKS)), "text", "secrets"
    )


def test_known_secret_patterns_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "Password",
        "api_key",
        "APIKEY",
        "to\N{KELVIN SIGN}en",
        "ſecret",
        "token",
    ]
    fragments += ["=", ": ", " = ", '"', "'"]
    fragments += ["AKIA", "ABCDEFG", "0123abcd", "short", "😀", " ", "\n", "-._"]
    docs = [
        (n, "".join(rng.choices(fragments, k=150))) for n in range(300)
    ] + edge_case_documents()
    results = run_secret_scan(spark, docs)
    pattern_matches = Counter(
        (text, tuple(span for span in spans if span[0] != RANDOM))
        for text, spans in results.elements()
    )
    assert pattern_matches == Counter(
        (text, tuple(brute_force.find_known_secrets(text))) for _, text in docs
    )
    assert {"assign", "access", "hex"} <= {
        span[0] for _, spans in results for span in spans
    }


def test_spans_use_code_point_offsets_and_may_overlap(spark):
    text = '😀 token = "0123456789abcdef"'
    assert list(run_secret_scan(spark, [(1, text)])) == [
        (text, (("assign", 2, 27), ("hex", 11, 27)))
    ]


def test_detects_random_strings_by_token_efficiency(spark):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(200)]
    results = run_secret_scan(spark, [(1, f"use {key} here") for key in keys])
    hits = sum(spans == ((RANDOM, 4, len(text) - 5),) for text, spans in results)
    assert hits >= 196


@pytest.mark.parametrize(
    ("letters", "digits", "least_hits"),
    [
        (string.ascii_lowercase, 0, 180),
        (string.ascii_uppercase, 0, 196),
        (string.ascii_uppercase, 2, 196),
    ],
    ids=["lower", "upper", "base32"],
)
def test_detects_single_case_keys(spark, letters, digits, least_hits):
    # These keys are synthetic test data.
    rng = random.Random(3)
    alphabets = [letters] * (32 - digits) + ["234567"] * digits
    keys = ["".join(map(rng.choice, rng.sample(alphabets, 32))) for _ in range(200)]
    results = run_secret_scan(spark, [(1, f"use {key} here") for key in keys])
    assert sum(spans == ((RANDOM, 4, 36),) for _, spans in results) >= least_hits


def test_ignores_uppercase_identifiers_despite_low_token_efficiency(spark):
    text = "OPTIMIZED_BYTECODE_SUFFIXES INSTRUMENTED_POP_JUMP_IF_FALSE NOT_STR_OR_LIST_OF_RDD"
    assert list(run_secret_scan(spark, [(1, text)])) == [(text, ())]


def test_ignores_digests_identifiers_and_words(spark):
    hashed = hashlib.sha256(b"made up")
    non_secrets = [
        hashed.hexdigest().upper(),
        f"sha256-{base64.b64encode(hashed.digest()).decode()}",
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.com")),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean getElementsByTagNameNS toBase64UrlEncodedUtf8String",
        "MAX_CONNECTIONS_PER_HOST_V2 /usr/lib/x86_64-linux-gnu/libcrypto 2024-01-31-release-notes",
        "Donaudampfschifffahrtsgesellschaft " + "-" * 40,
    ]
    assert [spans for _, spans in run_secret_scan(spark, enumerate(non_secrets))] == [
        ()
    ] * len(non_secrets)


def test_empty_input_returns_no_rows(spark):
    assert not run_secret_scan(spark, [])


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir, sample_texts):
    expected = set()
    for doc_id, text in sample_texts.items():
        spans = brute_force.find_known_secrets(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.add(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert set(queries.secret_spans(spark, sample_dir).collect()) == expected
