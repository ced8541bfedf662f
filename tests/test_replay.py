"""Tests for recovering quarantined records. The malformed lines are synthetic."""

import json
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from placeloom import run_lines
from placeloom.functions.salvage import shorten
from placeloom.plans.replay import replay_quarantine
from placeloom.sinks.brand_dataset import BrandDataset
from tests.builders import lines, collect_sorted

JSON_FRAGMENTS = [
    '"a":1,',
    '"b": "x,}" ,',
    '"c":[1,2],',
    '"d":{"e":null},',
    *'{}[],:" 1',
    "tru",
]


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


@given(st.lists(st.sampled_from(JSON_FRAGMENTS)))
def test_shorten_finds_longest_prefix_valid_with_closing_brace(fragments):
    text = "{" + "".join(fragments)
    candidates = (
        text[:index] + "}" for index, character in enumerate(text) if character == ","
    )
    assert shorten(text) == max(filter(is_json, candidates), key=len, default=None)


def test_replay_resumes_after_failure_without_duplicates(spark, store):
    files = {
        "clp-1.json": [
            {"name": "whole"},
            '{"name": "cut", "address": {"a": 1, "b',
            '{"na',
            "junk",
        ],
        "dats-1.json": ["[{", '"name": "first"', "}, 5, {", '"name": "second"}]'],
    }
    run_lines(lines(spark, files), "clp,dats", store)
    original_files = set(store.public.read().inputFiles())
    with patch.object(BrandDataset, "revise", side_effect=OSError), pytest.raises(
        OSError
    ):
        replay_quarantine(store)
    assert replay_quarantine(store).total == 3
    assert replay_quarantine(store).total == 0

    for dataset in store.datasets.values():
        assert collect_sorted(
            dataset.read(), "line_id", "record_no", "repair", "name"
        ) == [
            (1, None, None, "whole"),
            (2, 1, "shortened", "cut"),
            (5, 1, "rejoined", "first"),
            (5, 2, "rejoined", "second"),
        ]
    assert original_files < set(store.public.read().inputFiles())
    assert collect_sorted(store.quarantine.read(), "line_text") == ["junk", '{"na']
