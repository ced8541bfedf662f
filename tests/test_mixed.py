"""Tests for assembling pretty-printed JSON in chunks. Records and corruption are synthetic."""

import json
import random

from pyspark.sql import functions as F

from placeloom.sources import mixed
from tests.builders import lines, collect_sorted


def test_splits_large_array_across_rows(spark):
    text = json.dumps([{"n": n, "tags": ["a", "b"]} for n in range(3_000)], indent=1)
    documents_df = mixed.assemble_documents(
        lines(spark, {"clp-1.json": text.split("\n")})
    )
    assert documents_df.agg(F.max(F.size("items"))).first()[0] < 600
    rows = collect_sorted(
        mixed.explode_document_parts(documents_df), "line_id", "record_no", "line_text"
    )
    actual = sorted(
        (line_id, record_no, json.loads(line)["n"]) for line_id, record_no, line in rows
    )
    assert actual == [(1, n + 1, n) for n in range(3_000)]


def test_chunked_parsing_matches_whole_file_parsing(spark, either_size):
    rng = random.Random(1)
    items = [
        {"a": '😀],["\\'},
        {"b": [1, {"c": None}], "d": {}},
        [{"e": 1}, 2],
        None,
        ",",
        {},
    ]
    texts = ["[\n\n\n\n]", "[{}\n\n\n,\n\n\n]", "[\n\n\n,{}]", "[{}]\n\n\n[1,\n{}]"]
    texts += ["{\n}\n\n{\n}"]
    texts += [
        "[{}\n\n\n],[1,{}]",
        "\n\n\n[{}\n\n\n,{},{}\n\n\n,{}]\n\n\n",
        "[1\n\n\n,{}}",
    ]
    for _ in range(300):
        value = (
            rng.choices(items, k=rng.randint(0, 9)) if rng.random() < 0.9 else items[1]
        )
        fragments = json.dumps(value, indent=1, ensure_ascii=False).split("\n")
        if rng.random() < 0.4:
            fragments[rng.randrange(len(fragments))] += rng.choice(
                [",", "][", "x", '"', "]"]
            )
        texts.append(
            "".join(
                fragment + rng.choice(["", "\n", "\r\n", "\n\n"])
                for fragment in fragments
            )
        )
    files = {f"clp-{n}.json": text for n, text in enumerate(texts)}

    expected = {}
    for name, text in files.items():
        try:
            value = json.loads(text)
        except ValueError:
            continue
        elements = value if isinstance(value, list) else [value]
        expected[name] = list(
            enumerate((item for item in elements if isinstance(item, dict)), 1)
        )

    lines_df = lines(spark, {name: text.split("\n") for name, text in files.items()})
    documents_df = mixed.assemble_documents(lines_df)
    actual = {name: [] for name in collect_sorted(documents_df, "file_name")}
    for row in mixed.explode_document_parts(documents_df).sort("record_no").collect():
        actual[row.file_name].append((row.record_no, json.loads(row.line_text)))
    assert actual == expected
