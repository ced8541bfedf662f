"""Test the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from placeloom.llm.frames import materialize
from tests.builders import make_df
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    edge_case_documents,
    random_text,
    with_replaced_words,
)


def write_corpus(spark, data_dir, docs, benchmark_text):
    docs_df = documents(spark, docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.withColumn("n_lines", F.lit("own")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, benchmark_text)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    first = random_text(rng, 200)
    second = random_text(rng, 50)
    benchmark_text = random_text(rng, 20)
    texts = [
        f"Terms of use\n{first}",
        f"Terms of use.\n{second}",
        f"Terms of use\n{first}",
        with_replaced_words(rng, first, 2),
        f"{random_text(rng, 40)} {with_replaced_words(rng, benchmark_text, 1)}",
        "12345 !!!",
    ]
    edge_cases = [doc for doc in edge_case_documents() if len(doc[1] or "") > 20]
    rows = [
        (*doc, "aa") for doc in [*enumerate(texts), (6, None), (7, "")]
    ] + edge_cases
    data_dir = write_corpus(spark, tmp_path, rows, benchmark_text)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_by_stage = {}
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped = collect_row_counts(docs_df, "doc_id") - collect_row_counts(
            filtered_df, "doc_id"
        )
        dropped_by_stage[name] = sorted(doc_id for (doc_id,) in dropped.elements())
        docs_df = filtered_df
    assert dropped_by_stage == {
        "language_id": [5, 6, 7],
        "line_dedup": [2],
        "near_duplicates": [3, 8_999, 8_999],
        "decontamination": [4],
    }
    modified_df = docs_df.filter("doc_id = 1").select("text", "n_chars", "n_lines")
    assert modified_df.collect() == [(second, len(second), "own")]
    encoded = tokenize(spark, docs_df, data_dir).collect()
    assert Counter((row.doc_id,) for row in encoded) == collect_row_counts(
        docs_df, "doc_id"
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_each_stage_handles_null_and_blank_texts(spark, tmp_path):
    docs = [(1, None), (None, None), (2, ""), (3, " \n"), (4, "words")]
    data_dir = write_corpus(spark, tmp_path, docs, None)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    row_counts = [
        stage(spark, docs_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [1, 5, 5, 5, 5]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], "unused"))
    assert (result_df.count(), result_df.columns[:2]) == (0, ["doc_id", "token_ids"])
