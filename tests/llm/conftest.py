"""Corpus fixtures, with thresholds that let a few hundred documents hit large-corpus code paths."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from placeloom.llm import decontamination, jaccard_join, sharing, substring_dedup
from placeloom.runtime.session import session_conf

_TINY_LIMITS = {
    sharing.BLOCK_BYTES: 20_000,
    jaccard_join.TILE_BYTES: 6_000,
    substring_dedup.BUCKET_BYTES: 3_000,
    substring_dedup.HOT_ANCHOR_THRESHOLD: 4,
    decontamination.BENCHMARK_BYTES: 800,
}


@pytest.fixture
def as_if_vast(spark: SparkSession, as_if_large: None) -> Iterator[None]:
    with session_conf(
        spark, {setting.key: str(value) for setting, value in _TINY_LIMITS.items()}
    ):
        yield


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
