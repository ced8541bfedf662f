"""Queries that run each operator on a full corpus table, as `(spark, data_dir) -> DataFrame`.

Large outputs, such as token ids, are reported as digests. Vocabularies are read from the
directory given by `TOKENIZER_DIR`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.llm import bpe, warc
from placeloom.llm.decontamination import find_contamination
from placeloom.llm.frames import sanitize_text
from placeloom.llm.jaccard_join import similarity_classes
from placeloom.llm.language_id import identify_languages, train_language_model
from placeloom.llm.line_dedup import dedup_lines
from placeloom.llm.quality import evaluate_quality
from placeloom.llm.secret_scan import SHAPES, scan_secrets
from placeloom.llm.substring_dedup import dedup_substrings
from placeloom.llm.token_counts import count_tokens
from placeloom.llm.vocabulary import Vocabulary, tokenizer_file
from placeloom.runtime.workspace import new_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return dedup_lines(_read_texts(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, training on all but a 20 percent `held_out` split.

    Documents with a null id are also held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    held_out = F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "lang", "text"
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components by Jaccard similarity >= 0.85 on 4-word shingles."""
    return similarity_classes(
        _read_texts(spark, data_dir), ngram=4, threshold=0.85
    ).drop("text")


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back and resolve revisit records."""
    archive_dir = new_folder(spark, "archives")
    responses_df = warc.build_response_records(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    warc.write_archives(warc.deduplicate(responses_df), archive_dir)
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir), Vocabulary(tokenizer_file(WORD_VOCABULARY))
    )
    return counts_df.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    vocabulary = Vocabulary(tokenizer_file(BYTE_VOCABULARY))
    ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return bpe.encode(_read_texts(spark, data_dir), vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, and count and hash the `SHAPES` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scan_secrets(
        _read_texts(spark, data_dir), tokenizer_file(BYTE_RANKS)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SHAPES
        ),
        F.sha2(format_spans(filter_by_kind(*SHAPES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rule and outlier checks."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, listing the matched items and word counts."""
    overlaps_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps_df.select(
        "doc_id", (F.size("overlaps") > 0).alias("contaminated"), "overlaps"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarise the result per document."""
    return dedup_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
