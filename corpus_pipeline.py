"""Pipeline that deduplicates, decontaminates and tokenizes a document corpus.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory. All stages
but the last return the retained rows and preserve the input columns, regardless of their names.
Empty input produces empty output. Null IDs sort last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.llm import bpe
from placeloom.llm.decontamination import decontaminate
from placeloom.llm.frames import pack_rows, materialize
from placeloom.llm.jaccard_join import drop_near_duplicates
from placeloom.llm.language_id import identify_languages, train_language_model
from placeloom.llm.line_dedup import dedup_lines
from placeloom.llm.queries import BYTE_VOCABULARY, read_table
from placeloom.llm.vocabulary import Vocabulary, tokenizer_file

# Low enough that a document mixing two or three known languages still passes.
MIN_LANGUAGE_SHARE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which a language from the `lang` labels reaches `MIN_LANGUAGE_SHARE`.

    Null texts and texts without letters are dropped. If there are no `lang` labels to train on,
    all other documents are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(pack_rows(docs, F.col("text")), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SHARE).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line; drop documents that lose every line.

    `n_chars` is recomputed when the text changes. Null and blank texts have no lines and are kept.
    """
    removed_count = F.col("n_removed_lines")
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        dedup_lines(pack_rows(docs, F.col("doc_id"), F.col("text")))
        .filter((removed_count == 0) | (removed_count < F.col("n_lines")))
        .select(
            F.when(removed_count == 0, F.col("row")).otherwise(updated_row).alias("row")
        )
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles).

    Identical rows are deduplicated too. Texts without words never match and are all kept.
    """
    return drop_near_duplicates(docs, ngram=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the `benchmark` table. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning `doc_id`, `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the IDs decode to the original text. Null text is treated as empty.
    """
    vocabulary = Vocabulary(tokenizer_file(BYTE_VOCABULARY))
    encoded_df = bpe.encode(docs.select("doc_id", "text"), vocabulary, round_trip=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", round_trips.alias("round_trips")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
