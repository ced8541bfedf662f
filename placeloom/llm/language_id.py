"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over hashed byte n-grams, from which word likelihoods
are computed. A document is a mixture of languages and a uniform background component, which
accounts for text that no trained language explains. Expectation-maximisation estimates the
proportions, and penalised likelihood selects which languages are present. The approach follows Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm import arrays
from placeloom.llm.frames import map_texts, sanitize_text
from placeloom.llm.mixtures import Observations, select_mixtures

UNDETERMINED = "und"

# Together with the bucket count, this limits the model size sent to tasks: 1 MiB per language.
MAX_LANGUAGES = 256

_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS

# Fraction of a language's probability mass distributed uniformly over all n-grams.
_SMOOTHING = 0.05

# Cap the evidence one word can contribute against a language, as names and loanwords are common.
_LEAST_LOG_RATIO = -9.0

# Words are weighted by byte length, relative to a typical word including its surrounding spaces.
_WORD_BYTES = 8

_SLICE_BYTES = 4 * 1024 * 1024
_FIELDS = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probability ratios against the background, indexed by language and hash bucket."""

    languages: list[str]
    log_ratios: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-gram counts of texts labelled with `lang`, ignoring texts without letters."""
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    ngram_counts = (
        labelled.mapInArrow(_count_ngrams, "lang string, bucket bigint, count bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")).alias("counts"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
        .sort_by("lang")
    )
    if len(ngram_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    probabilities = np.zeros((len(ngram_counts), _BUCKETS), np.float32)
    for row, entries in zip(probabilities, ngram_counts["counts"], strict=True):
        buckets, counts = (field.to_numpy() for field in entries.values.flatten())
        row[buckets] = counts / counts.sum()
    log_ratios = np.log((1 - _SMOOTHING) * _BUCKETS * probabilities + _SMOOTHING)
    return LanguageModel(ngram_counts["lang"].to_pylist(), log_ratios)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add `languages`, sorted by descending share, and its top entry as `lang_pred` and `score`.

    Only `text` is read. Shares are fractions of the bytes in words, and sum to less than 1 if part
    of the text matches no trained language. A higher `penalty` requires more evidence for each
    additional language. Ties are broken by language sort order. If a text has no letters or the
    model has no languages, the result is `und` with score 0 and an empty mixture.
    """
    slice_bytes = _SLICE_BYTES // (1 + len(model.languages) // 8)
    return map_texts(
        docs, partial(_identify_batch, model, penalty), _FIELDS, slice_bytes
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased, space-padded vocabulary and each occurrence's word id and text index."""
    tokens = pc.ascii_split_whitespace(texts)
    raw_words = tokens.flatten().dictionary_encode()
    padded = pc.binary_join_element_wise(
        " ", raw_words.dictionary.cast(pa.string()), " ", ""
    )
    cleaned = pc.replace_substring_regex(pc.utf8_lower(padded), r" ?[^\pL\pM ]+ ?", " ")
    words = cleaned.dictionary_encode()
    has_letter = pc.match_substring_regex(words.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_ids = words.indices.to_numpy()[raw_words.indices.to_numpy()]
    is_word = has_letter[word_ids]
    return (
        words.dictionary,
        word_ids[is_word],
        pc.list_parent_indices(tokens).to_numpy()[is_word],
    )


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each byte position for each n-gram order, and the word offsets.

    N-grams that cross a word boundary are assigned the sentinel bucket `_BUCKETS`.
    """
    data, offsets = arrays.byte_view(words)
    windows = arrays.uint64_windows(data).copy()
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    buckets = []
    for order in _ORDERS:
        ngrams = (windows & np.uint64(256**order - 1)) + np.uint64(order << 32)
        hashed = (ngrams * arrays.GOLDEN_RATIO_64 >> (64 - _BUCKET_BITS)).view(np.int64)
        buckets.append(np.where(remaining_bytes >= order, hashed, _BUCKETS))
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_BUCKETS + 1)
            for batch_slice in arrays.iter_slices(texts, _SLICE_BYTES):
                words, word_ids, _ = _words(texts[batch_slice])
                buckets, offsets = _hash_ngrams(words)
                weights = np.repeat(
                    np.bincount(word_ids, minlength=len(words)), np.diff(offsets)
                )
                counts += sum(
                    np.bincount(bucket_ids, weights, len(counts))
                    for bucket_ids in buckets
                )
            seen_buckets = np.flatnonzero(counts[:_BUCKETS])
            columns = [
                pa.repeat(language, len(seen_buckets)),
                seen_buckets,
                counts[seen_buckets].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "count"])


def _word_likelihoods(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Return each word's likelihood per language and for the background, scaled by its maximum."""
    buckets, offsets = _hash_ngrams(words)
    log_likelihoods = np.zeros((len(model.languages) + 1, len(words)), np.float32)
    for row, log_ratios in zip(log_likelihoods, model.log_ratios, strict=False):
        lookup = np.append(log_ratios, np.float32(0))
        byte_scores = sum(lookup.take(bucket_ids) for bucket_ids in buckets)
        row[:] = np.add.reduceat(byte_scores, offsets[:-1]) / len(_ORDERS)
    return np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), _LEAST_LOG_RATIO)
    )


def _identify_batch(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.StructArray:
    words, word_ids, text_idx = _words(texts)
    shares = np.zeros((len(texts), len(model.languages)))
    if len(word_ids) and model.languages:
        # Sort words bytewise so a text's summation order doesn't depend on the rest of the batch.
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order)
        word_ids = np.argsort(order)[word_ids]
        pair_keys, counts = np.unique(
            text_idx.astype(np.int64) * len(words) + word_ids, return_counts=True
        )
        text_idx, word_ids = np.divmod(pair_keys, len(words))
        weights = counts * pc.binary_length(words).to_numpy()[word_ids] / _WORD_BYTES
        offsets = arrays.run_offsets(text_idx)
        likelihoods = _word_likelihoods(model, words).take(word_ids, axis=1)
        observations = Observations(likelihoods, weights.astype(np.float32), offsets)
        shares[text_idx[offsets[:-1]]] = select_mixtures(observations, penalty).T
    return _format_predictions(shares, model.languages)


def _format_predictions(shares: np.ndarray, languages: list[str]) -> pa.StructArray:
    labels = pa.array([*languages, UNDETERMINED])
    text_idx, lang_idx = np.nonzero(shares)
    order = np.lexsort((-shares[text_idx, lang_idx], text_idx))
    lang_idx = np.append(lang_idx[order], len(languages))
    scores = np.append(shares[text_idx, lang_idx[:-1]].clip(0, 1).round(4), 0.0)
    offsets = arrays.row_indices_to_offsets(text_idx, len(shares))
    top_idx = np.where(np.diff(offsets) > 0, offsets[:-1], -1)
    mixtures = arrays.struct_array(lang=labels.take(lang_idx[:-1]), share=scores[:-1])
    return arrays.struct_array(
        lang_pred=labels.take(lang_idx[top_idx]),
        score=scores[top_idx],
        languages=arrays.list_array(mixtures, offsets),
    )
