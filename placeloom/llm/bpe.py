"""Encode texts as BPE token ids and decode ids back to text. Neither requires a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm import arrays
from placeloom.llm.frames import map_texts
from placeloom.llm.vocabulary import SLICE_BYTES, Vocabulary


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens`. If `round_trip` is set, also decode the ids into `decoded`.

    No extra tokens are added, and there is no padding or truncation. Special token strings are
    encoded as those tokens wherever they occur. Null or empty text produces no tokens.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = _encode(vocabulary, texts)
        extra_fields = (
            {"decoded": _decode(vocabulary.spellings, ids)} if round_trip else {}
        )
        token_counts = ids.value_lengths().cast(pa.int64())
        return arrays.struct_array(token_ids=ids, n_tokens=token_counts, **extra_fields)

    fields = "token_ids array<int>, n_tokens bigint" + (
        ", decoded string" if round_trip else ""
    )
    return map_texts(docs, encode_batch, fields, SLICE_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column by concatenating the vocabulary strings for `token_ids`.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes = vocabulary.spellings

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode(token_bytes, ids)

    return df.withColumn(
        "decoded", decode_batch(F.col("token_ids").cast("array<bigint>"))
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    words, word_indices, offsets = vocabulary.pre_tokenize(texts)
    tokens = vocabulary.merge(words).take(word_indices)
    return arrays.list_array(tokens.values, tokens.offsets.to_numpy()[offsets])


def _decode(token_bytes: pa.Array, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(token_bytes))
    tokens = token_bytes.take(pa.array(flat_ids, mask=is_unknown)).fill_null(b"")
    offsets = arrays.sizes_to_offsets(np.asarray(ids.value_lengths().fill_null(0)))
    joined = pc.binary_join(arrays.list_array(tokens, offsets), b"")
    return pa.array(
        [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
    )
