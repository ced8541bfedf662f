"""Count BPE tokens without building full encodings, using a fast path for single-token words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placeloom.llm import arrays
from placeloom.llm.frames import map_texts
from placeloom.llm.vocabulary import SLICE_BYTES, Vocabulary


def single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token when used as a pre-token.

    Vocabulary membership isn't sufficient, because the merge rules may segment a string differently.
    Each string is therefore verified by merging it once, before any text is processed.
    """
    token_counts = vocabulary.merge(vocabulary.words).value_lengths()
    return vocabulary.words.filter(pc.equal(token_counts, 1))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the exact token count of each text (0 for null or empty text).

    Pre-tokens in `single_token_strings` count as one token; only the rest go through BPE merging.
    A special token's string counts as that token, and no BOS or EOS token is added.
    """
    single_tokens = single_token_strings(vocabulary)

    def count_batch_tokens(texts: pa.Array) -> pa.StructArray:
        pre_tokens, indices, offsets = vocabulary.pre_tokenize(texts)
        needs_merging = ~pc.is_in(pre_tokens, single_tokens).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(pre_tokens), np.int32)
        token_counts[needs_merging] = vocabulary.merge(
            pre_tokens.filter(needs_merging)
        ).value_lengths()
        return arrays.struct_array(
            n_tokens=arrays.row_sums(token_counts[indices], offsets)
        )

    return map_texts(docs, count_batch_tokens, "n_tokens bigint", SLICE_BYTES)
