"""Byte-level BPE vocabularies in the JSON format of the `tokenizers` library.

The library is used only for the normalisation and pre-tokenization configured in the file, so that
its Unicode tables apply. Merging, counting and decoding are implemented here.
"""

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from placeloom.llm import arrays
from placeloom.llm.merging import MergeRules

# Bytes of text per slice. The distinct pre-tokens of a slice are merged in one batch.
SLICE_BYTES = 8 * 1024 * 1024

# In tokenizer files, a visible Latin-1 character represents its own byte value. The remaining bytes
# are mapped, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

# As a pre-token, each added token is a one-character placeholder, starting at this code point.
_FIRST_ADDED_ID = 0x200

# Lookup table of adjacent byte pairs that always have a pre-token boundary between them: a space
# preceded by non-whitespace, or an ASCII letter followed by common punctuation.
_IS_CHUNK_BOUNDARY = np.zeros((256, 256), bool)
_IS_CHUNK_BOUNDARY[:, ord(" ")] = True
_IS_CHUNK_BOUNDARY[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = False
_IS_CHUNK_BOUNDARY[np.ix_(list(string.ascii_letters.encode()), list(b",.;:!?\n"))] = (
    True
)

# The most common chunk pattern (a space, then ASCII letters) and a probe with every boundary type.
_PLAIN_WORD = r"^ [A-Za-z]+$"
_PROBE = " aBcD, e.f;g:h!i?j\nk  l"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class Vocabulary:
    """Tokens and merge rules from one tokenizer file, loaded once and serialized in full to tasks."""

    def __init__(self, path: str | Path):
        raw_json = Path(path).read_text("utf-8")
        spec = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._refuse_unsupported(spec)
        probe_token = self._split(_PROBE)[0]
        self._space_mark = probe_token[:-4]
        self._lowers = probe_token.endswith("abcd")
        model = spec["model"]
        token_ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._marks = {
            text: chr(code) for code, text in enumerate(added_tokens, _FIRST_ADDED_ID)
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_pattern or '(?!)'})")

        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.rules = MergeRules(
            [(token_ids[a], token_ids[b], token_ids[a + b]) for a, b in pairs]
        )
        self._inner_ids, self._last_ids = (
            np.array(
                [
                    *(
                        token_ids.get(chr(code) + end, -1)
                        for code in range(_FIRST_ADDED_ID)
                    ),
                    *added_tokens.values(),
                ],
                np.int32,
            )
            for end in ("", suffix)
        )
        if (
            np.minimum(self._inner_ids, self._last_ids)[list(_CODEPOINT_TO_BYTE)] < 0
        ).any():
            raise ValueError(f"{path} has no token for some bytes")

        word_final_tokens = [
            token.removesuffix(suffix) for token in token_ids if token.endswith(suffix)
        ]
        self.words = pa.array([*filter(None, word_final_tokens), *self._marks.values()])
        id_to_bytes = {
            token_id: _token_to_bytes(token, suffix)
            for token, token_id in token_ids.items()
        }
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in added_tokens.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def _refuse_unsupported(self, spec: dict) -> None:
        model = spec["model"]
        pre_tokenizer_json = json.dumps(spec["pre_tokenizer"])
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in pre_tokenizer_json
            or any(map(model.get, unsupported_options))
            or any(
                token[flag]
                for token in spec["added_tokens"]
                for flag in unsupported_flags
            )
            or any(
                len(_chunk_text(token["content"])) > 1 for token in spec["added_tokens"]
            )
            or self._split(_PROBE) != sum(map(self._split, _chunk_text(_PROBE)), [])
            or not self._split(_PROBE)[0].lower().endswith("abcd")
        ):
            raise ValueError(
                "Only plain byte-level BPE that splits between words is supported"
            )

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, their index sequence, and each text's offsets into it.

        Texts are first chunked at guaranteed pre-token boundaries, and each distinct chunk is split
        once. A plain word is always one pre-token, so only other chunks go through `tokenizers`.
        """
        chunks, offsets = _chunk_texts(texts)
        chunks = chunks.dictionary_encode()
        distinct_chunks = chunks.dictionary.cast(pa.string())
        is_plain = pc.match_substring_regex(distinct_chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = pc.utf8_replace_slice(
            distinct_chunks.filter(is_plain), 0, 1, self._space_mark
        )
        plain_words = pc.ascii_lower(plain_words) if self._lowers else plain_words
        fallback_splits = map(
            self._split_around_added, distinct_chunks.filter(~is_plain).to_pylist()
        )
        chunk_splits = pa.concat_arrays(
            [
                pa.array(fallback_splits, pa.list_(pa.string())),
                arrays.list_array(plain_words, np.arange(len(plain_words) + 1)),
            ]
        ).take(np.argsort(np.argsort(is_plain, kind="stable")))
        pre_tokens = chunk_splits.flatten().dictionary_encode()
        indices = pa.ListArray.from_arrays(
            chunk_splits.offsets, pre_tokens.indices
        ).take(chunks.indices)
        return (
            pre_tokens.dictionary,
            indices.values.to_numpy(),
            indices.offsets.to_numpy()[offsets],
        )

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply the BPE merge rules and return the token ids of each pre-token."""
        joined = "".join(pre_tokens.to_numpy(zero_copy_only=False))
        codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = arrays.sizes_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        symbols = self._inner_ids[codepoints]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_ids[codepoints[last_indices]]
        return arrays.list_array(*self.rules.apply(symbols, offsets))

    def _split_around_added(self, chunk: str) -> list[str]:
        first, *rest = self._added.split(chunk)
        pre_tokens = self._split(first)
        for i in range(0, len(rest), 2):
            pre_tokens += [self._marks[rest[i]], *self._split(rest[i + 1])]
        return pre_tokens

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]


def _chunk_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at `_IS_CHUNK_BOUNDARY`; return the byte chunks and each text's chunk offsets."""
    data, offsets = arrays.byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = _IS_CHUNK_BOUNDARY.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, boundaries), boundaries.searchsorted(offsets)


def _chunk_text(text: str) -> list[str]:
    return _chunk_texts(pa.array([text]))[0].cast(pa.string()).to_pylist()


def _token_to_bytes(token: str, suffix: str) -> bytes:
    """Decode a token to bytes, replacing the end-of-word suffix with a space."""
    if suffix and token.endswith(suffix):
        token = f"{token.removesuffix(suffix)} "
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace")
