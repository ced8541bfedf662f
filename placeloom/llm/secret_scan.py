"""Detect credentials in text using known patterns and token efficiency.

A BPE vocabulary averages about four characters per token on natural language and code, but fewer
than two on random strings, for which it has learned no merges. Known digest and identifier formats
would be false positives under this test, so they are excluded first.
"""

import base64
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from placeloom.llm import arrays
from placeloom.llm.frames import map_texts

# Known secret formats, as (regex, capture group of the secret, minimum length of that group).
SHAPES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

# The `kind` of spans detected only by their low token efficiency.
RANDOM = "random"

# Runs of standard or URL-safe base64 characters, with optional padding.
_CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"

# Allowlist of formats that look random but are public by design.
_DIGESTS_AND_IDENTIFIERS = (
    r"(?i:(0x)?([0-9a-f]{8}){4,16})",  # MD5, SHA-1, SHA-2, etc.
    r"(?i:[0-9a-f]{24})",  # object ids
    r"sha(1|256|384|512)-[A-Za-z0-9+/]+=*",  # integrity hashes
    r"(?i:([a-z]+[-_/])*[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULIDs
    r"Qm[1-9A-HJ-NP-Za-km-z]{44}",  # IPFS content ids
)

# Identifiers and paths consist of words and numbers, so they have few case or letter/digit
# transitions. Single-case random strings can have few too, so this check alone is not sufficient.
_CHAR_CLASS_TRANSITION = (
    r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])|(?<=[A-Z])[A-Z](?=[a-z])"
)
_IDENTIFIER_CHARS_PER_TRANSITION = 7

# Capitals and separators also make identifiers tokenise poorly. Normalised to lower-case words, an
# identifier exceeds the characters-per-token threshold by this factor, while a key barely improves.
_MARGIN_OF_WORDS = 1.25

_SLICE_BYTES = 16 * 1024 * 1024
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

# Pre-tokenisation regex for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def scan_secrets(
    docs: DataFrame, ranks_file: str | Path, max_chars_per_token: float = 1.9
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) findings, sorted by start and then kind.

    Offsets are zero-based, in code points and end-exclusive. Each pattern in `SHAPES` reports its
    full, leftmost, non-overlapping matches. A `random` span is a run of 20 or more base64
    characters that is not fully covered by those matches, is not a known digest or identifier
    format, and has at most `max_chars_per_token` under the tiktoken ranks in `ranks_file`. Such a
    run is excluded as a name only if it has few case or digit transitions and also tokenises
    efficiently as lower-case words. Null text has no findings.
    """
    scanner = _SecretScanner(Path(ranks_file).read_bytes(), max_chars_per_token)
    output_schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(docs, scanner.scan, output_schema, _SLICE_BYTES)


class _SecretScanner:
    def __init__(self, ranks: bytes, max_chars_per_token: float):
        self._ranks = ranks
        self._max_chars_per_token = max_chars_per_token
        self._is_public = re.compile(
            "|".join(_DIGESTS_AND_IDENTIFIERS), re.ASCII
        ).fullmatch

    @cached_property
    def _encode(self) -> Callable[[str], list[int]]:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def scan(self, texts: pa.Array) -> pa.StructArray:
        findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in SHAPES.items():
            for row, _, matches in _iter_matches(texts, pattern):
                findings[row] += [
                    (kind, *m.span()) for m in matches if len(m[group]) >= min_length
                ]
        for row, length, matches in _iter_matches(texts, _CANDIDATE):
            covered_mask = bytearray(length)
            for _, start, end in findings[row]:
                covered_mask[start:end] = b"\1" * (end - start)
            candidates = (m for m in matches if 0 in covered_mask[m.start() : m.end()])
            findings[row] += [
                (RANDOM, *m.span()) for m in candidates if self._is_random(m[0])
            ]
        sorted_findings = [
            sorted(spans, key=lambda span: span[1]) for spans in findings
        ]
        return arrays.struct_array(secrets=pa.array(sorted_findings, pa.list_(_SPAN)))

    def _is_random(self, candidate: str) -> bool:
        if self._is_public(candidate) or len(
            candidate
        ) > self._max_chars_per_token * len(self._encode(candidate)):
            return False
        return not self._is_name(candidate)

    def _is_name(self, candidate: str) -> bool:
        if len(
            re.findall(_CHAR_CLASS_TRANSITION, candidate)
        ) * _IDENTIFIER_CHARS_PER_TRANSITION >= len(candidate):
            return False
        words = " ".join(re.findall("[a-z0-9]+", candidate.lower()))
        return len(words) >= _MARGIN_OF_WORDS * self._max_chars_per_token * len(
            self._encode(words)
        )


def _iter_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, int, Iterator[re.Match]]]:
    """Yield (row index, text length, matches), prefiltering rows with Arrow's much faster regex."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        text = texts[row].as_py()
        yield row, len(text), re.finditer(pattern, text, re.ASCII)
