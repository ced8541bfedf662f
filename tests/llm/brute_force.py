"""Brute-force reference implementations of the operators, written for clarity over speed."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Document = tuple[int | None, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def order(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def within_one_edit(one: str, other: str) -> bool:
    if abs(len(one) - len(other)) > 1:
        return False
    mismatches = (pos for pos, (a, b) in enumerate(zip(one, other)) if a != b)
    pos = next(mismatches, min(len(one), len(other)))
    return any(one[pos + a :] == other[pos + b :] for a, b in [(1, 1), (0, 1), (1, 0)])


def remove_duplicate_lines(
    docs: list[Document], is_near=within_one_edit
) -> dict[Document, tuple]:
    """Map each document to its deduplicated text, non-blank line count and removed line count."""
    seen_lines, result = [], {}
    for doc in sorted(set(docs), key=lambda doc: order(doc[0])):
        lines, kept_lines = (doc[1] or "").split("\n"), []
        for line in lines:
            if not words(line) or not any(is_near(line, other) for other in seen_lines):
                kept_lines.append(line)
            seen_lines += [line] * bool(words(line))
        text = None if doc[1] is None else "\n".join(kept_lines)
        result[doc] = (
            text,
            sum(bool(words(line)) for line in lines),
            len(lines) - len(kept_lines),
        )
    return result


def shingles(text: str | None, ngram: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWER))
    return {
        tuple(tokens[i : i + ngram]) for i in range(max(len(tokens) - ngram, 0) + 1)
    } - {()}


def meets_jaccard_threshold(one: set, other: set, threshold: float) -> bool:
    return bool(one) and len(one & other) >= Fraction(str(threshold)) * len(one | other)


def similarity_classes(
    docs: list[Document], ngram: int, threshold: float
) -> list[tuple]:
    """Return each document's id, shingle count and the minimum id in its similarity cluster."""
    shingle_sets = [shingles(text, ngram) for _, text in docs]
    labels = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_ids = {}
    for (doc_id, _), label in zip(docs, labels):
        min_ids[label] = min(min_ids.get(label), doc_id, key=order)
    return [
        (doc[0], len(shingle_set), min_ids[label])
        for doc, shingle_set, label in zip(docs, shingle_sets, labels)
    ]


def remove_duplicate_substrings(docs: list[Document], length: int) -> list[tuple]:
    """Return each document's id, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen = {}
    for doc_id, data in sorted(encoded, key=lambda doc: order(doc[0])):
        for offset in range(len(data) - length + 1):
            first_seen.setdefault(data[offset : offset + length], order(doc_id))
    result = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if first_seen[data[offset : offset + length]] < order(doc_id):
                mask[offset : offset + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        result.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, removed in zip(data, mask) if not removed),
            )
        )
    return result


def text_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, repeated lines and words in repeated 8-grams.

    The last element indicates whether the text fails the fixed quality rules.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        repeated_lines,
        len(repeated),
        failed,
    )


def count_overlapping_words(
    text: str | None, benchmark_text: str | None, tolerance
) -> int:
    """Count the words of `text` covered by n-grams that approximately match `benchmark_text`.

    Uses 13-grams, or the whole benchmark text if it has fewer than 13 words.
    """
    doc_words, benchmark_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, benchmark_text)
    )
    ngram_size = min(13, len(benchmark_words))
    max_mismatches = tolerance(ngram_size)
    covered = set()
    if len(" ".join(benchmark_words).encode()) >= 10:
        max_mismatches = max(max_mismatches, 0)
    for i in range(len(doc_words) - ngram_size + 1):
        for j in range(len(benchmark_words) - ngram_size + 1):
            if (
                sum(
                    doc_words[i + n] != benchmark_words[j + n]
                    for n in range(ngram_size)
                )
                <= max_mismatches
            ):
                covered.update(range(i, i + ngram_size))
    return len(covered)


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_re = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assignment_re, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])
