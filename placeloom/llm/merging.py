"""Byte-pair encoding (BPE) merges using a priority queue and a doubly linked list of symbols.

All words in a batch share one list and one queue, so each merge rank is applied to all its pairs in
a few vectorised operations. Stale queue entries are skipped when popped (lazy deletion). This is
equivalent to merging word by word, since a merge only creates pairs of higher rank.
"""

import heapq
from itertools import pairwise

import numpy as np

from placeloom.llm import arrays

_NO_SYMBOL = -1


class RankQueue:
    """Priority queue keyed by merge rank. Popping returns the lowest rank and all its positions."""

    def __init__(self):
        self._heap: list[int] = []
        self._waiting: dict[int, list[np.ndarray]] = {}

    def __bool__(self) -> bool:
        return bool(self._heap)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        offsets = arrays.run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._waiting:
                heapq.heappush(self._heap, rank)
            self._waiting.setdefault(rank, []).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._heap)
        return rank, np.concatenate(self._waiting.pop(rank))


class MergeRules:
    """BPE merge rules as (left, right, merged) token ids, ordered by rank."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        for rank, (left, right, _) in enumerate(rules):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(f"Merge {rank} uses a token that a later merge makes")
        self._rules = np.array(rules, np.int32).reshape(-1, 3)
        pairs = _pair_keys(self._rules[:, 0], self._rules[:, 1])
        self._ranks = np.argsort(pairs).astype(np.min_scalar_type(len(rules)))
        self._pairs = pairs[self._ranks]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols and return the tokens and offsets. Words must be non-empty."""
        # A shared sentinel node with no symbol marks the start and end of every word.
        sentinel = len(symbols)
        symbols = np.append(symbols, np.int32(_NO_SYMBOL))
        nodes = np.arange(sentinel + 1, dtype=np.int32)
        next_node, prev_node = nodes + 1, nodes - 1
        next_node[offsets[1:] - 1] = next_node[sentinel] = prev_node[offsets[:-1]] = (
            sentinel
        )
        queue = RankQueue()

        def enqueue_pairs(positions: np.ndarray) -> None:
            rule_idx = arrays.find_sorted(
                self._pairs,
                _pair_keys(symbols[positions], symbols[next_node[positions]]),
            )
            has_rule = rule_idx >= 0
            queue.push(self._ranks[rule_idx[has_rule]], positions[has_rule])

        enqueue_pairs(nodes)
        while queue:
            rank, positions = queue.pop()
            left, right, merged = self._rules[rank]
            positions = positions[
                (symbols[positions] == left) & (symbols[next_node[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.unique(positions), next_node)
            right_nodes = next_node[positions]
            symbols[positions], symbols[right_nodes] = merged, _NO_SYMBOL
            next_node[positions] = next_node[right_nodes]
            prev_node[next_node[positions]] = positions
            enqueue_pairs(np.concatenate([prev_node[positions], positions]))
        has_symbol = symbols != _NO_SYMBOL
        return symbols[has_symbol], arrays.sizes_to_offsets(has_symbol)[offsets]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either side is `_NO_SYMBOL`."""
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray, next_node: np.ndarray) -> np.ndarray:
    """Resolve overlaps in runs of a repeated symbol by keeping every other pair, from the left."""
    run_starts = np.flatnonzero(next_node[positions[:-1]] != positions[1:]) + 1
    return positions[
        arrays.ranges(0, np.diff(run_starts, prepend=0, append=len(positions))) % 2 == 0
    ]
