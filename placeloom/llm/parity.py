"""Parity (XOR) sketches of shingle sets.

Each shingle hash is assigned to one cell of a sketch and XORed into it. Shingles common to two sets
cancel when their sketches are compared, so the Hamming distance (the number of differing cells) is
a lower bound on the size of the symmetric difference. 64-bit cells rarely collide and are used as
join keys. One-bit cells are compact and are used to prune candidate pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from placeloom.llm import arrays
from placeloom.llm.frames import WHITE_SPACE

_IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])

_SLICE_BYTES = 512 * 1024

# One-bit cells per allowed differing shingle. Large enough that differences rarely cancel out.
_BITS_PER_DIFFERENCE = 16

# Maps the index of a text to the indices of the candidates to compare it with.
Wanted = Callable[[int], np.ndarray]


@dataclass(frozen=True)
class JoinKeys:
    """Sketch cells selected as join keys, with the sketch index of each key.

    If two sets are similar, at least one pair of their sketches shares more than `spare` keys.
    """

    keys: np.ndarray
    sketches: np.ndarray
    text_of_sketch: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose `ngram`-word shingle sets have Jaccard similarity >= `threshold`."""

    ngram: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
        word_hashes, offsets = arrays.word_hashes(texts, _IS_WORD_BYTE)
        word_counts = np.diff(offsets)
        sizes = np.maximum(word_counts - self.ngram + 1, np.minimum(word_counts, 1))
        starts = arrays.ranges(offsets[:-1], sizes)
        ends = np.repeat(offsets[1:], sizes)
        hashes = word_hashes[starts]
        for step in range(1, self.ngram):
            word_hash = word_hashes.take(starts + step, mode="clip") * (
                starts + step < ends
            )
            hashes = hashes * arrays.GOLDEN_RATIO_64 + word_hash
        hashes = arrays.mix64(hashes)
        offsets = arrays.sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_distinct = arrays.run_start_mask(hashes, ends)
        return hashes[is_distinct], arrays.sizes_to_offsets(is_distinct)[offsets]

    def allowed_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets with this combined size."""
        num, denom = self.threshold.as_integer_ratio()
        return (denom - num) * total_size // (denom + num)

    def join_keys(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, JoinKeys]]:
        """Yield the slice, shingle set sizes and join keys for each batch of texts."""
        for batch_slice in arrays.iter_slices(texts, _SLICE_BYTES):
            hashes, offsets = self.shingle_sets(texts[batch_slice])
            yield batch_slice, np.diff(offsets), self._keys(hashes, offsets)

    def _keys(self, hashes: np.ndarray, offsets: np.ndarray) -> JoinKeys:
        """Build join keys, sketching each set once per size band a match's smaller set could be in.

        Uses prefix filtering: if at most d cells differ, then by the pigeonhole principle two
        sketches agree in k of their first d + k cells under any common ordering. Cells with the
        most shingles come first because they are least likely to match between unrelated texts.
        """
        num, denom = self.threshold.as_integer_ratio()
        sizes = np.diff(offsets)
        min_band = _size_band(-(-sizes * num // denom))
        n_bands = np.where(sizes > 0, _size_band(sizes) - min_band + 1, 0)
        text_idx = arrays.offsets_to_row_indices(arrays.sizes_to_offsets(n_bands))
        band = arrays.ranges(min_band, n_bands)
        set_size, band_max = sizes[text_idx], 1 << band
        max_diff = self.allowed_difference(band_max + band_max * denom // num)
        spare = max_diff // 4 + 1
        n_cells = max_diff + spare + 1
        max_match_size = np.where(
            set_size <= band_max, set_size * denom // num, band_max
        )
        prefix_length = self.allowed_difference(set_size + max_match_size) + spare + 1

        cell_offsets = arrays.sizes_to_offsets(n_cells)
        shingles = hashes[arrays.ranges(offsets[text_idx], set_size)]
        cell_idx = np.repeat(cell_offsets[:-1], set_size) + _hash_to_cell(
            shingles, np.repeat(n_cells, set_size)
        )
        run_starts = arrays.run_offsets(cell_idx)[:-1]
        parity = np.zeros(cell_offsets[-1], np.uint64)
        parity[cell_idx[run_starts]] = np.bitwise_xor.reduceat(shingles, run_starts)

        sketch_idx = arrays.offsets_to_row_indices(cell_offsets)
        occupancy = np.bincount(cell_idx, minlength=len(parity))
        selected = np.argsort((sketch_idx << 32) - occupancy, kind="stable")
        selected = selected[arrays.ranges(cell_offsets[:-1], prefix_length)]
        sketch_idx = sketch_idx[selected]
        position = (band[sketch_idx] << 32) + selected - cell_offsets[sketch_idx]
        return JoinKeys(
            parity[selected] ^ arrays.mix64(position.view(np.uint64)),
            sketch_idx,
            text_idx,
            spare,
        )

    def spanning_links(
        self, texts: pa.Array, components: np.ndarray, probe_mask: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return spanning edges that merge known `components` via matches of the probed texts.

        Skips pairs that are already connected or whose one-bit sketches exceed the Hamming distance
        bound. The remaining pairs are verified against their shingle sets.
        """
        sets, sizes, sketches = self._sketched(texts)
        components = components.copy()
        unvisited = np.ones(len(sizes), bool)
        edges = []
        for probe in np.flatnonzero(probe_mask):
            unvisited[probe] = False
            candidates = np.flatnonzero(unvisited & (components != components[probe]))
            max_diffs = self.allowed_difference(sizes[probe] + sizes[candidates])
            is_near = (
                np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(axis=1)
                <= max_diffs
            )
            for candidate, max_diff in zip(
                candidates[is_near], max_diffs[is_near], strict=True
            ):
                if components[candidate] == components[probe]:
                    continue
                if (
                    len(np.setxor1d(sets[probe], sets[candidate], assume_unique=True))
                    <= max_diff
                ):
                    components[components == components[candidate]] = components[probe]
                    edges.append((probe, candidate))
        return edges

    def links_between(
        self, texts: pa.Array, get_candidates: Wanted
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, verified matches) for texts whose candidates aren't all pruned."""
        sets, sizes, sketches = self._sketched(texts)
        offsets = arrays.sizes_to_offsets(sizes)
        shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        in_probe = np.zeros(len(shingles), bool)
        for probe in range(len(sizes)):
            candidates = get_candidates(probe)
            max_diffs = self.allowed_difference(sizes[probe] + sizes[candidates])
            is_near = (
                np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(axis=1)
                <= max_diffs
            )
            if not is_near.any():
                continue
            candidates = candidates[is_near]
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            is_shared = in_probe[
                shingle_ids[arrays.ranges(offsets[candidates], sizes[candidates])]
            ]
            in_probe[probe_shingles] = False
            n_shared = arrays.row_sums(
                is_shared, arrays.sizes_to_offsets(sizes[candidates])
            )
            yield probe, candidates[
                sizes[probe] + sizes[candidates] - 2 * n_shared <= max_diffs[is_near]
            ]

    def _sketched(
        self, texts: pa.Array
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return each text's shingle set, set size and one-bit sketch."""
        hashes, offsets = self.shingle_sets(texts)
        sets = np.split(hashes, offsets[1:-1])
        sizes = np.diff(offsets)
        sketch_width = (
            1 + self.allowed_difference(2 * sizes.max()) * _BITS_PER_DIFFERENCE // 64
        )
        sketches = np.zeros((len(sizes), sketch_width), np.uint64)
        flat_idx = arrays.offsets_to_row_indices(
            offsets
        ) * sketch_width + _hash_to_cell(hashes, sketch_width)
        np.bitwise_xor.at(sketches.reshape(-1), flat_idx, np.uint64(1) << (hashes & 63))
        return sets, sizes, sketches


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band b of each size, such that 2^(b - 1) < size <= 2^b."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _hash_to_cell(hashes: np.ndarray, n_cells: np.ndarray) -> np.ndarray:
    """Map each hash to a cell index, preserving hash order."""
    return (hashes >> 33).view(np.int64) * n_cells >> 31
