"""Task-local spatial index with one k-d tree per candidate pool.

All trees are built and searched together, level by level, so the work stays vectorised whether a
task holds one large pool or thousands of tiny ones.
"""

import numpy as np

from placeloom.runtime.shipping import register_pickle_by_value
from placeloom.settings import EARTH_RADIUS_METRES, LATITUDE_BOUNDS, LONGITUDE_BOUNDS

register_pickle_by_value(__name__)


def _haversine_metres(deltas: np.ndarray, cosine_products: np.ndarray) -> np.ndarray:
    """Compute haversine distances from lat/lon deltas and the product of the latitudes' cosines."""
    lat_term, lon_term = (np.sin(np.radians(deltas) / 2) ** 2).T
    return (
        2
        * EARTH_RADIUS_METRES
        * np.arcsin(np.sqrt(lat_term + cosine_products * lon_term))
    )


def _latitude_cosines(positions: np.ndarray) -> np.ndarray:
    return np.cos(np.radians(positions[:, 0]))


def _expand_spans(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans into parallel arrays of (span index, element index)."""
    span_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        span_idx,
        np.arange(len(span_idx)) + (starts - (np.cumsum(sizes) - sizes))[span_idx],
    )


class KdForest:
    """K-d trees over valid `positions` (latitude, longitude); node `p` is the root for pool `p`.

    Each node has a *bounding box* around its points and a *region*. A tree's leaf regions
    partition the whole service area, so positions that are not indexed also map to a leaf.
    Each node also stores the union of its points' service bitmasks, so a search can prune
    subtrees that lack a required service.
    """

    def __init__(
        self,
        positions: np.ndarray,
        pool_ids: np.ndarray,
        service_masks: np.ndarray,
        leaf_size: int,
    ):
        """Build the trees. Each position has a pool ID (contiguous from 0) and a bitmask row."""
        self._order = np.argsort(pool_ids, kind="stable")
        sizes = np.bincount(pool_ids)
        starts = np.cumsum(sizes) - sizes
        regions = np.tile(
            np.transpose([LATITUDE_BOUNDS, LONGITUDE_BOUNDS]), (len(sizes), 1, 1)
        )
        levels, node_masks, node_count = [], [], 0
        while len(sizes):
            node, slots = _expand_spans(starts, sizes)
            points = positions[self._order[slots]]
            offsets = np.cumsum(sizes) - sizes
            low = np.minimum.reduceat(points, offsets)
            high = np.maximum.reduceat(points, offsets)
            extent = high - low
            axis = (extent[:, 1] * _latitude_cosines(low) > extent[:, 0]).astype(int)
            axis_order = np.lexsort((points[np.arange(len(node)), axis[node]], node))
            self._order[slots] = self._order[slots[axis_order]]
            medians = positions[self._order[starts + sizes // 2], axis]

            node_count += len(sizes)
            split_idx = np.flatnonzero(sizes > leaf_size)
            left = np.full(len(sizes), -1)
            left[split_idx] = node_count + 2 * np.arange(len(split_idx))
            levels.append(
                (starts, sizes, left, axis, medians, np.stack([low, high], 1), regions)
            )
            node_masks.append(
                np.bitwise_or.reduceat(service_masks[self._order[slots]], offsets)
            )

            left_sizes = sizes[split_idx] // 2
            left_idx = 2 * np.arange(len(split_idx))
            starts = np.column_stack(
                [starts[split_idx], starts[split_idx] + left_sizes]
            ).ravel()
            sizes = np.column_stack([left_sizes, sizes[split_idx] - left_sizes]).ravel()
            regions = np.repeat(regions[split_idx], 2, axis=0)
            regions[left_idx, 1, axis[split_idx]] = regions[
                left_idx + 1, 0, axis[split_idx]
            ] = medians[split_idx]
        (
            self._starts,
            self._sizes,
            self._left,
            self._axis,
            self._cut,
            self._boxes,
            self._regions,
        ) = (np.concatenate(arrays) for arrays in zip(*levels, strict=True))
        self._positions, self._offers = (
            positions[self._order],
            service_masks[self._order],
        )
        self._node_offers = np.concatenate(node_masks)
        self.is_leaf = self._left < 0

    def leaf_of(self, positions: np.ndarray, pool_ids: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each position."""
        nodes = pool_ids.copy()
        while len(active_idx := np.flatnonzero(~self.is_leaf[nodes])):
            node = nodes[active_idx]
            goes_right = positions[active_idx, self._axis[node]] >= self._cut[node]
            nodes[active_idx] = self._left[node] + goes_right
        return nodes

    def leaves_within(
        self, positions: np.ndarray, pool_ids: np.ndarray, radius_metres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, leaf) arrays for the leaf regions within each position's radius."""
        return self._descend(
            pool_ids,
            lambda query_idx, node: _min_distance_to_box(
                positions[query_idx], self._regions[node]
            )
            <= radius_metres[query_idx],
        )

    def nearest(
        self,
        positions: np.ndarray,
        pool_ids: np.ndarray,
        required_masks: np.ndarray,
        tolerance: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return nearest neighbours as parallel arrays of (query index, point index, distance).

        For each query position, these are the points in its pool that offer every service in its
        `required_masks` row and are at most `tolerance` metres farther than the nearest such point.
        """

        def has_services(
            service_masks: np.ndarray, query_idx: np.ndarray
        ) -> np.ndarray:
            return ~(required_masks[query_idx] & ~service_masks).any(axis=1)

        def evaluate_candidates(
            query_idx: np.ndarray, slot: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            is_eligible = has_services(self._offers[slot], query_idx)
            query_idx = query_idx[is_eligible]
            slot = slot[is_eligible]
            metres = _distance(positions[query_idx], self._positions[slot])
            np.minimum.at(best_metres, query_idx, metres)
            return query_idx, slot, metres

        best_metres = np.full(len(pool_ids), np.inf)
        evaluate_candidates(
            *self._members(np.arange(len(pool_ids)), self.leaf_of(positions, pool_ids))
        )

        def may_contain_nearest(query_idx: np.ndarray, node: np.ndarray) -> np.ndarray:
            lower_bound = _min_distance_to_box(positions[query_idx], self._boxes[node])
            # Probe one point per box in range to tighten the best distance, so that distant
            # queries don't visit every node.
            probe_idx = np.flatnonzero(
                (lower_bound > 0) & (lower_bound < best_metres[query_idx])
            )
            evaluate_candidates(
                query_idx[probe_idx],
                self._starts[node[probe_idx]] + self._sizes[node[probe_idx]] // 2,
            )
            return (lower_bound <= best_metres[query_idx] + tolerance) & has_services(
                self._node_offers[node], query_idx
            )

        query_idx, slot, metres = evaluate_candidates(
            *self._members(*self._descend(pool_ids, may_contain_nearest))
        )
        within_tolerance = metres <= best_metres[query_idx] + tolerance
        return (
            query_idx[within_tolerance],
            self._order[slot[within_tolerance]],
            metres[within_tolerance],
        )

    def _descend(
        self, pool_ids: np.ndarray, should_visit
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trees, pruning with `should_visit`, and return (query index, leaf) arrays."""
        query_idx = np.arange(len(pool_ids))
        node = pool_ids
        results = []
        while True:
            at_leaf = self.is_leaf[node]
            results.append((query_idx[at_leaf], node[at_leaf]))
            if at_leaf.all():
                return tuple(
                    np.concatenate(arrays) for arrays in zip(*results, strict=True)
                )
            query_idx = np.repeat(query_idx[~at_leaf], 2)
            node = (self._left[node[~at_leaf], None] + [0, 1]).ravel()
            visit_mask = should_visit(query_idx, node)
            query_idx = query_idx[visit_mask]
            node = node[visit_mask]

    def _members(
        self, query_idx: np.ndarray, leaf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pair_idx, slot = _expand_spans(self._starts[leaf], self._sizes[leaf])
        return query_idx[pair_idx], slot


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _haversine_metres(a - b, _latitude_cosines(a) * _latitude_cosines(b))


def _min_distance_to_box(positions: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance to a box, with a margin for floating-point error."""
    low, high = boxes[:, 0], boxes[:, 1]
    deltas = np.maximum(np.maximum(low - positions, positions - high), 0)
    return _haversine_metres(
        deltas, _latitude_cosines(positions) * _latitude_cosines(high)
    ) * (1 - 1e-12)
