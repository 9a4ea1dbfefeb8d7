"""Nearest-neighbour search within a district, matching query points to sites in the same block."""

import numpy as np

VISITS_PER_STEP = 50_000
CURVE_BITS = 24
NO_NODE = -1


def distance(offset: np.ndarray) -> np.ndarray:
    """Return each offset's Euclidean length, with the same rounding as the formula in SQL."""
    return np.sqrt(offset.real * offset.real + offset.imag * offset.imag)


def _z_order(points: np.ndarray) -> np.ndarray:
    axes = np.stack([points.real - points.real.min(), points.imag - points.imag.min()])
    x, y = (axes / (axes.max() or 1) * (2**CURVE_BITS - 1)).astype(np.int64)
    return sum(
        (x >> bit & 1 | (y >> bit & 1) << 1) << 2 * bit for bit in range(CURVE_BITS)
    )


class BlockTrees:
    """A spatial index with one binary tree per block, built over its sites in Z-order.

    Each node stores one site, plus the bounding box and minimum site index of its subtree. ``site``
    and ``block`` map indices of ``points`` to blocks, in ascending order of site index.
    """

    def __init__(self, points: np.ndarray, site: np.ndarray, block: np.ndarray):
        order = np.lexsort((_z_order(points)[site], block))
        self._n_sites = len(points)
        self._site = site[order]
        self._point = points[site[order]]
        self._blocks, start = np.unique(block[order], return_index=True)
        stop = np.append(start[1:], len(site))
        self._roots = (start + stop) // 2
        self._children = np.full((len(site), 2), NO_NODE)
        x, y = self._point.real, self._point.imag
        node_values = np.pad(np.stack([x, y, -x, -y, self._site]), ((0, 0), (0, 1)))
        self._least = node_values.copy()
        while (has_children := stop - start > 1).any():
            start = start[has_children]
            stop = stop[has_children]
            node = (start + stop) // 2
            ranges = np.column_stack([start, stop]).ravel()
            self._least[:, node] = np.minimum.reduceat(node_values, ranges, axis=1)[
                :, ::2
            ]
            start = np.column_stack([start, node + 1])
            stop = np.column_stack([node, stop])
            self._children[node] = np.where(start < stop, (start + stop) // 2, NO_NODE)
            start, stop = start.ravel(), stop.ravel()

    def nearest(
        self, points: np.ndarray, block: np.ndarray, radius: float, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matched query indices and their nearest same-block sites within ``radius``.

        Distances are rounded to multiples of ``tolerance``; ties go to the lowest site index.
        """

        def score(length: np.ndarray, site: np.ndarray) -> np.ndarray:
            quantised = np.floor(
                np.minimum(length, radius) * round(1 / tolerance) + 0.5
            )
            sort_key = quantised.astype(np.int64) * self._n_sites + site.astype(
                np.int64
            )
            return np.where(length <= radius, sort_key, no_match)

        no_match = np.iinfo(np.int64).max
        best = np.full(len(points), no_match)
        tree = np.searchsorted(self._blocks[:-1], block)
        searchable = np.flatnonzero(self._blocks[tree] == block)
        stack = [(searchable, self._roots[tree[searchable]])]
        while stack:
            query, node = stack.pop()
            if len(query) > VISITS_PER_STEP:
                stack += zip(np.array_split(query, 2), np.array_split(node, 2))
                continue
            point, (min_x, min_y, neg_max_x, neg_max_y, min_site) = (
                points[query],
                self._least[:, node],
            )
            clamped = np.clip(point.real, min_x, -neg_max_x) + 1j * np.clip(
                point.imag, min_y, -neg_max_y
            )
            can_improve = score(distance(point - clamped), min_site) < best[query]
            query = query[can_improve]
            node = node[can_improve]
            point = point[can_improve]
            np.minimum.at(
                best,
                query,
                score(distance(point - self._point[node]), self._site[node]),
            )
            children = self._children[node].ravel()
            if (exists := children != NO_NODE).any():
                stack.append((np.repeat(query, 2)[exists], children[exists]))
        matched = np.flatnonzero(best < no_match)
        return matched, best[matched] % self._n_sites
