"""Compare two blocks of sets in one task: filter group pairs, expand to candidates, verify."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelwire.llm.common.batches import counts_to_offsets, concat_ranges


class Tile:
    """An in-memory similarity join over rows of ``(node, size, shared, block)``.

    If the rows come from two blocks, only cross-block pairs are compared.
    """

    def __init__(self, rows: pa.Table, percent: int):
        shared = rows["shared"].combine_chunks()
        self._percent = percent
        self._nodes = rows["node"].to_numpy()
        self._sizes = rows["size"].to_numpy()
        self._blocks = rows["block"].to_numpy()
        self._lengths = shared.value_lengths().to_numpy().astype(np.int64)
        self._starts = counts_to_offsets(self._lengths)[:-1]
        distinct, self._shingles = np.unique(
            shared.flatten().to_numpy(), return_inverse=True
        )
        self._held = np.zeros(len(distinct), bool)
        self._prefix_lengths = self._lengths - (self._sizes * percent + 99) // 100 + 1

    def _first_shingles(self, row: int, lengths: np.ndarray) -> np.ndarray:
        return self._shingles[self._starts[row] :][: lengths[row]]

    def _groups(self) -> np.ndarray:
        """Return a group ID per row, keyed by block, size and prefix, in order of appearance."""
        group_ids: dict[tuple, int] = {}
        keys = (
            (block, size, self._first_shingles(row, self._prefix_lengths).tobytes())
            for row, (block, size) in enumerate(zip(self._blocks, self._sizes))
        )
        return np.array([group_ids.setdefault(key, len(group_ids)) for key in keys])

    def _partner_groups(self, first_rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a mask per group of earlier groups passing prefix, length and position filters."""
        lengths = self._prefix_lengths[first_rows]
        group_ids = np.repeat(np.arange(len(first_rows)), lengths)
        positions = concat_ranges(self._starts[first_rows], lengths)
        sizes = self._sizes[first_rows][group_ids]
        remaining = (self._starts + self._lengths)[first_rows][group_ids] - positions
        max_sizes = remaining * (100 + self._percent) // self._percent - sizes

        shingles = self._shingles[positions]
        inverted_index = np.argsort(shingles, kind="stable")
        posting_starts = np.searchsorted(shingles[inverted_index], shingles)
        n_earlier = np.argsort(inverted_index) - posting_starts
        for start, end in pairwise(counts_to_offsets(lengths)):
            hits = inverted_index[
                concat_ranges(posting_starts[start:end], n_earlier[start:end])
            ]
            size_ok = sizes[hits] <= np.repeat(
                max_sizes[start:end], n_earlier[start:end]
            )
            is_candidate = np.zeros(len(first_rows), bool)
            is_candidate[
                group_ids[hits[size_ok & (sizes[start] <= max_sizes[hits])]]
            ] = True
            yield is_candidate

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with its candidate matches. Each pair appears once."""
        groups = self._groups()
        _, first_rows = np.unique(groups, return_index=True)
        is_self_join = self._blocks.min() == self._blocks.max()
        for group, is_candidate in enumerate(self._partner_groups(first_rows)):
            group_rows = np.flatnonzero(groups == group)
            is_cross_block = self._blocks != self._blocks[group_rows[0]]
            others = np.flatnonzero(
                is_candidate[groups] & (is_cross_block | is_self_join)
            )
            for i, row in enumerate(group_rows):
                yield row, (
                    np.concatenate([group_rows[:i], others]) if is_self_join else others
                )

    def _verified(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the Jaccard threshold, and their intersection sizes."""
        row_shingles = self._first_shingles(row, self._lengths)
        lengths = self._lengths[candidates]
        self._held[row_shingles] = True
        is_common = self._held[
            self._shingles[concat_ranges(self._starts[candidates], lengths)]
        ]
        self._held[row_shingles] = False
        overlaps = np.add.reduceat(
            is_common, counts_to_offsets(lengths)[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[row] + self._sizes[candidates] - overlaps
        is_match = 100 * overlaps >= self._percent * union_sizes
        return candidates[is_match], overlaps[is_match]

    def links(self) -> pa.Table:
        """Return ``(a, b, n_common)`` for every matching pair."""
        edges = [np.zeros((3, 0), np.int64)]
        for row, candidates in self._candidates():
            matches, overlaps = self._verified(row, candidates)
            edges.append(
                np.broadcast_arrays(self._nodes[row], self._nodes[matches], overlaps)
            )
        return pa.table(list(np.hstack(edges)), ["a", "b", "n_common"])

    def connections(self) -> pa.Table:
        """Return at most one edge ``(a, b)`` per row, preserving the connected components.

        Verification is skipped for pairs already in the same component.
        """
        roots = self._nodes.copy()
        for row, candidates in self._candidates():
            batch_size = 4
            while len(candidates := candidates[roots[candidates] != roots[row]]):
                matches, _ = self._verified(row, candidates[:batch_size])
                if len(matches):
                    merged_roots = np.append(roots[matches], roots[row])
                    roots[np.isin(roots, merged_roots)] = merged_roots.min()
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
        is_non_root = roots != self._nodes
        return pa.table([self._nodes[is_non_root], roots[is_non_root]], ["a", "b"])
