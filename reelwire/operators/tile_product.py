"""Per-task kernel of the tiled matrix product, run on cells that Spark has sorted by tile.

A cell has a ``tile``, ``owner``, ``item`` and ``value``. ``is_high`` distinguishes the tile's two
blocks, unless the tile ``is_diagonal`` and has only one. ``threshold`` is the minimum number of
shared owners for an item pair in the tile. An owner's cells in a tile are contiguous, with the low
cells first, and sorted by item.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from reelwire.functions.moments import MEASURES
from reelwire.schemas import BIGINT, DOUBLE, schema

CELLS_PER_STEP = 100_000
PRODUCTS_PER_SLICE = 1_000_000
PAIR_COUNTERS = 1 << 18

PAIRS = schema(
    item_x=BIGINT, item_y=BIGINT, n=BIGINT, **dict.fromkeys(MEASURES, DOUBLE)
)
_ARROW_PAIRS = to_arrow_schema(PAIRS)
# When a cell's value is its item's owner count, ``sizes`` is the sum of both items' owner counts.
COUNTS = schema(item_x=BIGINT, item_y=BIGINT, n=BIGINT, sizes=DOUBLE)


def _drain_to_table(batches: list[pa.RecordBatch]) -> pa.Table:
    """Combine the batches into a table and clear the list, so only the table references them."""
    table = pa.Table.from_batches(batches)
    batches.clear()
    return table


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, cells: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of about ``cells`` rows, keeping groups whole."""
    buffer, buffered_cells, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        if buffered_cells >= cells and keys[-1] != last_key:
            end = np.searchsorted(keys, last_key, side="right")
            buffer.append(batch.slice(0, end))
            yield _drain_to_table(buffer)
            buffered_cells, batch = 0, batch.slice(end)
        buffer.append(batch)
        buffered_cells = buffered_cells + len(batch)
        last_key = keys[-1]
    if buffer:
        yield _drain_to_table(buffer)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )


def _find_partner_ranges(cells: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the end index and length of the range of cells that each sorted cell pairs with.

    Within an owner and tile, a low cell pairs with the high cells, which come last.
    In a diagonal tile, a cell pairs with all of the owner's subsequent cells.
    """
    starts = np.flatnonzero(mark_group_starts(cells["tile"], cells["owner"]))
    sizes = np.diff(starts, append=len(cells["owner"]))
    end = np.repeat((starts + sizes).astype(np.int32), sizes)
    high_cumsum = np.cumsum(cells["is_high"], dtype=np.int32)
    remaining_high = high_cumsum[end - 1] - high_cumsum
    remaining = end - np.arange(1, len(end) + 1, dtype=np.int32)
    return end, np.where(
        cells["is_diagonal"], remaining, np.where(cells["is_high"], 0, remaining_high)
    )


def split_indices_by_key(
    key: np.ndarray, product_counts: np.ndarray
) -> list[np.ndarray]:
    """Split indices with nonzero counts into chunks that fit in memory, keeping keys together."""
    nonzero_idx = np.flatnonzero(product_counts)
    if product_counts.sum() <= PRODUCTS_PER_SLICE:
        return [nonzero_idx]
    # 16-bit keys sort in linear time, and colliding keys just end up in the same chunk.
    key = key.astype(np.uint16)
    sorted_idx = nonzero_idx[np.argsort(key[nonzero_idx], kind="stable")]
    key_starts = np.flatnonzero(np.diff(key[sorted_idx])) + 1
    chunk_ids = (
        np.cumsum(product_counts[sorted_idx])[key_starts - 1] // PRODUCTS_PER_SLICE
    )
    return np.split(sorted_idx, key_starts[np.diff(chunk_ids, prepend=0) > 0])


def find_frequent_pair_candidates(pair_ids: np.ndarray, threshold: int) -> np.ndarray:
    """Return the indices of pairs that may occur at least ``threshold`` times.

    Pairs are counted in hash buckets, so false positives are possible but false negatives are not.
    """
    buckets = pair_ids & (PAIR_COUNTERS - 1)
    return np.flatnonzero((np.bincount(buckets) >= threshold)[buckets])


def _aggregate_pair_moments(
    cells: dict, left: np.ndarray, right: np.ndarray, n: np.ndarray
) -> pa.RecordBatch:
    """Aggregate matched cells, given in runs of ``n`` per item pair, into ``PAIRS`` rows."""
    starts = np.cumsum(n) - n
    x = cells["value"][left]
    y = cells["value"][right]
    items = [cells["item"][side[starts]] for side in (left, right)]
    sums = [np.add.reduceat(term, starts) for term in (x, y, x * x, y * y, x * y)]
    extrema = [
        ufunc.reduceat(side, starts)
        for ufunc in (np.minimum, np.maximum)
        for side in (x, y)
    ]
    return pa.record_batch([*items, n, *sums, *extrema], schema=_ARROW_PAIRS)


def _aggregate_pair_counts(
    cells: dict, left: np.ndarray, right: np.ndarray, n: np.ndarray
) -> pa.RecordBatch:
    """Aggregate matched cells, given in runs of ``n`` per item pair, into ``COUNTS`` rows."""
    x = left[np.cumsum(n) - n]
    y = right[np.cumsum(n) - n]
    items, sizes = cells["item"], cells["value"]
    return pa.record_batch([items[x], items[y], n, sizes[x] + sizes[y]], COUNTS.names)


def _to_numpy_columns(tiles: pa.Table) -> dict[str, np.ndarray]:
    return {name: tiles[name].to_numpy() for name in tiles.column_names}


def _multiply_tiles(
    cells: dict[str, np.ndarray], min_ratio: float | None
) -> Iterator[pa.RecordBatch]:
    encoded = pa.array(cells["item"]).dictionary_encode()
    # An odd stride spreads an item's pairs over all hash buckets.
    stride = len(encoded.dictionary) | 1
    item_codes = encoded.indices.to_numpy()
    min_threshold = cells["threshold"].min()
    partner_ends, partner_counts = _find_partner_ranges(cells)
    aggregate = _aggregate_pair_moments if min_ratio is None else _aggregate_pair_counts

    for chunk in split_indices_by_key(item_codes, partner_counts):
        counts = partner_counts[chunk]
        left = np.repeat(chunk, counts)
        right = np.repeat(partner_ends[chunk] - np.cumsum(counts), counts) + np.arange(
            len(left)
        )
        pair_ids = (
            np.repeat(item_codes[chunk].astype(np.int64) * stride, counts)
            + item_codes[right]
        )
        candidates = find_frequent_pair_candidates(pair_ids, min_threshold)
        if min_ratio is not None:
            x = cells["value"][left[candidates]]
            y = cells["value"][right[candidates]]
            candidates = candidates[np.minimum(x, y) / np.maximum(x, y) >= min_ratio]
        pair_ids = pair_ids[candidates]
        left = left[candidates]
        right = right[candidates]
        pair_order = np.argsort(pair_ids)
        starts = np.flatnonzero(np.diff(pair_ids[pair_order], prepend=-1))
        n = np.diff(starts, append=len(pair_ids))
        is_frequent = n >= cells["threshold"][left[pair_order[starts]]]
        frequent_idx = pair_order[np.repeat(is_frequent, n)]
        yield aggregate(cells, left[frequent_idx], right[frequent_idx], n[is_frequent])


def multiply_tiles(
    batches: Iterator[pa.RecordBatch], min_ratio: float | None = None
) -> Iterator[pa.RecordBatch]:
    """Compute the moments of the item pairs that meet their tile's threshold.

    With ``min_ratio``, compute only counts, for pairs whose min/max value ratio is at least that.
    """
    # Unlike a loop variable, ``map`` releases its reference to each tile right after use.
    groups = map(_to_numpy_columns, rebatch_by_key(batches, "tile", CELLS_PER_STEP))
    return chain.from_iterable(
        map(partial(_multiply_tiles, min_ratio=min_ratio), groups)
    )
