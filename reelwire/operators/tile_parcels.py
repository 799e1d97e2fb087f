"""Shuffle encoding for the tiled matrix product: many owners' cells in one compressed row.

An owner has only a cell or two in most tiles, so one row per owner would be mostly overhead. A cell
is encoded as its item's offset from the row's ``base`` and a one-byte tag holding its role in the
tile and its value, if that is a small multiple of 0.5. Other values are stored as separate literals.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from reelwire.operators.skew import MAX_SHARDS, SALT, SHARDS
from reelwire.operators.tile_product import (
    mark_group_starts,
    split_indices_by_key,
    rebatch_by_key,
)
from reelwire.schemas import BIGINT, BINARY, schema

CELLS_PER_PACK_BATCH = 1_000_000
CELLS_PER_UNPACK_BATCH = 50_000

_BYTE_PLANES_TYPE = ArrayType(BINARY)
PACKED_TILE_SCHEMA = schema(
    tile=BIGINT,
    size=BIGINT,
    base=BIGINT,
    tags=BINARY,
    items=_BYTE_PLANES_TYPE,
    values=_BYTE_PLANES_TYPE,
)
_PACKED_TILE_ARROW_SCHEMA = to_arrow_schema(PACKED_TILE_SCHEMA)
# Shards of a tile are numbered from 1; 0 denotes an unsharded tile.
_SHARD_RADIX = MAX_SHARDS + 1
# A tag's top two bits are role flags. The rest hold twice the value, or are all set for a literal.
_OPENS_OWNER, _HIGH, _SPELLED_OUT = 128, 64, 63
_CELL_KEY = ("owner", "route", "item")


def route(blocks: int) -> Column:
    """Encode a cell's replica index, replica count, block and block shard count as one integer."""
    replica = F.col(SALT).cast("bigint") * _SHARD_RADIX + F.col(SHARDS)
    return (replica * (2 * blocks) + F.col("block")) * _SHARD_RADIX + F.col("shards")


def get_route_replica(blocks: int) -> Column:
    return F.expr(f"route div {2 * blocks * _SHARD_RADIX**2}")


def _decode_routes(
    shard_keys: np.ndarray, routes: np.ndarray, blocks: int
) -> dict[str, np.ndarray]:
    """Decode each ``route`` into its fields, adding the owner's shard key as ``draw``."""
    rest, shards = np.divmod(routes, _SHARD_RADIX)
    rest, block = np.divmod(rest, 2 * blocks)
    replica, num_replicas = np.divmod(rest, _SHARD_RADIX)
    return {
        SALT: replica,
        SHARDS: num_replicas,
        "block": block,
        "shards": shards,
        "draw": shard_keys,
    }


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _encode_value_tags(values: np.ndarray) -> np.ndarray:
    scaled = 2 * np.where(
        (values > 0) & (values < _SPELLED_OUT / 2), values, _SPELLED_OUT / 2
    )
    return np.where(scaled == np.floor(scaled), scaled, _SPELLED_OUT).astype(np.uint8)


def _encode_offsets(items: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the minimum item and each item's offset from it, in the smallest dtype that fits."""
    base = items.min()
    offsets = (items.astype(np.int64) - base).view(np.uint64)
    return int(base), offsets.astype(np.min_scalar_type(offsets.max()))


def _encode_byte_planes(codec: pa.Codec, values: np.ndarray) -> list[bytes]:
    """Compress each byte position as a separate plane, which improves the compression ratio.

    High-order planes that are zero for all values are omitted.
    """
    bits = values.view(f"u{values.itemsize}")
    shifts = range(0, int(bits.max(initial=0)).bit_length(), 8)
    return [
        codec.compress((bits >> shift).astype(np.uint8), asbytes=True)
        for shift in shifts
    ]


def _decode_byte_planes(
    codec: pa.Codec, planes: list[bytes], count: int, dtype: type
) -> np.ndarray:
    """Invert ``_encode_byte_planes``; ``dtype`` may be wider than the encoded type."""
    values = np.zeros(count, dtype)
    for byte_idx, plane in enumerate(planes):
        plane_bytes = np.frombuffer(codec.decompress(plane, count), np.uint8)
        values.view(np.uint8)[byte_idx :: values.itemsize] = plane_bytes
    return values


def _encode_tiles(
    tiles: np.ndarray,
    indices_by_tile: list[np.ndarray],
    cells: dict[str, np.ndarray],
    base: int,
) -> pa.RecordBatch:
    """Encode one row per tile, holding the cells selected by ``indices_by_tile``."""
    codec, rows = pa.Codec("zstd", 1), []
    for cell_idx in indices_by_tile:
        tags = cells["tag"][cell_idx]
        literal_idx = cell_idx[tags & _SPELLED_OUT == _SPELLED_OUT]
        items = cells["item"][cell_idx]
        values = cells["value"][literal_idx]
        packed = (
            codec.compress(tags, asbytes=True),
            _encode_byte_planes(codec, items),
            _encode_byte_planes(codec, values),
        )
        rows.append((len(cell_idx), base, *packed))
    return pa.record_batch(
        [tiles, *map(list, zip(*rows))], schema=_PACKED_TILE_ARROW_SCHEMA
    )


def _decode_tile(
    codec: pa.Codec, row: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a packed row into its tags, items and values."""
    tags = np.frombuffer(codec.decompress(row["tags"], row["size"]), np.uint8)
    scaled = tags & _SPELLED_OUT
    values = scaled / 2
    literal_idx = np.flatnonzero(scaled == _SPELLED_OUT)
    values[literal_idx] = _decode_byte_planes(
        codec, row["values"], len(literal_idx), np.float64
    )
    return (
        tags,
        _decode_byte_planes(codec, row["items"], len(tags), np.int64) + row["base"],
        values,
    )


def _compute_tile_ids(
    runs: dict, low: np.ndarray, high: np.ndarray, blocks: int
) -> np.ndarray:
    """Compute the tile ID of each pair of runs. Only tiles with oversized items may be sharded."""
    low_block = runs["block"][low]
    high_block = runs["block"][high]
    tiles = (low_block * (2 * blocks) + high_block) * _SHARD_RADIX
    oversized = np.flatnonzero(high_block >= blocks)
    shards = runs["shards"][low[oversized]]
    high_shards = runs["shards"][high[oversized]]
    shards = np.where(
        low_block[oversized] < blocks, shards, np.minimum(shards, high_shards)
    )
    tiles[oversized] += runs["draw"][low[oversized]] % shards + (shards > 1)
    return tiles


def _sort_and_aggregate_cells(table: pa.Table) -> dict[str, np.ndarray]:
    """Sort the cells, average the values of duplicates and return NumPy columns."""
    rows = table.combine_chunks().sort_by([(name, "ascending") for name in _CELL_KEY])
    columns = {name: rows[name].to_numpy() for name in rows.column_names}
    starts = np.flatnonzero(mark_group_starts(*(columns[name] for name in _CELL_KEY)))
    sums = np.add.reduceat(columns["value"].astype(np.float64), starts)
    means = sums / np.diff(starts, append=len(rows))
    return {name: values[starts] for name, values in columns.items()} | {"value": means}


def _pack_tiles(
    table: pa.Table, blocks: int, min_ratio: float | None
) -> Iterator[pa.RecordBatch]:
    """Pack each run (an owner's cells in a block) paired with itself and the owner's later runs."""
    columns = _sort_and_aggregate_cells(table)
    is_run_start = mark_group_starts(columns["owner"], columns["route"])
    starts = np.flatnonzero(is_run_start)
    tags = _encode_value_tags(columns["value"])
    base, items = _encode_offsets(columns["item"])
    # Store every cell twice: first tagged as a low cell, then as a high cell.
    cells = {"item": np.tile(items, 2), "value": np.tile(columns["value"], 2)}
    cells["tag"] = np.concatenate(
        [np.where(is_run_start, tags | _OPENS_OWNER, tags), tags | _HIGH]
    )
    runs = _decode_routes(columns["draw"][starts], columns["route"][starts], blocks)
    sizes = np.diff(starts, append=len(items))
    run_min, run_max = (
        ufunc.reduceat(columns["value"], starts) for ufunc in (np.minimum, np.maximum)
    )

    owner = np.cumsum(mark_group_starts(columns["owner"][starts], runs[SALT])) - 1
    first = np.arange(len(starts)) + (sizes == 1)
    end = np.cumsum(np.bincount(owner))[owner]
    partner_counts = np.where(
        runs["block"] % runs[SHARDS] == runs[SALT], end - first, 0
    )
    output_sizes = np.where(
        partner_counts > 0,
        partner_counts * sizes + (starts + sizes)[end - 1] - starts,
        0,
    )

    for chunk in split_indices_by_key(runs["block"], output_sizes):
        low = np.repeat(chunk, partner_counts[chunk])
        high = _concat_ranges(first[chunk], partner_counts[chunk])
        if min_ratio is not None:
            meets_ratio = (
                np.minimum(run_max[low] / run_min[high], run_max[high] / run_min[low])
                >= min_ratio
            )
            low, high = low[meets_ratio], high[meets_ratio]
        if not len(low):
            continue
        tiles = _compute_tile_ids(runs, low, high, blocks)
        tile_order = np.argsort(tiles)
        tiles = tiles[tile_order]
        low = low[tile_order]
        high = high[tile_order]
        lengths = np.column_stack(
            [sizes[low], np.where(low == high, 0, sizes[high])]
        ).ravel()
        cell_idx = _concat_ranges(
            np.column_stack([starts[low], starts[high] + len(items)]).ravel(), lengths
        )
        tile_starts = np.flatnonzero(mark_group_starts(tiles))
        tile_ends = np.cumsum(np.add.reduceat(lengths, 2 * tile_starts))
        yield _encode_tiles(
            tiles[tile_starts], np.split(cell_idx, tile_ends[:-1]), cells, base
        )


def pack_tiles(
    batches: Iterator[pa.RecordBatch], blocks: int, min_ratio: float | None
) -> Iterator[pa.RecordBatch]:
    """Pack cells that have a ``route`` and are sorted by owner into ``PACKED_TILE_SCHEMA`` rows.

    A hot owner's blocks are divided among its replicas. An owner's ``draw`` selects its shard of
    a sharded tile. The tile ID encodes the tile's two blocks and the shard.
    """
    for table in rebatch_by_key(batches, "owner", CELLS_PER_PACK_BATCH):
        yield from _pack_tiles(table, blocks, min_ratio)


def unpack_tiles(
    batches: Iterator[pa.RecordBatch], blocks: int, threshold: int
) -> Iterator[pa.RecordBatch]:
    """Unpack ``PACKED_TILE_SCHEMA`` rows into cells, renumbering tiles and owners.

    The threshold does not apply to sharded tiles. Owner IDs wrap around, since only adjacent
    owners need to be distinguished.
    """
    codec = pa.Codec("zstd")
    last_owner = 0
    tile_id_map = {}
    for batch in filter(len, batches):
        tiles, sizes = batch["tile"].to_numpy(), batch["size"].to_numpy()
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // CELLS_PER_UNPACK_BATCH)) + 1
        )
        for chunk in np.split(np.arange(len(batch)), split_points):
            decoded = [
                _decode_tile(codec, row)
                for row in batch.slice(chunk[0], len(chunk)).to_pylist()
            ]
            tags, items, values = map(np.concatenate, zip(*decoded))
            owner = last_owner + np.cumsum(tags >= _OPENS_OWNER, dtype=np.uint8)
            low, high = np.divmod(tiles[chunk] // _SHARD_RADIX, 2 * blocks)
            tile_thresholds = np.where(tiles[chunk] % _SHARD_RADIX, 1, threshold)
            tile_thresholds = tile_thresholds.astype(np.min_scalar_type(threshold))
            local_ids = [
                tile_id_map.setdefault(tile, len(tile_id_map)) for tile in tiles[chunk]
            ]
            last_owner = owner[-1]
            yield pa.record_batch(
                {
                    "tile": np.repeat(np.array(local_ids, np.int32), sizes[chunk]),
                    "is_high": tags & _HIGH > 0,
                    "is_diagonal": np.repeat(low == high, sizes[chunk]),
                    "threshold": np.repeat(tile_thresholds, sizes[chunk]),
                    "owner": owner,
                    "item": items,
                    "value": values,
                }
            )
