"""Executor-side alternating least squares: each task processes one block of users or books.

An id belongs to block ``id % n_blocks``. Factors are shuffled between blocks as messages of the form
``(dst_block, (src_block, factors))``. Large arrays are stored and sent as ``PackedArray``.
"""

import sys
from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfwise.models.normal_equations import solve_sorted

# Ship this module's code with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDS_PER_BATCH = 4_096
ID_COLUMNS = ("id", "share", "n_shares")

PackedArray = tuple[str, tuple[int, ...], bytes]
"""An array's dtype, shape and losslessly compressed data."""


def pack_array(array: np.ndarray) -> PackedArray:
    """Byte-shuffle an array and compress it with zstd.

    Exponents and the high bytes of integers vary little, but the codec can exploit that only when
    bytes are grouped by their position within each value.
    """
    planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T.ravel()
    return array.dtype.str, array.shape, pa.compress(planes, "zstd", asbytes=True)


def unpack_array(packed: PackedArray) -> np.ndarray:
    """Restore an array compressed by ``pack_array``, bit for bit."""
    dtype, shape, data = packed
    itemsize = np.dtype(dtype).itemsize
    planes = np.frombuffer(
        pa.decompress(data, itemsize * prod(shape), "zstd"), np.uint8
    )
    return np.stack(np.split(planes, itemsize), axis=1).view(dtype).reshape(shape)


def build_block_layout(block_ratings: pa.Table, keys: pa.Table, n_blocks: int) -> dict:
    """Index a block's ``id``, ``partner`` and ``rating`` rows for reuse across iterations.

    In the layout, ``ids`` are sorted by their rating ``counts``. ``places`` holds the index of each
    rating's partner in the received factors, and ``edges`` each source block's offset into them.
    ``routes`` lists the factors each partner block needs, as delta-encoded indices into the ids in
    ascending order. The ``keys`` argument has one row per id, with the ``ID_COLUMNS`` and the
    columns to pass through to the factor table.
    """
    raw_ids, partners, ratings = (
        block_ratings[name].to_numpy() for name in ("id", "partner", "rating")
    )
    ids, id_indices, counts = np.unique(
        raw_ids, return_inverse=True, return_counts=True
    )
    block_prefixes = (partners % n_blocks) << 32
    bounds = np.arange(n_blocks + 1) << 32
    incoming, partner_indices = np.unique(
        block_prefixes + partners, return_inverse=True
    )
    route_keys = np.sort(block_prefixes + id_indices)
    by_count = counts.argsort(kind="stable")
    outgoing = route_keys[np.diff(route_keys, prepend=-1) > 0]
    row_indices = by_count.argsort().astype(np.int32)
    routes = np.split(outgoing % (1 << 32), outgoing.searchsorted(bounds[1:-1]))
    deltas = (np.diff(route, prepend=0).astype(np.int32) for route in routes)
    order = np.lexsort(
        (ratings, (row_indices[id_indices].astype(np.int64) << 32) + partners)
    )
    keys = keys.sort_by("id")
    shard = keys["share"].to_numpy()
    is_sharded = keys["n_shares"].to_numpy() > 1
    sharded_rows = row_indices[is_sharded].tolist()
    first_ids = (ids - shard)[is_sharded].tolist()
    output_keys = keys.drop_columns(["block", *ID_COLUMNS]).append_column(
        "row", pa.array(row_indices)
    )
    return {
        "ids": ids[by_count].astype(np.int32),
        "counts": counts[by_count].astype(np.int32),
        "places": pack_array(partner_indices[order].astype(np.int32)),
        "ratings": _downcast_ratings(ratings)[order],
        "edges": incoming.searchsorted(bounds),
        "routes": {
            dst_block: pack_array(route)
            for dst_block, route in enumerate(deltas)
            if len(route)
        },
        "shares": dict(zip(sharded_rows, first_ids, strict=True)),
        "keys": _to_bytes(output_keys.filter(shard == 0), "zstd"),
    }


def start(items: Iterator[tuple], rank: int) -> Iterator[tuple]:
    """Initialise a block's unit vectors from its layout followed by indexed batches of normal samples."""
    for block_id, layout in items:
        batches = sorted(batch for _, batch in items)
        samples = np.frombuffer(
            b"".join(data for _, data in batches), np.float32
        ).reshape(-1, rank)
        factors = samples[layout["ids"].argsort().argsort()]
        yield block_id, _build_solved_block(
            layout, factors * (1 / np.linalg.norm(factors, axis=1)[:, None])
        )


def solve_block(
    items: Iterator[tuple], reg: float, nonnegative: bool
) -> Iterator[tuple]:
    """Solve for a block's factors, given its layout followed by its partners' factor messages."""
    for block_id, layout in items:
        examples = unpack_array(layout["places"]), layout["ratings"], layout["counts"]
        factors = solve_sorted(
            _assemble_partner_factors(layout, items), *examples, reg, nonnegative
        )
        yield block_id, _build_solved_block(layout, factors)


def sum_shares(items: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each hot-key shard's ``x x'`` and ``x y`` sums, count and id, keyed by ``first_id``."""
    for _, layout in items:
        partner_factors = _assemble_partner_factors(layout, items)
        ends = layout["counts"].cumsum()
        partner_indices = unpack_array(layout["places"])
        for row, first_id in layout["shares"].items():
            span = slice(ends[row] - layout["counts"][row], ends[row])
            x = np.column_stack(
                [partner_factors[partner_indices[span]], layout["ratings"][span]]
            )
            x = x.astype(np.float64)
            yield first_id, (x[:, :-1].T @ x, len(x), [int(layout["ids"][row])])


def overwrite(items: Iterator[tuple]) -> Iterator[tuple]:
    """Overwrite factors by id, given a solved block followed by its updates."""
    for block_id, solved in items:
        factors = unpack_array(solved["vectors"])
        for _, (updated_id, vector) in items:
            factors[solved["ids"] == updated_id] = vector
        yield block_id, solved | {"vectors": pack_array(factors)}


def parcels(item: tuple[int, dict], receivers: range) -> Iterator[tuple]:
    """Yield one message for each of the ``receivers`` that needs factors from a solved block."""
    src_block, solved = item
    by_id = unpack_array(solved["vectors"]).take(solved["ids"].argsort(), axis=0)
    for dst_block, deltas in solved["routes"].items():
        if dst_block in receivers:
            yield dst_block, (
                src_block,
                pack_array(by_id.take(unpack_array(deltas).cumsum(), axis=0)),
            )


def pack_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's ``block``, ``id`` and ``draws`` rows into one binary row per block."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        ids = batch["id"].to_numpy()
        samples = batch["draws"].flatten().to_numpy().reshape(len(batch), -1)
        for block_id in np.unique(block_ids):
            mask = block_ids == block_id
            record = {
                "block": [block_id],
                "lot": ids[mask][:1],
                "draws": [samples[mask].tobytes()],
            }
            yield pa.record_batch(record)


def pack_vectors(items: Iterator[tuple]) -> Iterator[tuple[bytes]]:
    """Serialize keys and ``factors`` as Arrow IPC batches, given a layout followed by its solved block."""
    for _, layout in items:
        [(_, solved)] = items
        block_factors = unpack_array(solved["vectors"])
        for batch in (
            pa.ipc.open_stream(layout["keys"]).read_all().to_batches(IDS_PER_BATCH)
        ):
            vectors = block_factors.take(batch["row"].to_numpy(), axis=0)
            offsets = np.arange(len(batch) + 1) * vectors.shape[1]
            factors = pa.ListArray.from_arrays(offsets, vectors.ravel())
            yield (
                _to_bytes(
                    pa.table(batch)
                    .drop_columns("row")
                    .append_column("factors", factors)
                ),
            )


def unpack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the Arrow IPC batches produced by ``pack_vectors``."""
    for batch in batches:
        for payload in batch["lot"]:
            yield from pa.ipc.open_stream(payload.as_py())


def _downcast_ratings(ratings: np.ndarray) -> np.ndarray:
    """Downcast the ratings to int8 if the conversion is lossless."""
    as_int8 = np.nan_to_num(ratings).clip(-128, 127).astype(np.int8)
    return as_int8 if np.array_equal(as_int8, ratings) else ratings


def _to_bytes(table: pa.Table, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _build_solved_block(layout: dict, factors: np.ndarray) -> dict:
    return {
        "ids": layout["ids"],
        "routes": layout["routes"],
        "vectors": pack_array(factors),
    }


def _assemble_partner_factors(layout: dict, items: Iterator[tuple]) -> np.ndarray:
    offsets, partner_factors = layout["edges"], None
    for _, (src_block, packed) in items:
        factors = unpack_array(packed)
        if partner_factors is None:
            partner_factors = np.empty((offsets[-1], factors.shape[1]), np.float32)
        partner_factors[offsets[src_block] : offsets[src_block + 1]] = factors
    return partner_factors
