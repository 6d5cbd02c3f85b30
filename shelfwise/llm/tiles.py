"""Compare rows pairwise within each cell, in bounded-size tasks, without materializing the pairs.

An oversized cell is hash-partitioned into blocks, and each pair of blocks (a tile) is processed
independently. Every pair of rows in a cell is compared in exactly one tile, whatever the cell size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    nvl2,
    pmod,
    sequence,
    struct,
    when,
)

from shelfwise.operators.joins import join_lookup
from shelfwise.session import shuffle_partitions
from shelfwise.sources.scratch import materialize

# Takes a tile's rows and the index ranges of its two blocks (equal for a single-block tile).
Comparison = Callable[[pa.RecordBatch, range, range], pa.RecordBatch | None]


def compare_in_cells(
    df: DataFrame,
    cell_cols: Sequence[str],
    node_col: str,
    compare: Comparison,
    schema: str,
    block_size: int,
    clique_col: str | None = None,
) -> DataFrame:
    """Apply ``compare`` to each tile and return the results. ``node_col`` must be unique per cell.

    Rows with the same non-null ``clique_col`` value need not be compared. The largest clique of an
    oversized cell gets dedicated blocks, which are paired only with the blocks of the other rows.
    """
    clique = col(clique_col) if clique_col else lit(None).cast("int")
    oversized_cells = materialize(
        _find_oversized_cells(df, cell_cols, clique, block_size)
    )
    n_mixed = col("n_mixed")
    n_pure = col("n_pure")
    in_largest = clique == col("largest")
    node_hash = F.hash(node_col)
    block = when(in_largest, n_mixed + pmod(node_hash, n_pure)).otherwise(
        pmod(node_hash, n_mixed)
    )
    n_partners = when(in_largest, n_mixed).otherwise(n_mixed + n_pure)
    replicated = (
        join_lookup(df, oversized_cells, cell_cols, "left")
        .fillna({"n_mixed": 1, "n_pure": 0})
        .filter(n_mixed > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    )
    tile_cols = [*cell_cols, "low_block", "high_block"]
    tiled = replicated.select(
        *df.columns,
        least("block", "partner").alias("low_block"),
        greatest("block", "partner").alias("high_block"),
        (col("block") > col("partner")).alias("in_high_block"),
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_groups(batches, tile_cols):
            n_rows = len(tile)
            n_high = tile["in_high_block"].true_count
            low = range(n_rows - n_high)
            high = range(n_rows - n_high, n_rows)
            if tile["low_block"][0] == tile["high_block"][0]:
                high = low
            if n_rows > 1 and low and high and (result := compare(tile, low, high)):
                yield result

    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
    partitioned = tiled.repartition(shuffle_partitions(df.sparkSession), *tile_cols)
    return partitioned.sortWithinPartitions(*tile_cols, "in_high_block").mapInArrow(
        compare_tiles, schema
    )


class UnionFind:
    """Union-find over the rows of a tile, which reduces their edges to fewer than one per row."""

    def __init__(self, n_rows: int):
        self.roots = np.arange(n_rows)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets containing rows ``a[i]`` and ``b[i]`` for every ``i``."""
        while (is_disjoint := self.roots[a] != self.roots[b]).any():
            a = self.roots[a[is_disjoint]]
            b = self.roots[b[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _find_oversized_cells(
    df: DataFrame, cell_cols: Sequence[str], clique: Column, block_size: int
) -> DataFrame:
    """Return the cells larger than one block, with their ``largest`` clique and block counts."""
    clique_counts = df.groupBy(*cell_cols, clique.alias("largest")).count()
    clique_size = nvl2("largest", "count", lit(0)).alias("size")
    cell_stats = clique_counts.groupBy(*cell_cols).agg(
        F.sum("count").alias("n_rows"),
        F.max(struct(clique_size, "largest")).alias("clique"),
    )
    return cell_stats.filter(col("n_rows") > block_size).select(
        *cell_cols,
        "clique.largest",
        ceil(col("clique.size") / block_size).cast("int").alias("n_pure"),
        ceil((col("n_rows") - col("clique.size")) / block_size)
        .cast("int")
        .alias("n_mixed"),
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield groups of consecutive rows with equal keys. Much cheaper than grouping in Spark."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = reduce(
            pc.or_, (pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys)
        )
        starts = [0, *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist()]
        yield from (rows[start:stop] for start, stop in pairwise(starts))
        pending = rows[starts[-1] :]
    if pending:
        yield pending
