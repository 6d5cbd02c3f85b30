"""Block-partitioned alternating least squares (ALS) with low peak shuffle disk usage.

Ratings are partitioned once by user block and once by book block, and are never reshuffled. Each
half-iteration shuffles one side's factors to the blocks that need them, replicating each vector
several times. When blocks outnumber cores, they are therefore processed in waves: a wave's factors
are checkpointed and its shuffle files released before the next begins. A single-wave fit
checkpoints only the book factors. In both cases, factors can be extracted after any iteration and
training resumed. Initialisation matches ``pyspark.ml.recommendation.ALS``, and so do the resulting
factors, up to rounding.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from math import ceil
from operator import add

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfwise.models import blocks
from shelfwise.models.blocks import build_block_layout, overwrite
from shelfwise.models.least_squares import FactorSettings
from shelfwise.models.normal_equations import solve
from shelfwise.sources.scratch import checkpoint, discard, materialize_in_turn

# Target number of ratings processed between checkpoints; small fits take several iterations.
RATINGS_PER_CHECKPOINT = 2_000_000
_MAX_STRIDE = 10
# Every wave scans all of the other side's factors, so cap the wave count and grow the waves instead.
MAX_WAVES = 4

Waves = list[RDD]
"""One side's blocks, with one RDD per wave and one block per partition."""


def plan_waves(spark: SparkSession, n_blocks: int) -> list[range]:
    """Return each wave's block ids. All waves but the last divide evenly across the cores."""
    n_cores = spark.sparkContext.defaultParallelism
    wave_size = n_cores * ceil(n_blocks / n_cores / MAX_WAVES)
    return [
        range(n_blocks)[start : start + wave_size]
        for start in range(0, n_blocks, wave_size)
    ]


class RatingBlocks:
    """Ratings partitioned into blocks by the ``n_ids`` dense ids of one side (users or books).

    ``ratings`` has ``id``, ``partner`` and ``rating``. ``ids`` has one row per ``id``, with its
    shard index ``share`` and its key's shard count ``n_shares``. Its other columns are passed
    through to the factor table.
    """

    def __init__(
        self, ratings: DataFrame, ids: DataFrame, n_ids: int, waves: list[range]
    ):
        self.spark = ratings.sparkSession
        self._n_ids = n_ids
        self._waves = waves
        self._n_blocks = n_blocks = waves[-1].stop
        self._key_schema = ids.drop(*blocks.ID_COLUMNS).schema.toDDL()
        self.has_shares = not ids.filter(col("share") > 0).isEmpty()

        def build_layout_row(
            key: tuple, block_ratings: pa.Table, block_keys: pa.Table
        ) -> pa.Table:
            layout = pickle.dumps(
                build_block_layout(block_ratings, block_keys, n_blocks)
            )
            return pa.table({"block": [key[0].as_py()], "layout": [layout]})

        bucketed = [
            df.withColumn("block", col("id") % n_blocks) for df in (ratings, ids)
        ]
        self._layouts: Waves = []
        for wave in waves:
            in_wave = col("block").between(wave[0], wave[-1])
            grouped_ratings, grouped_ids = (
                df.filter(in_wave).groupBy("block") for df in bucketed
            )
            cogrouped = grouped_ratings.cogroup(grouped_ids)
            packed = cogrouped.applyInArrow(
                build_layout_row, "block long, layout binary"
            ).rdd
            # Checkpoint the shuffle output as is, so layouts can be unioned with factor messages
            # without an extra pass in Python.
            layouts = packed.mapValues(pickle.loads).partitionBy(len(wave))
            self._layouts.append(checkpoint(self.spark, layouts))
            packed.cleanShuffleDependencies(blocking=True)

    def random(self, rank: int, seed: int) -> Waves:
        """Initialise factors as random unit vectors, drawn in id order from a seeded RNG per block."""
        jvm = self.spark._jvm
        block_size = ceil(self._n_ids / self._n_blocks)
        base_seed = jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextLong()

        def build_when_clause(partition: int, block: int) -> str:
            # Subtract the partition index because ``randn`` adds it to the seed.
            block_seed = (
                jvm.scala.util.hashing.package.byteswap64(base_seed ^ block) - partition
            )
            vector = (
                f"transform(sequence(1, {rank}), place -> float(randn({block_seed}L)))"
            )
            return f"WHEN {block} THEN {vector}"

        def generate_samples(wave: range) -> RDD:
            cases = " ".join(build_when_clause(*indices) for indices in enumerate(wave))
            samples = (
                self.spark.range(
                    wave.start * block_size, wave.stop * block_size, 1, len(wave)
                )
                .selectExpr(f"id div {block_size} AS block", "id")
                .filter(col("block") < self._n_ids)
                .withColumn("draws", expr(f"CASE block {cases} END"))
            )
            packed = samples.mapInArrow(
                blocks.pack_draws, "block long, lot long, draws binary"
            )
            return packed.rdd.map(lambda row: (row[0], row[1:]))

        inputs = self._beside_layouts([generate_samples(wave) for wave in self._waves])
        return self.work(inputs, partial(blocks.start, rank=rank))[0]

    def receive(self, partner_factors: Waves) -> Waves:
        """Return each block's layout, followed by the factors it needs from the other side."""
        senders = self._together(partner_factors)
        return self._beside_layouts(
            [
                senders.flatMap(partial(blocks.parcels, receivers=wave))
                for wave in self._waves
            ]
        )

    def work(self, inputs: Waves, *steps: Callable, keep: bool = False) -> list[Waves]:
        """Apply each step to the input blocks. A single wave stays lazy unless ``keep`` is set.

        Otherwise, checkpoint the waves sequentially and release each one's upstream shuffles.
        """
        results = [
            [wave.mapPartitions(step, True) for wave in inputs] for step in steps
        ]
        if keep or len(inputs) > 1:
            for wave, *outputs in zip(inputs, *results, strict=True):
                for output in outputs:
                    checkpoint(self.spark, output)
                wave.cleanShuffleDependencies(blocking=True)
        return results

    def merge_shares(
        self, solved: Waves, partial_sums: Waves, settings: FactorSettings
    ) -> Waves:
        """Solve each hot key over its combined ratings and assign the vector to all its shards."""
        n_blocks = self._n_blocks
        reg = settings.reg
        nonnegative = settings.nonnegative

        def compute_updates(total: tuple, wave: range) -> list[tuple]:
            sums, count, ids = total
            means = sums[None] / count
            [vector] = solve(means[:, :, :-1], means[:, :, -1:], reg, nonnegative)
            return [
                (id_ % n_blocks, (id_, vector)) for id_ in ids if id_ % n_blocks in wave
            ]

        def apply_updates(factors: RDD, wave: range) -> RDD:
            updates = totals.flatMap(partial(compute_updates, wave=wave)).partitionBy(
                len(wave)
            )
            return factors.union(updates).mapPartitions(overwrite, True)

        # Drop the block partitioner, because the sums are reduced by key rather than by block.
        shard_sums = self._together(partial_sums).mapPartitions(iter)
        n_partitions = len(self._waves[0])
        totals = shard_sums.reduceByKey(
            lambda a, b: tuple(map(add, a, b)), n_partitions
        ).values()
        return list(map(apply_updates, solved, self._waves))

    def table(self, solved: Waves, to_release: Waves) -> DataFrame:
        """Materialize solved blocks as a table with one row per key and ``factors`` as the last column.

        After each wave is written, the matching wave of ``to_release``, if any, is released.
        """
        schema = f"{self._key_schema}, factors array<float>"

        def iter_wave_tables() -> Iterator[DataFrame]:
            for i, combined in enumerate(map(RDD.union, self._layouts, solved)):
                batches = combined.mapPartitions(blocks.pack_vectors)
                packed = self.spark.createDataFrame(batches, "lot binary")
                yield packed.mapInArrow(blocks.unpack_vectors, schema)
                _release_blocks(to_release[i : i + 1])

        return materialize_in_turn(self.spark, iter_wave_tables(), schema)

    def _beside_layouts(self, by_block: Waves) -> Waves:
        # A union of co-partitioned RDDs concatenates their corresponding partitions.
        return [
            layouts.union(items.partitionBy(len(wave)))
            for layouts, items, wave in zip(
                self._layouts, by_block, self._waves, strict=True
            )
        ]

    def _together(self, waves: Waves) -> RDD:
        return waves[0] if len(waves) == 1 else self.spark.sparkContext.union(waves)


class AlsState:
    """The state of a resumable ALS fit. ``settings.iterations`` counts the completed iterations."""

    def __init__(
        self,
        users: RatingBlocks,
        books: RatingBlocks,
        n_ratings: int,
        settings: FactorSettings,
    ):
        self._users, self._books = users, books
        self._stride = min(ceil(RATINGS_PER_CHECKPOINT / n_ratings), _MAX_STRIDE)
        self.settings = replace(settings, iterations=1)
        self._stored = users.random(settings.rank, settings.seed)
        self._solve_in_turn([books])
        self.advance_to(settings.iterations)

    def advance_to(self, iterations: int) -> None:
        """Continue training until a total of ``iterations`` iterations have completed."""
        for completed in range(self.settings.iterations, iterations, self._stride):
            n = min(self._stride, iterations - completed)
            self._solve_in_turn([self._users, self._books] * n)
            self.settings = replace(self.settings, iterations=completed + n)

    def vectors(self) -> tuple[DataFrame, DataFrame]:
        """Return the user and book ``factors`` tables."""
        users = self._users
        books = self._books
        book_factors = self._stored
        solver = self._best()
        merged_books: Waves = []
        if books.has_shares:
            [user_factors] = users.work(users.receive(book_factors), solver)
            [sums] = books.work(books.receive(user_factors), blocks.sum_shares)
            pending = books.merge_shares(book_factors, sums, self.settings)
            book_factors = merged_books = books.work(pending, iter, keep=True)[0]
            _release_blocks(user_factors, sums)
        steps = [solver, blocks.sum_shares] if users.has_shares else [solver]
        solved, *sums = users.work(users.receive(book_factors), *steps)
        merged_users = (
            users.merge_shares(solved, *sums, self.settings) if users.has_shares else []
        )
        tables = users.table(merged_users or solved, solved), books.table(
            book_factors, merged_books
        )
        _release_blocks(merged_users, *sums)
        return tables

    def _solve_in_turn(self, sides: list[RatingBlocks]) -> None:
        """Solve each side against the previous one. Only the last side's factors stay on disk."""
        factors = self._stored
        for step, side in enumerate(sides, 1):
            [factors] = side.work(
                side.receive(factors), self._best(), keep=step == len(sides)
            )
            if factors[0].isCheckpointed():
                _release_blocks(self._stored)
                self._stored = factors

    def _best(self) -> Callable:
        reg = self.settings.reg
        nonnegative = self.settings.nonnegative
        return partial(blocks.solve_block, reg=reg, nonnegative=nonnegative)


def _release_blocks(*finished: Waves) -> None:
    """Delete each finished wave's checkpoint, or its shuffle files if it is not checkpointed."""
    for wave in {wave for waves in finished for wave in waves}:
        if wave.isCheckpointed():
            discard(wave)
        else:
            wave.cleanShuffleDependencies(blocking=True)
