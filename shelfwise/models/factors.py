"""Matrix factorisation by alternating least squares (ALS), using the original user and book keys.

The solver needs 32-bit ids and processes all ratings of an id in one task. ``RatingMatrix`` maps
keys to collision-free ids and salts hot keys across several ids, each holding a random shard of the
key's ratings. Regularisation is per rating, so every shard poses the same problem as the full key,
up to sampling noise. The last iteration is then recomputed where needed: each hot book gets one
vector from all its ratings, and both its raters and all hot users are solved against the final book
factors. Every user's vector is therefore the exact optimum for the saved book factors.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfwise.functions.scoring import dot
from shelfwise.models.alternation import AlsState, RatingBlocks, plan_waves
from shelfwise.models.least_squares import FactorSettings, fold_in
from shelfwise.operators.factor_search import top_unread
from shelfwise.operators.joins import (
    HotKeys,
    distinct_keys,
    join_lookup,
    join_lookups,
    with_row_hash,
)
from shelfwise.operators.ordering import number_rows, union_all
from shelfwise.operators.ratings import RATING_KEY
from shelfwise.session import (
    estimated_bytes,
    choose_partition_count,
    release_finished_shuffles,
    run_concurrently,
)
from shelfwise.sources import files
from shelfwise.sources.scratch import (
    discard,
    materialize,
    materialize_and_release,
    scratch_scope,
)

RATINGS_PER_ID = 100_000
MAX_IDS = 2**31

# The solver's overhead is quadratic in the block count. Beyond _MANY_BLOCKS, increase the block size
# up to the per-task limit before adding more blocks.
_RATINGS_PER_BLOCK = 1_000_000
_MANY_BLOCKS = 1_024
_MAX_RATINGS_PER_BLOCK = 20_000_000
_MAX_CONCURRENT_FITS = 8
# Every user slice scans all books, so cap the count at _MAX_SLICES and grow the slices instead.
_BYTES_PER_SLICE = 128 << 20
_MAX_SLICES = 4
_SETTINGS_FILE = "settings.json"

FINAL_SETTINGS = FactorSettings()


@dataclass(frozen=True)
class FactorModel:
    """User and book latent factors. Each table has its key, ``n_ratings`` and ``factors``."""

    settings: FactorSettings
    users: DataFrame
    books: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = FINAL_SETTINGS
    ) -> "FactorModel":
        """Fit a model on ``user_id``, ``isbn`` and ``rating``, which must all be non-null."""
        with scratch_scope(ratings.sparkSession) as keep:
            matrix = RatingMatrix(ratings)
            # Training reads only the rating blocks, so ``cells`` is no longer needed.
            discard(matrix.cells)
            model = matrix.factorize(settings)
            keep(model.users, model.books)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        """Read a model written by ``save``."""
        metadata = files.read_json(spark, files.child(folder, _SETTINGS_FILE))
        users, books = (
            spark.read.schema(metadata[side]).parquet(files.child(folder, side))
            for side in ("users", "books")
        )
        return cls(FactorSettings(**metadata["settings"]), users, books)

    def save(self, folder: str) -> None:
        """Write the factors, with their original keys, and the settings to a new folder."""
        spark = self.users.sparkSession
        sides = {"users": self.users, "books": self.books}
        writes = [
            partial(sides[side].write.parquet, files.child(folder, side))
            for side in sides
        ]
        run_concurrently(spark, writes)
        schemas = {side: df.schema.toDDL() for side, df in sides.items()}
        metadata = {"settings": asdict(self.settings), **schemas}
        files.write_json(spark, files.child(folder, _SETTINGS_FILE), metadata)

    def predict(self, pairs: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Add the unclipped dot product as ``prediction``; unknown users and books are dropped."""
        lookups = [
            (self.users.select("user_id", col("factors").alias("_user")), "user_id"),
            (self.books.select("isbn", col("factors").alias("_book")), "isbn"),
        ]
        joined = join_lookups(pairs, lookups, hot_keys=hot_keys)
        return joined.select(*pairs.columns, dot("_user", "_book").alias("prediction"))

    def in_slices(
        self, transform: Callable[["FactorModel", Column], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to one hash slice of users at a time and union the materialized results.

        ``transform`` receives the model restricted to the slice and the ``user_id`` predicate that
        selects it. Its scratch tables and shuffle files are released before the next slice starts.
        """
        n_slices = min(estimated_bytes(self.users) // _BYTES_PER_SLICE + 1, _MAX_SLICES)
        results = []
        for i in range(n_slices):
            in_slice = pmod(xxhash64(col("user_id").cast("string")), lit(n_slices)) == i
            with scratch_scope(self.users.sparkSession) as keep:
                slice_model = replace(self, users=self.users.filter(in_slice))
                results.append(
                    materialize_and_release(transform(slice_model, in_slice))
                )
                keep(results[-1])
        return union_all(results)

    def knows(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_known`` and ``book_known`` flags for keys that are present in the model."""
        lookups = [
            (self.users.select("user_id", lit(True).alias("user_known")), "user_id"),
            (self.books.select("isbn", lit(True).alias("book_known")), "isbn"),
        ]
        return join_lookups(pairs, lookups, "left").fillna(
            False, ["user_known", "book_known"]
        )

    def extended(self, ratings: DataFrame) -> "FactorModel":
        """Return a model that folds in new users of known books and new books of known users.

        ``ratings`` must come from ``knows``. Each new vector is solved against the other side's
        existing factors, which are left unchanged.
        """

        def fold_in_new_keys(
            key: str, df: DataFrame, partners: DataFrame, join_key: str
        ) -> DataFrame:
            counts = df.groupBy(key).agg(count("*").alias("n_ratings"))
            joined = join_lookups(
                df, [(counts, key), (partners.drop("n_ratings"), join_key)]
            )
            return materialize_and_release(
                fold_in(joined, key, self.settings, RATINGS_PER_ID)
            )

        users = fold_in_new_keys(
            "user_id", ratings.filter("book_known > user_known"), self.books, "isbn"
        )
        books = fold_in_new_keys(
            "isbn", ratings.filter("user_known > book_known"), self.users, "user_id"
        )
        return FactorModel(
            self.settings, self.users.union(users), self.books.union(books)
        )

    def recommend(
        self,
        catalogue: DataFrame,
        reads: DataFrame,
        k: int,
        target_users: DataFrame | None = None,
        exact_share: float = 1.0,
    ) -> DataFrame:
        """Return the top ``k`` unread catalogue books per target user (default: all known users).

        The result has ``user_id``, ``rank``, ``isbn``, ``score`` and the catalogue's other columns.
        Users unknown to the model get no rows. For ``exact_share`` see ``top_unread``.
        """
        users = self.users
        if target_users is not None:
            target_users = distinct_keys(target_users, "user_id")
            # Materialize both joins, because the search reads their results several times.
            users = materialize_and_release(
                users.join(target_users, "user_id", "left_semi")
            )
            reads = join_lookup(
                reads.select(*RATING_KEY), target_users, "user_id", "left_semi"
            )
            reads = materialize_and_release(reads)
        books = self.books.join(catalogue.select("isbn"), "isbn", "left_semi")
        top_k = top_unread(users, books, reads, k, exact_share)
        detail_cols = [name for name in catalogue.columns if name != "isbn"]
        return join_lookup(top_k, catalogue, "isbn").select(
            *top_k.columns, *detail_cols
        )


class RatingMatrix:
    """Ratings indexed by dense solver ids, materialized once for reuse across fits.

    ``cells`` holds them in the columns ``user``, ``item`` and ``rating``.
    """

    def __init__(self, ratings: DataFrame):
        self._spark = ratings.sparkSession
        self._users, self._books = run_concurrently(
            self._spark, [partial(_SolverIds, ratings, key) for key in RATING_KEY]
        )
        self.n_ratings = self._users.n_ratings
        n_blocks = choose_partition_count(
            self._spark, self.n_ratings, least=5_000, most=_RATINGS_PER_BLOCK
        )
        min_blocks = ceil(self.n_ratings / _MAX_RATINGS_PER_BLOCK)
        n_blocks = max(min(n_blocks, _MANY_BLOCKS), min_blocks)
        with scratch_scope(self._spark) as keep:
            self.cells = self._renumbered(ratings.select(*RATING_KEY, "rating"))
            keep(self.cells)
        self._release_preparation()
        by_book = self.cells.select("item", "user", "rating")
        views = [(self._users, self.cells), (self._books, by_book)]
        self.waves = plan_waves(self._spark, n_blocks)
        self._sides = run_concurrently(
            self._spark, [partial(ids.side, df, self.waves) for ids, df in views]
        )
        self._release_preparation()

    def fits_at_once(self) -> int:
        """Return how many fits can run concurrently on a budget of one full block per core."""
        capacity = self._spark.sparkContext.defaultParallelism * _RATINGS_PER_BLOCK
        return max(1, min(_MAX_CONCURRENT_FITS, capacity // max(self.n_ratings, 1)))

    def factorize(self, settings: FactorSettings) -> FactorModel:
        """Fit a model with the given settings."""
        return next(self.stages(settings, [settings.iterations]))()

    def stages(
        self, settings: FactorSettings, iterations: Iterable[int]
    ) -> Iterator[Callable[[], FactorModel]]:
        """Run a single fit, pausing at each of the given iteration counts in ascending order.

        Each pause yields a callable that materializes and returns the current model.
        """
        state = None
        for n in sorted(iterations):
            stage_settings = replace(settings, iterations=n)
            if self.n_ratings:
                state = state or AlsState(*self._sides, self.n_ratings, stage_settings)
                state.advance_to(n)
            yield partial(self._model, state, stage_settings)

    def _renumbered(self, df: DataFrame) -> DataFrame:
        """Replace the keys with solver ids and materialize the result.

        For large inputs, only one of the two joins has shuffle files on disk at a time.
        """
        users = self._users
        books = self._books
        is_large = self.n_ratings > _RATINGS_PER_BLOCK
        if users.has_hot_keys or books.has_hot_keys:
            df = with_row_hash(df).withColumnRenamed("_draw", "draw")
        hot_keys = HotKeys(df, RATING_KEY)
        df = books.renumber(df, "item", hot_keys)
        if is_large:
            df = materialize_and_release(df if users.has_hot_keys else df.drop("draw"))
        df = users.renumber(df, "user", hot_keys)
        indexed = df.select("user", "item", col("rating").cast("float"))
        return materialize_and_release(indexed) if is_large else materialize(indexed)

    def _release_preparation(self) -> None:
        if self.n_ratings > _RATINGS_PER_BLOCK:
            release_finished_shuffles(self._spark)

    def _model(self, state: AlsState | None, settings: FactorSettings) -> FactorModel:
        if state is None:
            return FactorModel(settings, self._users.unsolved(), self._books.unsolved())
        return FactorModel(state.settings, *state.vectors())


class _SolverIds:
    """Dense ids for one side of the matrix, in key order. A hot key gets several consecutive ids."""

    def __init__(self, ratings: DataFrame, key: str):
        self._key = key
        shards = (
            ratings.groupBy(key)
            .agg(count("*").alias("n_ratings"))
            .withColumn("n_shares", F.ceil(col("n_ratings") / RATINGS_PER_ID))
            .withColumn("share", explode(sequence(lit(0), col("n_shares") - 1)))
        )
        self._ids = number_rows(shards, [key, "share"], "id")
        is_first = col("share") == 0
        n_ids, n_keys, n_ratings = self._ids.agg(
            count("*"), count_if(is_first), F.sum(when(is_first, col("n_ratings")))
        ).first()
        if n_ids > MAX_IDS:
            raise ValueError(
                f"{key} needs {n_ids} ids, but the solver takes at most {MAX_IDS}; "
                "fit a model per country or catalogue"
            )
        self._n_ids = n_ids
        self.n_ratings = n_ratings or 0
        self.has_hot_keys = n_ids > n_keys

    def renumber(self, ratings: DataFrame, id_col: str, hot_keys: HotKeys) -> DataFrame:
        """Replace the key with a solver id, salting hot keys by the integer column ``draw``."""
        first_ids = self._ids.filter(col("share") == 0).select(
            self._key, "id", "n_shares"
        )
        salt = pmod("draw", "n_shares") if self.has_hot_keys else 0
        joined = join_lookup(ratings, first_ids, self._key, hot_keys=hot_keys)
        return joined.select(
            *ratings.drop(self._key).columns, (col("id") + salt).alias(id_col)
        )

    def side(self, df: DataFrame, waves: list[range]) -> RatingBlocks:
        """Build this side's rating blocks from (id, partner id, rating) rows."""
        return RatingBlocks(
            df.toDF("id", "partner", "rating"), self._ids, self._n_ids, waves
        )

    def unsolved(self) -> DataFrame:
        """Return this side's empty factor table, for a model fitted on no ratings."""
        factors = array().cast("array<float>").alias("factors")
        return materialize(self._ids.select(self._key, "n_ratings", factors))
