"""Find each user's top-k unread books by dot product, without scoring every user-book pair.

A score is the product of the two vectors' norms and their cosine similarity. All users are scored
against a small head block of the highest-norm books, which gives the final result for nearly all of
them (the idea of LEMP: Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).

The remaining books are clustered into cones around a few axes, sorted by norm within each cone and
split into blocks (the ``shelf`` column). A user's angle to a cone bounds the cosine, which gives
the minimum norm a book in it needs to enter the top k. Users are scored, in batches of bounded
size, only against the blocks that contain such books.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    cos,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from shelfwise.operators.directions import angles_to_axes, fit_axes
from shelfwise.operators.joins import (
    distinct_keys,
    join_lookup,
    join_lookups,
    semi_join,
)
from shelfwise.operators.ordering import number_rows, union_all, top_k_per_group
from shelfwise.operators.ratings import RATING_KEY
from shelfwise.operators.shelf_scoring import TOP_K_TYPE, top_k_unread_in_block
from shelfwise.session import run_concurrently, create_local_df
from shelfwise.sources.scratch import materialize, materialize_and_release

HEAD_BLOCK_SIZE = 1_024
BOOK_BLOCK_SIZE = 4_096
USERS_PER_TASK = 20_000

_RESULT_SCHEMA = "user_id bigint, rank int, isbn string, score double"
# Widen the bounds slightly so that rounding errors never prune a block.
_TOLERANCE_FACTOR = 1 + 1e-9
_ANGLE_TOLERANCE = 1e-6
_NORM_BANDS = 256
_NARROWING_PASSES = 3
_DEPTH_STEPS = 100


def top_unread(
    users: DataFrame,
    books: DataFrame,
    reads: DataFrame,
    k: int,
    exact_share: float = 1.0,
) -> DataFrame:
    """Return ``user_id``, ``rank``, ``isbn`` and ``score`` for each user's top ``k`` unread books.

    ``users`` and ``books`` contain their key and ``factors``; ``reads`` holds the pairs to exclude.
    Ties are broken by ascending isbn.

    At least ``exact_share`` of the returned rows are guaranteed to match an exhaustive search.
    Below 1, the few users who would need to scan the most blocks keep their head block results.
    Scores are exact dot products either way.
    """
    if k < 1 or not 0 <= exact_share <= 1:
        raise ValueError("k must be positive and exact_share between 0 and 1")
    reads = reads.select(*RATING_KEY)
    books = materialize_and_release(
        books.select("isbn", "factors", _factor_norm().alias("length"))
    )
    frequent_norms = (
        books.groupBy("length").count().filter(col("count") > HEAD_BLOCK_SIZE // 4)
    )
    if frequent_norms.isEmpty():
        return _search_top_k(users, books, reads, k, exact_share)

    # Books with the same sole rater and rating get identical vectors. These duplicates would fill
    # the blocks, yet only the first k can be recommended to a user who has read none of those k.
    tied_books = materialize(semi_join(books, frequent_norms, "length"))
    first_k_isbns = materialize(
        top_k_per_group(tied_books, "factors", ["isbn"], k).select("isbn")
    )
    retained_books = books.join(
        tied_books.join(first_k_isbns, "isbn", "left_anti"), "isbn", "left_anti"
    )
    full_search_users = materialize(
        distinct_keys(semi_join(reads, first_k_isbns, "isbn"), "user_id")
    )
    searches = [
        partial(
            _search_top_k,
            users.join(full_search_users, "user_id", how),
            candidates,
            reads,
            k,
            exact_share,
        )
        for how, candidates in (("left_anti", retained_books), ("left_semi", books))
    ]
    return union_all(run_concurrently(users.sparkSession, searches))


def _search_top_k(
    users: DataFrame, books: DataFrame, reads: DataFrame, k: int, exact_share: float
) -> DataFrame:
    top_by_norm = (
        books.orderBy(*_descending_norm_order()).limit(HEAD_BLOCK_SIZE + 1).toArrow()
    )
    if top_by_norm.num_rows == 0:
        return create_local_df(users.sparkSession, [], _RESULT_SCHEMA)

    rankings = _search_head_block(users, top_by_norm[:HEAD_BLOCK_SIZE], reads, k)
    if top_by_norm.num_rows <= HEAD_BLOCK_SIZE:
        return _explode_rankings(
            materialize_and_release(rankings.select("user_id", "picks"))
        )

    max_tail_norm = top_by_norm["length"][-1].as_py()
    can_improve = col("length_needed") <= max_tail_norm
    rankings = materialize_and_release(
        rankings.withColumn("factors", when(can_improve, col("factors")))
    )
    needs_deep_search = _deep_search_filter(rankings, max_tail_norm, k, exact_share)
    if needs_deep_search is None:
        return _explode_rankings(rankings)

    head_isbns = users.sparkSession.createDataFrame(
        top_by_norm[:HEAD_BLOCK_SIZE].select(["isbn"])
    )
    tail_books = books.join(broadcast(head_isbns), "isbn", "left_anti")
    axes = fit_axes(books, ceil((books.count() - HEAD_BLOCK_SIZE) / BOOK_BLOCK_SIZE))
    actions = [
        partial(materialize, rankings.filter(needs_deep_search)),
        partial(_assign_book_blocks, tail_books, axes),
    ]
    pending_users, book_blocks = run_concurrently(users.sparkSession, actions)
    user_block_pairs = materialize_and_release(
        _find_candidate_blocks(pending_users, book_blocks, axes, max_tail_norm)
    )
    tail_rankings = _search_candidate_blocks(
        pending_users, user_block_pairs, book_blocks, reads, k
    )
    candidates = tail_rankings.union(
        pending_users.select(tail_rankings.columns)
    ).select("user_id", inline("picks"))
    top_k = top_k_per_group(candidates, "user_id", [desc("score"), "isbn"], k)
    return _explode_rankings(rankings.filter(~needs_deep_search)).unionByName(
        materialize_and_release(top_k)
    )


def _factor_norm() -> Column:
    sum_of_squares = aggregate(
        "factors", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return sqrt(sum_of_squares)


def _descending_norm_order() -> list[Column]:
    return [desc("length"), asc("isbn")]


def _min_required_norm(k: int) -> Column:
    """Return the norm below which a book cannot enter a user's top ``k``, even on a tie."""
    kth_score = get("picks", k - 1)["score"]
    return greatest(try_divide(kth_score, _factor_norm() * _TOLERANCE_FACTOR), lit(0.0))


def _explode_rankings(rankings: DataFrame) -> DataFrame:
    exploded = rankings.select("user_id", posexplode("picks").alias("place", "pick"))
    return exploded.select(
        "user_id", (col("place") + 1).alias("rank"), "pick.isbn", "pick.score"
    )


def _search_head_block(
    users: DataFrame, head_block: pa.Table, reads: DataFrame, k: int
) -> DataFrame:
    """Return each user's ``factors``, head block top ``k`` (``picks``) and ``length_needed``."""
    isbns = users.sparkSession.createDataFrame(head_block.select(["isbn"]))
    read_isbns = (
        reads.join(broadcast(isbns), "isbn", "left_semi")
        .groupBy("user_id")
        .agg(collect_set("isbn").alias("read"))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = top_k_unread_in_block(pa.table(batch), head_block, k)
            yield batch.drop_columns("read").append_column("picks", top_k)

    users_with_reads = users.select("user_id", "factors").join(
        read_isbns, "user_id", "left"
    )
    schema = f"{users_with_reads.drop('read').schema.toDDL()}, picks {TOP_K_TYPE}"
    return users_with_reads.mapInArrow(score_batches, schema).withColumn(
        "length_needed", _min_required_norm(k)
    )


def _assign_book_blocks(books: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add the nearest axis (``cone``), the ``angle`` to it, and the block ID (``shelf``)."""
    angle = array_min("angles")
    clustered = books.withColumn("angles", angles_to_axes(axes)).select(
        *books.columns,
        angle.alias("angle"),
        (array_position("angles", angle) - 1).alias("cone"),
    )
    numbered = number_rows(clustered, ["cone", *_descending_norm_order()], "position")
    return numbered.withColumn("shelf", (col("position") / BOOK_BLOCK_SIZE).cast("int"))


def _deep_search_filter(
    rankings: DataFrame, max_tail_norm: float, k: int, exact_share: float
) -> Column | None:
    """Return a filter for the users to search beyond the head block, or ``None`` if there are none.

    Selects users whose results could improve, skipping the deepest searches as far as
    ``exact_share`` allows. Users with fewer than ``k`` results are never skipped.
    """
    norm_gap = 1 - coalesce(try_divide("length_needed", lit(max_tail_norm)), lit(0.0))
    # Depth 0 marks searches that cannot be skipped; null means no further search is needed.
    depth = when(size("picks") < k, 0).when(
        col("length_needed") <= max_tail_norm, 1 + floor(norm_gap * _DEPTH_STEPS)
    )
    rows_by_depth = dict(rankings.groupBy(depth).agg(F.sum(size("picks"))).collect())
    skip_budget = (1 - exact_share) * sum(rows_by_depth.values())
    for max_depth in sorted(rows_by_depth.keys() - {None}, reverse=True):
        skip_budget -= rows_by_depth[max_depth]
        if max_depth == 0 or skip_budget < 0:
            return coalesce(depth <= max_depth, lit(False))
    return None


def _find_candidate_blocks(
    users: DataFrame, book_blocks: DataFrame, axes: np.ndarray, max_norm: float
) -> DataFrame:
    """Pair each ``user_id`` with every block (``shelf``) that could contain a top-k book."""

    def to_band(norm: Column) -> Column:
        ratio = least(try_divide(norm, lit(max_norm)), lit(2.0))
        return floor(ratio * _NORM_BANDS).alias("band")

    # Per cone and norm band, find the block range and maximum angle of books in or above the band.
    aggregates = [
        F.min("first").alias("first"),
        *(F.max(c).alias(c) for c in ("last", "angle")),
    ]
    band_bounds = (
        book_blocks.withColumns({"first": col("shelf"), "last": col("shelf")})
        .groupBy("cone", to_band(col("length")))
        .agg(*aggregates)
        .withColumn("band", _explode_range(col("band") + 1))
        .groupBy("cone", "band")
        .agg(*aggregates)
    )
    band_bounds = materialize(band_bounds)
    cones = band_bounds.filter("band = 0").select("cone", "angle")
    axis_angle = posexplode(angles_to_axes(axes)).alias("cone", "aim")
    user_angles = users.select("user_id", "length_needed", axis_angle)
    max_cosine = cos(greatest(col("aim") - col("angle") - _ANGLE_TOLERANCE, lit(0.0)))
    required_norm = col("length_needed") / greatest(max_cosine, lit(_ANGLE_TOLERANCE))
    # Both broadcast tables are bounded in size by the number of axes and bands.
    ranges = user_angles.join(broadcast(cones), "cone")
    # Pruning low-norm books narrows a cone, which in turn raises the required norm.
    for _ in range(_NARROWING_PASSES):
        ranges = ranges.select(*user_angles.columns, to_band(required_norm))
        ranges = ranges.join(broadcast(band_bounds), ["cone", "band"])
    block_id = explode(sequence("first", "last")).alias("shelf")
    return ranges.select("user_id", block_id).distinct()


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _search_candidate_blocks(
    users: DataFrame,
    user_block_pairs: DataFrame,
    book_blocks: DataFrame,
    reads: DataFrame,
    k: int,
) -> DataFrame:
    """Return ``user_id`` and the top ``k`` (``picks``) for each user-block pair.

    A block's users are split into batches, each cogrouped with a replica of the block in one task.
    """
    batch_counts = user_block_pairs.groupBy("shelf").agg(
        F.ceil(F.count("*") / USERS_PER_TASK).alias("n_lots")
    )
    replicated_blocks = book_blocks.join(batch_counts, "shelf").select(
        "isbn", "factors", "shelf", _explode_range(col("n_lots")).alias("lot")
    )
    lookups = [
        (users.select("user_id"), "user_id"),
        (book_blocks.select("isbn", "shelf"), "isbn"),
    ]
    read_isbns = (
        join_lookups(reads, lookups)
        .groupBy("user_id", "shelf")
        .agg(collect_set("isbn").alias("read"))
    )
    user_block_pairs = (
        join_lookup(user_block_pairs, batch_counts, "shelf")
        .join(read_isbns, ["user_id", "shelf"], "left")
        .join(users.select("user_id", "factors"), "user_id")
        .withColumn("lot", pmod(xxhash64("user_id"), "n_lots"))
    )

    def score_block(user_batch: pa.Table, block: pa.Table) -> pa.Table:
        return user_batch.select(["user_id"]).append_column(
            "picks", top_k_unread_in_block(user_batch, block, k)
        )

    schema = f"{users.select('user_id').schema.toDDL()}, picks {TOP_K_TYPE}"
    return (
        user_block_pairs.groupBy("shelf", "lot")
        .cogroup(replicated_blocks.groupBy("shelf", "lot"))
        .applyInArrow(score_block, schema)
    )
