"""Encode categorical columns of any cardinality.

``StringIndexer`` keeps its labels in one process and sends them with every task, which fails for
titles or cities. Here a vocabulary is a table with one row per ``feature`` and ``category``, and
encoding is a join. Rows with an out-of-vocabulary category are dropped.

Input is a ``Star`` in which every fact has matching dimension rows, as after ``Star.matched``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    create_map,
    desc,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from shelfwise.operators.joins import join_lookups
from shelfwise.operators.ordering import number_rows, union_all
from shelfwise.operators.profiling import compute_named_aggregates
from shelfwise.operators.star import Star
from shelfwise.sources.scratch import materialize


def aggregate_by_category(
    df: DataFrame, features: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by each feature's non-null values, cast to strings, in a single pass."""
    feature_structs = [
        struct(lit(name).alias("feature"), col(name).cast("string").alias("category"))
        for name in features
    ]
    unpivoted = df.select("*", inline(array(*feature_structs))).dropna(
        subset="category"
    )
    return unpivoted.groupBy("feature", "category").agg(*aggregates)


def sum_by_category(
    star: Star, features: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum fact measures per ``feature`` and ``category``, pre-aggregating by dimension key."""
    facts = star.facts.withColumns(measures)
    sums = [F.sum(name).alias(name) for name in measures]
    dimension_sums = [
        facts.groupBy(key).agg(*sums).join(table, key).drop(key)
        for key, table in star.dimensions.items()
    ]
    return union_all(
        aggregate_by_category(table, table_features, *sums)
        for table in (facts, *dimension_sums)
        if (table_features := _features_in_table(table, features))
    )


def index_categories(train: Star, features: Sequence[str]) -> DataFrame:
    """Build the vocabulary with ``category_index`` ordered by descending ``n_rows``, then label."""
    counts = sum_by_category(train, features, n_rows=lit(1))
    numbered = number_rows(counts, ["feature", desc("n_rows"), "category"], "_position")
    offsets = _aggregate_per_feature(numbered, features, F.min("_position"))
    offset_map = create_map(*(lit(item) for entry in offsets.items() for item in entry))
    index = col("_position") - offset_map[col("feature")]
    return numbered.select(*counts.columns, index.cast("int").alias("category_index"))


def join_category_codes(
    star: Star,
    vocabulary: DataFrame,
    features: Sequence[str],
    code_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join the star and add ``<feature>_code`` per feature from the vocabulary's ``code_col``.

    The dimensions' original feature columns are dropped. With ``how="left"``, a row with an unseen
    category is kept with a null code.
    """

    def add_codes(table: DataFrame, table_features: Sequence[str]) -> DataFrame:
        lookups = []
        for name in table_features:
            lookup = vocabulary.filter(col("feature") == name).select(
                col("category").try_cast(table.schema[name].dataType).alias(name),
                col(code_col).alias(f"{name}_code"),
            )
            lookups.append((lookup, name))
        return join_lookups(table, lookups, how)

    dimensions = {}
    for key, table in star.dimensions.items():
        table_features = _features_in_table(table.drop(key), features)
        dimensions[key] = add_codes(table, table_features).drop(*table_features)
    return Star(
        add_codes(star.facts, _features_in_table(star.facts, features)), dimensions
    ).joined()


def find_unseen_values(
    df: DataFrame, vocabulary: DataFrame, features: Sequence[str], group_col: str
) -> DataFrame:
    """Return each out-of-vocabulary ``feature`` and ``category`` per group, with ``n_rows``."""
    unpivoted = df.unpivot(group_col, list(features), "feature", "category").dropna(
        subset="category"
    )
    counts = unpivoted.groupBy(unpivoted.columns).agg(count("*").alias("n_rows"))
    unseen = join_lookups(counts, [(vocabulary, ["feature", "category"])], "left_anti")
    return unseen.select(counts.columns)


def handle_unseen(feature: str, on_unseen: str) -> Column:
    """Build the expression for an unseen category: false for ``skip``, an error for ``raise``."""
    if on_unseen not in ("skip", "raise"):
        raise ValueError(f"on_unseen must be 'skip' or 'raise', not {on_unseen!r}")
    message = format_string(
        "training never saw the %s '%s'", lit(feature), col(feature)
    )
    return lit(False) if on_unseen == "skip" else raise_error(message)


def sparse_one_hot(
    star: Star,
    vocabulary: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
) -> DataFrame:
    """Add a sparse feature vector as ``size``, non-zero indices (``slots``) and ``slot_values``.

    Each categorical feature is one-hot encoded against ``vocabulary``, dropping the last category.
    The numeric features follow, with one slot each.
    """
    n_categories = _aggregate_per_feature(vocabulary, categorical, count("*"))
    slots, values, size = [], [], 0
    for name in categorical:
        width = max(n_categories[name] - 1, 0)
        index = col(f"{name}_code")
        slots.append(when(index < width, index + size))
        values.append(when(index < width, 1.0))
        size += width
    for name in numeric:
        slots.append(when(col(name) != 0, size))
        values.append(when(col(name) != 0, col(name).cast("double")))
        size += 1
    return join_category_codes(star, vocabulary, categorical, "category_index").select(
        *star.facts.columns,
        lit(size).cast("int").alias("size"),
        array_compact(array(*slots)).alias("slots"),
        array_compact(array(*values)).alias("slot_values"),
    )


def count_unseen_categories(
    train: Star, test: Star, features: Sequence[str]
) -> DataFrame:
    """Count test rows with a category unseen in training, per feature and for ``any`` feature."""
    vocabulary = materialize(sum_by_category(train, features, n_rows=lit(1)))
    n_categories = _aggregate_per_feature(vocabulary, features, count("*"))
    n_categories["any"] = sum(n_categories.values())
    is_unseen = {name: col(f"{name}_code").isNull() for name in features}
    is_unseen["any"] = array_contains(array(*is_unseen.values()), True)
    aggregates = {
        name: {
            "n_categories": lit(n_categories[name]).cast("bigint"),
            "n_test": count("*"),
            "n_unseen": count_if(condition),
        }
        for name, condition in is_unseen.items()
    }
    encoded = join_category_codes(test, vocabulary, features, "n_rows", "left")
    return compute_named_aggregates(encoded, "feature", aggregates)


def _features_in_table(table: DataFrame, features: Sequence[str]) -> list[str]:
    return [name for name in features if name in table.columns]


def _aggregate_per_feature(
    vocabulary: DataFrame, features: Sequence[str], aggregate: Column
) -> dict[str, int]:
    by_feature = dict(vocabulary.groupBy("feature").agg(aggregate).collect())
    return {name: by_feature.get(name, 0) for name in features}
