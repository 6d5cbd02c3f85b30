"""Feature and target column definitions for the tabular models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from shelfwise.session import choose_partition_count

# A forest of 100 trees caches about 550 bytes for each row, and a task reads its rows as one block.
ROWS_PER_TASK = 400_000

_COPIES_PER_BATCH = 1_000


@dataclass(frozen=True)
class FeatureSet:
    """Column names of the unordered categorical features, numeric features and target."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    target: str

    @classmethod
    def from_json(cls, data: dict) -> "FeatureSet":
        """Rebuild a feature set from ``dataclasses.asdict`` output after a JSON round trip."""
        return cls(tuple(data["categorical"]), tuple(data["numeric"]), data["target"])

    @property
    def inputs(self) -> list[str]:
        """The columns required for scoring."""
        return [*self.categorical, *self.numeric]

    @property
    def columns(self) -> list[str]:
        """The columns required for training."""
        return [*self.inputs, self.target]


RATING_FEATURES = FeatureSet(
    categorical=("author", "title", "publisher", "city", "state"),
    numeric=("year", "age"),
    target="rating",
)
INCOME_FEATURES = FeatureSet(
    categorical=("gender", "race"),
    numeric=("age", "education_years"),
    target="income",
)


def explode_counts(counts: DataFrame, n_rows: int) -> DataFrame:
    """Repeat each distinct row ``count`` times with a ``copy`` index, giving ``n_rows`` in total.

    Rows are partitioned and sorted by value, so seeded fits are reproducible regardless of input
    partitioning. Heavily duplicated rows are distributed across partitions in batches.
    """
    value_cols = counts.drop("count").columns
    count = col("count")
    batch_starts = sequence(lit(0), count - 1, lit(_COPIES_PER_BATCH))
    batches = counts.withColumn("copy", explode(batch_starts))
    n_partitions = choose_partition_count(
        counts.sparkSession, n_rows, least=5_000, most=ROWS_PER_TASK
    )
    partitioned = batches.repartition(
        n_partitions, *value_cols, "copy"
    ).sortWithinPartitions(*value_cols, "copy")
    batch_end = least(col("copy") + _COPIES_PER_BATCH, count) - 1
    return partitioned.select(
        *value_cols, explode(sequence("copy", batch_end)).alias("copy")
    )
