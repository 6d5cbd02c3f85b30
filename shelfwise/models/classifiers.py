"""Binary classifiers over a few numeric and low-cardinality categorical features.

Such data has many duplicate rows, so training first aggregates identical rows and uses the counts
as sample weights. The source table is scanned once, however many passes the solvers need. Models
that sample rows are the exception: they train on the expanded rows, because a weighted row would be
sampled as a single unit.
"""

from dataclasses import asdict, dataclass

from pyspark.ml import classification as ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lit, when

from shelfwise.models.features import FeatureSet, explode_counts
from shelfwise.operators.categories import aggregate_by_category, handle_unseen
from shelfwise.session import choose_partition_count
from shelfwise.sources import files
from shelfwise.sources.scratch import materialize, materialize_preserving_partitions

# Maps each classifier kind to its Spark estimator class, model class and default parameters.
CLASSIFIERS = {
    "logistic": (
        ml.LogisticRegression,
        ml.LogisticRegressionModel,
        {"regParam": 0.0, "maxIter": 200, "tol": 1e-7},
    ),
    "tree": (
        ml.DecisionTreeClassifier,
        ml.DecisionTreeClassificationModel,
        {"impurity": "gini", "maxDepth": 5, "seed": 1},
    ),
    "forest": (
        ml.RandomForestClassifier,
        ml.RandomForestClassificationModel,
        {"numTrees": 100, "impurity": "gini", "maxDepth": 5, "seed": 1},
    ),
    "boosted": (
        ml.GBTClassifier,
        ml.GBTClassificationModel,
        {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "seed": 1},
    ),
}

# Feature vectors are dense, so the total number of categories across all columns is capped.
MAX_CATEGORIES = 10_000

_DESCRIPTION_FILE = "classifier.json"


@dataclass(frozen=True)
class OneHotEncoder:
    """Holds each column's training categories and the top two target values, most frequent first."""

    features: FeatureSet
    values: dict[str, list[str]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSet, weight: str | None = None
    ) -> "OneHotEncoder":
        """Learn the categories, breaking frequency ties in code point order."""
        names = [*features.categorical, features.target]
        n_rows = F.sum(weight) if weight else count("*")
        counts = aggregate_by_category(train_df, names, n_rows.alias("n_rows"))
        sort_keys = [col("feature") == features.target, desc("n_rows"), "category"]
        rows = counts.orderBy(*sort_keys).take(MAX_CATEGORIES + 2)
        values = {
            name: [row.category for row in rows if row.feature == name]
            for name in names
        }
        if sum(len(values[name]) for name in features.categorical) > MAX_CATEGORIES:
            raise ValueError(
                f"{features.categorical} have too many values for dense vectors"
            )
        return cls(features, values | {features.target: values[features.target][:2]})

    @property
    def slots(self) -> list[tuple[str, str | None]]:
        """The (column, category) of each vector slot.

        Each column's last category is dropped, and numeric features come last.
        """
        indicators = [
            (name, value)
            for name in self.features.categorical
            for value in self.values[name][:-1]
        ]
        return [*indicators, *((name, None) for name in self.features.numeric)]

    def label(self) -> Column:
        """Return the ``label`` column: 0 for the most frequent training target, 1 for any other."""
        target = self.features.target
        return (~_text(target).isin(self.values[target][:1])).cast("int").alias("label")

    def encode(self, df: DataFrame, on_unseen: str = "skip") -> DataFrame:
        """Add the ``features`` array column, dropping rows with a null input.

        For categories unseen in training, ``on_unseen`` can ``skip`` the row or ``raise`` an error.
        """
        df = df.dropna(subset=self.features.inputs)
        for name in self.features.categorical:
            is_known = _text(name).isin(self.values[name])
            df = df.filter(
                when(~is_known, handle_unseen(name, on_unseen)).otherwise(True)
            )
        slots = [
            col(name) if value is None else _text(name) == value
            for name, value in self.slots
        ]
        return df.withColumn(
            "features", array(*(slot.cast("double") for slot in slots))
        )

    def encode_as_vectors(self, df: DataFrame, on_unseen: str = "skip") -> DataFrame:
        """Like ``encode``, but with ``features`` as a Spark ML vector."""
        return self.encode(df, on_unseen).withColumn(
            "features", array_to_vector("features")
        )


@dataclass(frozen=True)
class Classifier:
    """An encoder and its model. ``model`` is ``None`` unless the training data had both labels."""

    kind: str
    encoder: OneHotEncoder
    model: ml.ProbabilisticClassificationModel | None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Read a classifier written by ``save``."""
        metadata = files.read_json(spark, files.child(folder, _DESCRIPTION_FILE))
        encoder = OneHotEncoder(
            FeatureSet.from_json(metadata["features"]), metadata["values"]
        )
        model_class = CLASSIFIERS[metadata["kind"]][1]
        model = (
            model_class.load(files.child(folder, "model"))
            if metadata["fitted"]
            else None
        )
        return cls(metadata["kind"], encoder, model)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the encoder and the model together to a new folder."""
        fitted = self.model is not None
        if fitted:
            self.model.save(files.child(folder, "model"))
        metadata = {"kind": self.kind, "fitted": fitted, **asdict(self.encoder)}
        files.write_json(spark, files.child(folder, _DESCRIPTION_FILE), metadata)

    def score(self, df: DataFrame, on_unseen: str = "skip") -> DataFrame:
        """Add the ``probability`` of label 1, the ``prediction`` and the model's ``raw_score``.

        Supports streaming DataFrames. For a single tree the raw score is a leaf's count, not a
        rate, so rank by probability. For ``on_unseen`` see ``OneHotEncoder.encode``.
        """
        encoded = self.encoder.encode_as_vectors(df, on_unseen)
        probability = raw_score = lit(0.0)
        if self.model is not None:
            encoded = self.model.transform(encoded)
            probability = vector_to_array("probability")[1]
            raw_score = vector_to_array("rawPrediction")[1]
        scored = encoded.select(
            *df.columns, raw_score.alias("raw_score"), probability.alias("probability")
        )
        return scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))


class ClassificationData:
    """Distinct training rows with their counts, materialized once for reuse across fits."""

    def __init__(self, train_df: DataFrame, features: FeatureSet):
        non_null_df = train_df.dropna(subset=features.columns)
        self._counts = materialize(non_null_df.groupBy(*features.columns).count())
        self._n_distinct, n_rows = self._counts.agg(count("*"), F.sum("count")).first()
        self.n_rows = n_rows or 0
        self.encoder = OneHotEncoder.fit(self._counts, features, weight="count")

    def fit(self, kind: str, **settings: object) -> Classifier:
        """Fit the Spark estimator in ``CLASSIFIERS[kind]``; ``settings`` override its defaults."""
        estimator_class, _, defaults = CLASSIFIERS[kind]
        if len(self.encoder.values[self.encoder.features.target]) < 2:
            return Classifier(kind, self.encoder, None)
        estimator = estimator_class(**(defaults | settings))
        if kind == "forest" or settings.get("subsamplingRate", 1) < 1:
            train_df = self._encoded(explode_counts(self._counts, self.n_rows))
        else:
            train_df = self._encoded(self._in_fixed_order(), "count")
            estimator.setWeightCol("count")
        return Classifier(kind, self.encoder, estimator.fit(train_df))

    def _in_fixed_order(self) -> DataFrame:
        spark = self._counts.sparkSession
        columns = self.encoder.features.columns
        n_partitions = choose_partition_count(
            spark, self._n_distinct, least=50_000, most=1_000_000
        )
        return self._counts.repartition(n_partitions, *columns).sortWithinPartitions(
            *columns
        )

    def _encoded(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        encoded = self.encoder.encode_as_vectors(df)
        return materialize_preserving_partitions(
            encoded.select("features", self.encoder.label(), *extra_cols)
        )


def _text(name: str) -> Column:
    return col(name).cast("string")
