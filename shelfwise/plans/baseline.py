"""Jobs for the baselines used to benchmark rating models."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.scoring import squared_error
from shelfwise.models import baseline
from shelfwise.operators.metrics import summarize_book_errors
from shelfwise.operators.splits import get_train_test
from shelfwise.plans.inputs import read_split_ratings, usable_ratings


def book_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's mean rating, which serves as the baseline model."""
    return baseline.book_means(usable_ratings(spark, data_dir))


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out rating with its book's training mean and add the squared error."""
    train, test = get_train_test(read_split_ratings(spark, data_dir))
    return baseline.predict_book_mean(train, test).withColumn(
        "squared_error", squared_error()
    )


def baseline_error_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-book holdout MSE of the mean-rating baseline."""
    return baseline.book_mean_errors(read_split_ratings(spark, data_dir)).dropna(
        subset="mse"
    )


def baseline_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the holdout error of the mean-rating baseline."""
    return summarize_book_errors(
        baseline.book_mean_errors(read_split_ratings(spark, data_dir))
    )


def user_book_offset_baseline(
    spark: SparkSession, data_dir: str, *, n_passes: int = 10, shrinkage: float = 0.1
) -> DataFrame:
    """Predict every held-out rating from user and book biases, including cold-start cases."""
    train, test = get_train_test(read_split_ratings(spark, data_dir))
    return baseline.OffsetModel.fit(train, n_passes, shrinkage).predict(test)
