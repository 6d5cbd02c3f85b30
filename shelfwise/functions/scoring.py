"""Column expressions for predictions and error metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, avg, col, lit, sqrt, zip_with


def dot(left: str, right: str) -> Column:
    """Compute the dot product of equal-length array columns, summing in order as doubles.

    Unrolling the sum would make the generated code of the upstream join too large for the JVM to
    compile, and the whole stage would be interpreted.
    """
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def squared_error(actual: str = "rating", predicted: str = "prediction") -> Column:
    """Return the squared difference between two columns."""
    difference = col(actual).cast("double") - col(predicted)
    return difference * difference


def rmse(actual: str = "rating", predicted: str = "prediction") -> Column:
    """Return the root mean squared error as an aggregate expression; null if there are no rows."""
    return sqrt(avg(squared_error(actual, predicted)))
