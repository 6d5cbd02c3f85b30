"""Read and write CSV folders with lossless round trips.

Files are UTF-8 with a header, and embedded quotes are escaped by doubling. Null is written as an
empty field and the empty string as ``""``, so no value has to be reserved as a null marker.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader then drops when it is next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder of CSV files."""
    frame.write.options(maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header or row does not match the schema."""
    # By default the reader also treats "" as null. Setting nullValue to a sentinel that appears
    # in no file ensures that only unquoted empty fields are read as null.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(schema).options(
        nullValue=null_sentinel, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(
        folder, multiLine=True, enforceSchema=False, recursiveFileLookup=True
    )
