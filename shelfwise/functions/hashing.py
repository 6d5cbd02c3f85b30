"""MD5-based hashes, so that splits and ids are reproducible across systems."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

N_BUCKETS = 10_000
N_ITEM_IDS = 100_000_000


def _md5_prefix_to_long(text: Column, n_digits: int) -> Column:
    return conv(substring(md5(text), 1, n_digits), 16, 10).cast("bigint")


def split_bucket(salt: str, *keys: str) -> Column:
    """Hash the salt and key columns to a deterministic bucket from 0 to 9999."""
    salted_key = concat_ws(":", lit(salt), *keys)
    return (_md5_prefix_to_long(salted_key, 8) % N_BUCKETS).cast("int")


def hashed_item_id(code: Column) -> Column:
    """Hash a string code to an integer id without a lookup table. Collisions are possible."""
    return (_md5_prefix_to_long(code, 15) % N_ITEM_IDS).cast("int")
