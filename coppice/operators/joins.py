"""A salted join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, salting the join key to handle skew.

    Each key's rows are hashed into up to ``NUM_SALT_BUCKETS`` buckets by their ``spread_by`` columns. Lookup rows
    are replicated only for the salts in use, so rare keys add no overhead.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_lookup = salted.select(*key, "_salt").distinct().join(table, list(key))
    return salted.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")
