"""Deterministic splitting and sampling, independent of row order and partitioning."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.draws import DEFAULT_SEED, uniform
from coppice.functions.values import quoted
from coppice.sources.workspace import materialize

TRAIN_TEST_WEIGHTS = {"train": 0.9, "test": 0.1}

# Selects the same test rows as TRAIN_TEST_WEIGHTS, and holds out 10% of the training rows for tuning.
FIT_VALIDATION_TEST_WEIGHTS = {"fit": 0.81, "validation": 0.09, "test": 0.1}

ROW_HASH = "_row_tag"

COPIES_PER_CHUNK = 50_000
MAX_BROADCAST_KEYS = 1_000_000


def split_rows(
    df: DataFrame,
    key: Sequence[str] | None = None,
    weights: Mapping = TRAIN_TEST_WEIGHTS,
    seed: int = DEFAULT_SEED,
    output: str = "split",
) -> DataFrame:
    """Add a column that assigns each row to a split, with probabilities proportional to ``weights``.

    Rows with the same key go to the same split, with no shuffle. Without a key, every row is assigned
    independently, including duplicates, which takes one shuffle to number them.
    """
    if len(weights) < 2 or min(weights.values()) <= 0:
        raise ValueError(
            "A split needs at least two parts, each with a positive weight."
        )
    if key is None:
        numbered_df = number_duplicates(df)
        return split_rows(
            numbered_df,
            [quoted(name) for name in numbered_df.columns],
            weights,
            seed,
            output,
        ).drop("copy_no")
    random_value = uniform(key, seed, output) * sum(weights.values())
    *leading_splits, last_split = weights
    cases = [
        F.when(random_value < bound, F.lit(split))
        for split, bound in zip(leading_splits, accumulate(weights.values()))
    ]
    return df.withColumn(output, F.coalesce(*cases, F.lit(last_split)))


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, a 1-based sequence number within each set of duplicates, making every row unique.

    Duplicates are counted with map-side aggregation and then exploded back into rows. To avoid skew,
    heavily duplicated rows are exploded in chunks that are repartitioned across the cluster.
    """
    columns = [quoted(name) for name in df.columns]
    copy_count = F.col("_copies")
    chunk_start = F.col("_first")
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    single_chunk_df = counts_df.filter(copy_count <= COPIES_PER_CHUNK).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    multi_chunk_df = (
        counts_df.filter(copy_count > COPIES_PER_CHUNK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), copy_count, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_first")
    )
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + (COPIES_PER_CHUNK - 1), copy_count)
    )
    return single_chunk_df.union(multi_chunk_df).select(
        *columns, F.explode(copy_numbers).alias("copy_no")
    )


def add_row_hash(df: DataFrame) -> DataFrame:
    """Add ``ROW_HASH`` if missing: a hash of the row's values and copy number, so duplicates hash differently."""
    if ROW_HASH in df.columns:
        return df
    return (
        number_duplicates(df)
        .withColumn(ROW_HASH, F.expr("xxhash64(*)"))
        .drop("copy_no")
    )


def deduplicate_hashed_rows(hashed_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``add_row_hash`` without a shuffle, and drop the hash column.

    The columns before ``ROW_HASH`` must be exactly those that were hashed, unchanged and in the same order.
    """
    hashed_columns = map(quoted, hashed_df.columns[: hashed_df.columns.index(ROW_HASH)])
    return hashed_df.filter(
        F.col(ROW_HASH) == F.xxhash64(*hashed_columns, F.lit(1).cast("bigint"))
    ).drop(ROW_HASH)


def sample_rows(
    df: DataFrame, n: int, key: Sequence[str] | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer."""
    return draw_nested_samples(df, [n], key, seed).drop("sample_size")


def draw_nested_samples(
    df: DataFrame,
    sizes: Sequence[int],
    key: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a uniform sample of each exact size, labelled by ``sample_size``. Each is a subset of the larger ones.

    Duplicates are sampled as separate rows. ``key`` must uniquely identify a row apart from exact duplicates.
    When it is given, sampling shuffles only the keys, and full rows are fetched only for the sampled keys.
    """
    if not sizes or min(sizes) < 0:
        raise ValueError("Give at least one sample size, and none that is negative.")
    key_columns = list(key) if key else [quoted(name) for name in df.columns]
    join_key = F.struct(*key_columns).alias("_key")
    row_ids_df = number_duplicates(df.select(*key_columns)).select(join_key, "copy_no")
    samples_df = _sample_exact_sizes(
        row_ids_df, df.count(), sorted(set(sizes)), seed
    ).select("_key", "sample_size")

    sampled_keys_df = (
        samples_df.filter(F.col("sample_size") == max(sizes)).select("_key").distinct()
    )
    if key and max(sizes) <= MAX_BROADCAST_KEYS:
        sampled_keys_df = F.broadcast(sampled_keys_df)
    sampled_rows_df = (
        df.select("*", join_key).join(sampled_keys_df, "_key", "left_semi").distinct()
    )
    return samples_df.join(sampled_rows_df, "_key").drop("_key", "_place")


def _sample_exact_sizes(
    row_ids_df: DataFrame, row_count: int, sizes: Sequence[int], seed: int
) -> DataFrame:
    """For each ``sample_size``, take exactly that many rows from the start of a shared random ordering.

    Only rows whose random value is below a threshold are materialized. The threshold has a margin of six
    standard deviations, and is doubled in the rare case that too few rows pass. Those rows are counted in about
    ``sqrt(size)`` buckets by random value, so only the bucket containing a sample's cutoff needs sorting.
    """
    max_size = max(sizes)
    randomized_df = row_ids_df.withColumn(
        "_draw", uniform(row_ids_df.columns, seed, "sample")
    )
    threshold = (max_size + 6 * math.sqrt(max_size) + 20) / max(row_count, 1)
    while True:
        bucket = F.floor(F.col("_draw") / threshold * math.isqrt(max_size))
        candidates_df = materialize(
            randomized_df.filter(F.col("_draw") < threshold).withColumn(
                "_band", bucket
            ),
            "sample-shortlist",
        )
        bucket_counts = sorted(candidates_df.groupBy("_band").count().collect())
        if threshold >= 1 or sum(count for _, count in bucket_counts) >= max_size:
            break
        threshold *= 2

    def take_sample(remaining: int) -> DataFrame:
        for bucket_id, count in bucket_counts:
            if remaining < count:
                boundary_df = (
                    candidates_df.filter(F.col("_band") == bucket_id)
                    .orderBy("_draw", *row_ids_df.columns)
                    .limit(remaining)
                )
                return candidates_df.filter(F.col("_band") < bucket_id).union(
                    boundary_df
                )
            remaining -= count
        return candidates_df

    return reduce(
        DataFrame.union,
        (take_sample(size).withColumn("sample_size", F.lit(size)) for size in sizes),
    )
