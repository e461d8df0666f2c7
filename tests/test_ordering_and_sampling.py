import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coppice.operators import ordering, sampling
from coppice.queries import inputs, preparation
from tests.support import physical_plan, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """A DataFrame of 6,000 rows, a third of which are duplicates of a single row."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    return spark.range(6000).select(
        key.alias("key"), F.nullif(key % 4, F.lit(2)).alias("kind")
    )


def test_running_totals_match_window_function(spark):
    df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, NULL, id % 5) AS g", "hash(id) AS place", "id % 7 AS amount"
    )
    window = Window.partitionBy("g")
    expected_df = df.select(
        "*", F.sum("amount").over(window.orderBy("place")), F.sum("amount").over(window)
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rows(
            ordering.add_running_totals(df, ["g"], ["place"], ["amount"])
        ) == rows(expected_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_get_latest_rows_treats_null_as_oldest_and_preserves_null_values(spark):
    df = spark.sql(
        "FROM VALUES (1, NULL, 9, 'a'), (1, 5, 1, 'b'), (1, 5, 2, NULL), (2, NULL, 3, 'c') t(k, at, id, v)"
    )
    assert rows(ordering.get_latest_rows(df, ["k"], ["at", "id"])) == [
        (1, 5, 2, None),
        (2, None, 3, "c"),
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = ordering.top_n_per_group(skewed, ["kind"], [F.desc("key")], 2)
    assert rows(top_df.filter("kind = 1")) == [(5989, 1, 2), (5993, 1, 1)]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_preview_avoids_a_full_sort(skewed):
    preview_df = ordering.preview(skewed, 3, ["key"])
    assert rows(preview_df) == [(-1, -1)] * 3
    assert "TakeOrdered" in physical_plan(preview_df)


def test_duplicates_are_numbered_consecutively_across_chunks(skewed, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 70)
    numbered_rows = (
        sampling.number_duplicates(skewed)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    duplicates = [row for row in numbered_rows if row.key == -1]
    assert len(numbered_rows) == 6000
    assert sorted(row.copy_no for row in duplicates) == list(range(1, 2001))
    assert len({row.task for row in duplicates}) > 1


def test_keyed_split_keeps_duplicates_together_regardless_of_partitioning(skewed):
    assignments = rows(
        sampling.split_rows(skewed, ["key"], sampling.FIT_VALIDATION_TEST_WEIGHTS)
    )
    assert assignments == rows(
        sampling.split_rows(
            skewed.repartition(5), ["key"], sampling.FIT_VALIDATION_TEST_WEIGHTS
        )
    )
    split_sizes = Counter(split for *_, split in set(assignments))
    assert (len(assignments), split_sizes.total()) == (6000, 4001)
    for split, fraction in sampling.FIT_VALIDATION_TEST_WEIGHTS.items():
        assert abs(split_sizes[split] - fraction * 4001) < 2 * math.sqrt(4001)


def test_splitting_cells_preserves_all_rows(spark, odd_tables):
    assignments = rows(preparation.split_rows(spark, odd_tables))
    assert [row[:2] for row in assignments] == rows(
        inputs.cells(spark, odd_tables).select("cell_id", "cover_type")
    )
    assert len(set(assignments)) == len({cell_id for cell_id, *_ in assignments})
    assert {split for *_, split in assignments} == set(
        sampling.FIT_VALIDATION_TEST_WEIGHTS
    )


def test_standard_splits_share_a_seed_dependent_test_set(skewed):
    def get_test_rows(weights, seed):
        return rows(
            sampling.split_rows(skewed, ["key"], weights, seed).filter("split = 'test'")
        )

    assert get_test_rows(sampling.TRAIN_TEST_WEIGHTS, 1) == get_test_rows(
        sampling.FIT_VALIDATION_TEST_WEIGHTS, 1
    )
    assert get_test_rows(sampling.TRAIN_TEST_WEIGHTS, 1) != get_test_rows(
        sampling.TRAIN_TEST_WEIGHTS, 2
    )


def test_unkeyed_split_assigns_duplicates_independently(skewed):
    assignments = rows(sampling.split_rows(skewed, weights={"a": 3, "b": 1}))
    assert assignments == rows(
        sampling.split_rows(skewed.repartition(5), weights={"a": 3, "b": 1})
    )
    assert abs(assignments.count((-1, -1, "b")) - 500) < 2 * math.sqrt(2000)


@pytest.mark.parametrize("key", [["key"], None])
def test_sample_has_exact_size_and_is_uniform_and_deterministic(skewed, key):
    sample = rows(sampling.sample_rows(skewed, 900, key))
    assert len(sample) == 900
    assert Counter(sample) <= Counter(rows(skewed))
    assert abs(sample.count((-1, -1)) - 300) < 2 * math.sqrt(900)
    assert sample == rows(sampling.sample_rows(skewed.repartition(5), 900, key))


def test_samples_are_nested_and_oversized_sample_returns_all_rows(skewed):
    samples = rows(sampling.draw_nested_samples(skewed, [0, 10, 200, 9999], ["key"]))
    samples_by_size = {
        size: Counter(row[1:] for row in samples if row[0] == size)
        for size in (0, 10, 200, 9999)
    }
    assert [sample.total() for sample in samples_by_size.values()] == [0, 10, 200, 6000]
    assert (
        samples_by_size[10]
        <= samples_by_size[200]
        <= samples_by_size[9999]
        == Counter(rows(skewed))
    )


def test_rejects_zero_split_weight_and_negative_sample_size(skewed):
    with pytest.raises(ValueError):
        sampling.split_rows(skewed, ["key"], {"a": 1, "b": 0})
    with pytest.raises(ValueError):
        sampling.sample_rows(skewed, -1)
