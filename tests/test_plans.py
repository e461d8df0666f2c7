from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coppice.landcover import LABEL, RECORD_COLUMNS, sound_rows
from coppice.models import scoring
from coppice.models.settings import Settings
from coppice.models.trees import TreeModels
from coppice.plans import experiments, exploration, loading, mapping, study, upkeep
from coppice.queries import inputs, preparation
from coppice.sources.versions import latest_version
from tests.made_up import make_csv_line
from tests.support import rows

SMALL_GRID = (Settings(max_depth=1), Settings(max_depth=3))
SMALL_SEARCHES = [replace(plan, grid=SMALL_GRID) for plan in experiments.SEARCHES[:2]]


def _report(spark, output: str) -> str:
    return Path(latest_version(spark, output), "report.md").read_text()


def test_load_csv_is_idempotent_and_quarantines_invalid_lines_with_location(
    spark, delivery, output
):
    loading.load_csv(spark, delivery, output)
    loading.load_csv(spark, delivery, output)
    records_df, quarantined_df = loading.read_loaded(spark, output)
    assert rows(records_df.select("slope", LABEL)) == [
        (None, 9.0),
        (10, 1.0),
        (10, 1.0),
    ]
    assert rows(
        quarantined_df.select(
            F.right("source_file", F.lit(5)), "line_in_block", "kind", "line"
        )
    ) == [
        ("a.csv", 3, "blank", ""),
        ("a.csv", 4, "bad_value", make_csv_line(slope="steep")),
        ("b.csv", 2, "wrong_width", "1,2"),
    ]
    assert "left out 3 lines" in _report(spark, output)


def test_audit_csv_summarizes_each_file(spark, delivery, output):
    audit_df = loading.audit_csv(spark, delivery, output)
    assert rows(audit_df.drop("source_file")) == [
        (1, False, 4, 1, 0, 1, 2, 4),
        (55, True, 2, 0, 1, 0, 1, 2),
    ]


def test_explore_returns_chart_data_and_writes_report(spark, delivery, output):
    assert rows(exploration.explore(spark, delivery, output)) == [
        ("region", "Rawah", None, None, "Krummholz", 1),
        ("region", "Rawah", None, None, "Spruce/Fir", 2),
        ("soil", "Soil_Type1", None, None, "Spruce/Fir", 2),
        ("soil", "Soil_Type40", None, None, "Krummholz", 1),
        ("terrain", None, None, 10, "Krummholz", 1),
        ("terrain", None, 10, 10, "Spruce/Fir", 2),
    ]
    assert "| slope | int | True | 1 |" in _report(spark, output)
    sampled_df = exploration.explore(spark, delivery, output, sample_size=2)
    assert rows(sampled_df.groupBy("chart").sum("n")) == [
        ("region", 2),
        ("soil", 2),
        ("terrain", 2),
    ]


def test_validate_cells_splits_input_into_valid_and_quarantined_rows(
    spark, odd_tables, output
):
    cells_df = inputs.cells(spark, odd_tables)
    valid_df, quarantined_df = upkeep.validate_cells(cells_df, output)
    assert rows(valid_df.union(quarantined_df.drop("rules"))) == rows(cells_df)
    assert (
        sound_rows(valid_df).count() == valid_df.count() < sound_rows(cells_df).count()
    )


def test_incomplete_rows_are_quarantined_and_counted(spark, odd_tables, output):
    cells_df = inputs.cells(spark, odd_tables)
    incomplete_count = (
        cells_df.count() - upkeep.build_feature_vectors(cells_df, output).count()
    )
    assert (
        spark.read.parquet(f"{latest_version(spark, output)}/incomplete_rows").count()
        == incomplete_count
        > 0
    )
    assert f"Set aside {incomplete_count} rows" in _report(spark, output)


def test_incremental_merge_matches_single_batch_and_recovers_from_failure(
    spark, odd_tables, output
):
    cells_df = inputs.cells(spark, odd_tables)
    readings_df = inputs.read_readings(spark, odd_tables)
    first_merge_rows = rows(
        upkeep.merge_readings(cells_df, readings_df.where("reading_id > 80"), output)
    )

    failing_df = readings_df.withColumn(
        "slope", F.when(F.col("reading_id") == 7, F.raise_error("stop")).otherwise(1)
    )
    with pytest.raises(Exception, match="stop"):
        upkeep.merge_readings(upkeep.read_merged(spark, output), failing_df, output)
    assert rows(upkeep.read_merged(spark, output)) == first_merge_rows

    upkeep.merge_readings(
        upkeep.read_merged(spark, output), readings_df.where("reading_id < 100"), output
    )
    assert rows(upkeep.read_merged(spark, output)) == rows(
        upkeep.apply_readings(cells_df, readings_df)
    )


def test_sampling_returns_all_rows_when_table_is_smaller_than_sample_size(
    spark, odd_tables, empty_tables
):
    cell_rows = rows(inputs.cells(spark, odd_tables).select("cell_id", *RECORD_COLUMNS))
    assert rows(preparation.sample_rows(spark, odd_tables)) == [
        (n, *row) for n in (3000, 250_000) for row in cell_rows
    ]
    assert preparation.sample_rows(spark, empty_tables).isEmpty()


def test_study_runs_on_exported_trial_sample(spark, small_tables, tmp_path, output):
    samples_df = upkeep.draw_samples(
        inputs.cells(spark, small_tables), str(tmp_path / "samples"), 1200, 1500
    )
    assert rows(samples_df.groupBy("sample_size").count()) == [
        (1200, 1200),
        (1500, 1500),
    ]

    trial_csv = f"{latest_version(spark, str(tmp_path / 'samples'))}/trial_csv"
    summary = study.run_study(spark, trial_csv, output).orderBy(LABEL).toPandas()
    expected = rows(
        sound_rows(samples_df.where("sample_size = 1200")).groupBy(LABEL).count()
    )
    assert list(zip(summary[LABEL], summary.train_rows + summary.test_rows)) == expected
    assert set(summary.tree_accuracy) == {
        summary.tree_correct.sum() / summary.train_rows.sum()
    }
    assert set(summary.forest_accuracy) == {
        summary.forest_correct.sum() / summary.test_rows.sum()
    }
    assert min(summary.tree_accuracy[0], summary.forest_accuracy[0]) > 0.67

    report = _report(spark, output)
    for snippet in (
        "1200 records",
        "cover_type: double",
        "if elevation <= ",
        "weighted_f1",
        "numTrees",
        "| Forest |",
    ):
        assert snippet in report
    for model_name, num_features in (("simple_tree", 54), ("forest", 12)):
        importances_df = spark.read.parquet(
            f"{latest_version(spark, output)}/{model_name}/model/importances"
        )
        assert rows(importances_df.select("rank")) == [
            (rank + 1,) for rank in range(num_features)
        ]


def test_search_scores_only_validation_and_test_rows_once_each(
    spark, odd_tables, output, monkeypatch
):
    original_vote = scoring._vote
    scored_row_counts = []

    def counting_vote(models, df, **kwargs):
        scored_row_counts.append(df.count())
        return original_vote(models, df, **kwargs)

    monkeypatch.setattr(scoring, "_vote", counting_vote)
    summary = experiments.run_search(
        inputs.cells(spark, odd_tables), SMALL_SEARCHES[1], output
    ).first()
    assert scored_row_counts == [summary.validation_rows, summary.test_rows]


def test_published_model_reproduces_cover_map(spark, odd_tables, output):
    cells_df = inputs.cells(spark, odd_tables)
    readings_df = inputs.read_readings(spark, odd_tables)
    cover_map_df = mapping.train_and_map(
        cells_df, readings_df, output, Settings(num_trees=2)
    )
    model = TreeModels.load(spark, f"{latest_version(spark, output)}/model")
    assert rows(mapping.map_cover(model, readings_df, output)) == rows(cover_map_df)


def test_train_and_map_raises_when_no_model_is_trained(
    spark, odd_tables, empty_tables, output
):
    with pytest.raises(ValueError, match="no model"):
        mapping.train_and_map(
            inputs.cells(spark, empty_tables),
            inputs.read_readings(spark, odd_tables),
            output,
        )
