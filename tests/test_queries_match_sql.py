"""Check every query that has a SQL equivalent against DuckDB, on typical, edge-case and empty tables."""

import pytest

from coppice.queries import (
    csv_checks,
    evaluation,
    exploration,
    preparation,
    saved_models,
    streams,
)
from tests.support import assert_same_table, physical_plan, run_sql

STATEMENTS = {
    csv_checks.csv_file_audit: csv_checks.CSV_FILE_AUDIT_SQL,
    csv_checks.infer_csv_schema: csv_checks.INFER_CSV_SCHEMA_SQL,
    preparation.validate_cells: preparation.VALIDATE_CELLS_SQL,
    preparation.merge_readings: preparation.MERGE_READINGS_SQL,
    preparation.name_columns: preparation.NAME_COLUMNS_SQL,
    preparation.cast_label: preparation.CAST_LABEL_SQL,
    preparation.select_features: preparation.SELECT_FEATURES_SQL,
    preparation.filter_active: preparation.FILTER_ACTIVE_SQL,
    preparation.recode_names: preparation.RECODE_NAMES_SQL,
    preparation.category_levels: preparation.CATEGORY_LEVELS_SQL,
    preparation.unpivot_columns: preparation.UNPIVOT_COLUMNS_SQL,
    preparation.collapse_one_hot: preparation.COLLAPSE_ONE_HOT_SQL,
    preparation.decode_one_hot: preparation.DECODE_ONE_HOT_SQL,
    preparation.assemble_features: preparation.ASSEMBLE_FEATURES_SQL,
    preparation.index_categories: preparation.INDEX_CATEGORIES_SQL,
    preparation.apply_category_index: preparation.APPLY_CATEGORY_INDEX_SQL,
    exploration.describe_table: exploration.DESCRIBE_TABLE_SQL,
    exploration.missing_values: exploration.MISSING_VALUES_SQL,
    exploration.preview_cells: exploration.PREVIEW_CELLS_SQL,
    exploration.class_counts: exploration.CLASS_COUNTS_SQL,
    exploration.class_priors: exploration.CLASS_PRIORS_SQL,
    exploration.class_by_category: exploration.CLASS_BY_CATEGORY_SQL,
    exploration.class_density_grid: exploration.CLASS_DENSITY_GRID_SQL,
    exploration.soil_dominance: exploration.SOIL_DOMINANCE_SQL,
    exploration.class_category_dependence: exploration.CLASS_CATEGORY_DEPENDENCE_SQL,
    exploration.measure_profile_by_class: exploration.MEASURE_PROFILE_BY_CLASS_SQL,
    exploration.class_by_measure_bins: exploration.CLASS_BY_MEASURE_BINS_SQL,
    exploration.best_split_per_feature: exploration.BEST_SPLIT_PER_FEATURE_SQL,
    exploration.reading_drift: exploration.READING_DRIFT_SQL,
    evaluation.accuracy: evaluation.ACCURACY_SQL,
    evaluation.weighted_f1: evaluation.WEIGHTED_F1_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.confusion_counts: evaluation.CONFUSION_COUNTS_SQL,
    evaluation.per_class_metrics: evaluation.PER_CLASS_METRICS_SQL,
    evaluation.run_leaderboard: evaluation.RUN_LEADERBOARD_SQL,
    evaluation.accuracy_by_site: evaluation.ACCURACY_BY_SITE_SQL,
    evaluation.compare_runs_paired: evaluation.COMPARE_RUNS_PAIRED_SQL,
    evaluation.probability_calibration: evaluation.PROBABILITY_CALIBRATION_SQL,
    evaluation.worst_errors_per_tract: evaluation.WORST_ERRORS_PER_TRACT_SQL,
    saved_models.predict: saved_models.PREDICT_SQL,
    saved_models.predict_proba: saved_models.PREDICT_PROBA_SQL,
    saved_models.feature_importances: saved_models.FEATURE_IMPORTANCES_SQL,
    saved_models.tree_rules: saved_models.TREE_RULES_SQL,
    saved_models.model_summary: saved_models.MODEL_SUMMARY_SQL,
    saved_models.rule_coverage: saved_models.RULE_COVERAGE_SQL,
    saved_models.decision_paths: saved_models.DECISION_PATHS_SQL,
    saved_models.forest_contributions: saved_models.FOREST_CONTRIBUTIONS_SQL,
    saved_models.forest_size_curve: saved_models.FOREST_SIZE_CURVE_SQL,
    saved_models.tree_depth_curve: saved_models.TREE_DEPTH_CURVE_SQL,
    saved_models.predicted_cover_by_tract: saved_models.PREDICTED_COVER_BY_TRACT_SQL,
    streams.stream_score_readings: streams.CURRENT_COVER_SQL,
    streams.stream_daily_accuracy: streams.DAILY_ACCURACY_SQL,
    streams.stream_tract_class_counts: streams.TRACT_CLASS_COUNTS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert (
        "Cartesian" not in (plan := physical_plan(result)) and "NestedLoop" not in plan
    )
    assert_same_table(result, run_sql(data_dir, STATEMENTS[query]))
