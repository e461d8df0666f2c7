"""Queries that apply and inspect the saved decision trees and random forests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.landcover import (
    CLASSES,
    DECODED_FEATURES,
    LABEL,
    decode_one_hot_groups,
    sound_rows,
)
from coppice.models import diagnostics, scoring, structure
from coppice.operators.classes import class_by_category
from coppice.plans.holdout import build_valid_cells
from coppice.plans.mapping import classify_cells
from coppice.plans.monitoring import explain_readings
from coppice.queries import inputs, sql

_READINGS_SQL = f"(SELECT DISTINCT reading_id AS id, *, {sql.CODES} FROM new_readings)"
_VALID_CELLS_SQL = f"(SELECT row_number() OVER () AS id, * FROM {sql.VALID_CELLS})"
_PATHS_SQL = """paths AS (
    SELECT *, []::STRUCT(slot INT, threshold DOUBLE, codes INT[], went_left BOOL)[] AS path
    FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT child.*, list_append(p.path, (p.slot, p.threshold, p.left_codes, child.node_no = p.left_no))
    FROM paths p JOIN tree_nodes child USING (model_id, tree_no) WHERE child.node_no IN (p.left_no, p.right_no))"""


def _distinct_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    readings = decode_one_hot_groups(inputs.read_readings(spark, sf_dir))
    return readings.select("reading_id", "cell_id", *DECODED_FEATURES.names).distinct()


def predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every reading with each saved model. The prediction is null if any numeric feature is null."""
    predictions = scoring.predict(
        inputs.read_saved_models(spark, sf_dir), _distinct_readings(spark, sf_dir)
    )
    return predictions.select("model_id", "reading_id", "cell_id", "prediction")


PREDICT_SQL = f"""{sql.votes_cte(_READINGS_SQL)}
SELECT model_id, reading_id, cell_id, prediction
FROM (SELECT *, unnest((SELECT list(DISTINCT model_id) FROM tree_nodes)) AS model_id FROM inputs)
    LEFT JOIN votes USING (id, model_id)
"""


def predict_proba(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cell's true label with the latest model's prediction and class probabilities."""
    model = inputs.read_saved_models(spark, sf_dir).newest()
    cells = (
        decode_one_hot_groups(inputs.cells(spark, sf_dir))
        .select("cell_id", LABEL, *DECODED_FEATURES.names)
        .distinct()
    )
    scored = scoring.predict_proba(model, cells)
    return scored.select(
        "cell_id", LABEL, "prediction", *scoring.probability_columns(model, CLASSES)
    )


PREDICT_PROBA_SQL = f"""{sql.votes_cte(f"(SELECT DISTINCT cell_id AS id, *, {sql.CODES} FROM cover_cells)")}
SELECT cell_id, cover_type, prediction, {", ".join(f"probability[{value}] AS prob_{value}" for value in CLASSES)}
FROM inputs LEFT JOIN newest_votes USING (id)
"""


def feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each model's features by the impurity decrease of their splits."""
    return structure.feature_importances(inputs.read_saved_models(spark, sf_dir)).drop(
        "tree_min", "tree_max"
    )


FEATURE_IMPORTANCES_SQL = f"""
WITH weights AS (
    SELECT model_id, tree_no, feature, sum(if(slot = tested, gain * list_sum(class_counts), 0)) AS weight
    FROM (SELECT *, unnest({sql.DECODED_NAMES}) AS feature, unnest(range(12)) AS tested FROM tree_nodes)
    GROUP BY ALL),
shares AS (SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY model_id, tree_no), 0) AS share FROM weights)
SELECT *, (row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature DESC))::INT AS rank
FROM (SELECT model_id, feature, coalesce(avg(share), 0) AS importance FROM shares GROUP BY ALL)
"""


def tree_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one condition per leaf and split feature: a range if numeric, or a list of codes if categorical."""
    codes = F.array_join(
        F.col("one_of").cast("array<int>").cast("array<string>"), ","
    ).alias("codes")
    rules = structure.tree_rules(inputs.read_saved_models(spark, sf_dir))
    return rules.select(
        "model_id",
        "tree_no",
        "leaf_no",
        "slot",
        "above",
        "up_to",
        codes,
        "depth",
        "prediction",
    )


TREE_RULES_SQL = f"""
WITH RECURSIVE {_PATHS_SQL},
tests AS (
    SELECT model_id, tree_no, node_no AS leaf_no, len(path)::INT AS depth,
           list_position(class_counts, list_max(class_counts)) AS prediction,
           unnest(if(len(path) = 0, [NULL], path)) AS test
    FROM paths WHERE left_no < 0),
merged AS (
    SELECT model_id, tree_no, leaf_no, test.slot AS slot, depth, prediction, list(test) AS passed,
           max(test.threshold) FILTER (test.slot < 10 AND NOT test.went_left) AS above,
           min(test.threshold) FILTER (test.slot < 10 AND test.went_left) AS up_to
    FROM tests GROUP BY ALL)
SELECT model_id, tree_no, leaf_no, slot, above, up_to,
       CASE WHEN slot >= 10 THEN coalesce(array_to_string([
           code FOR code IN range(-1, if(slot = 10, 4, 40))
           IF list_bool_and([list_contains(t.codes, code) = t.went_left FOR t IN passed])], ','), '') END AS codes,
       depth, prediction
FROM merged
"""


def model_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's tree count, size and depth."""
    return structure.model_summary(inputs.read_saved_models(spark, sf_dir))


MODEL_SUMMARY_SQL = f"""
WITH RECURSIVE {_PATHS_SQL}
SELECT model_id, count(DISTINCT tree_no)::INT AS num_trees, count(*) AS nodes,
       count(*) FILTER (left_no < 0) AS leaves, max(len(path))::INT AS max_depth,
       avg(len(path)) FILTER (left_no < 0) AS mean_leaf_depth,
       (count(DISTINCT slot) FILTER (left_no >= 0))::INT AS features_used
FROM paths GROUP BY model_id
"""


def rule_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the coverage and accuracy of each saved leaf rule on the current valid rows."""
    valid_cells = sound_rows(inputs.cells(spark, sf_dir))
    return diagnostics.rule_coverage(
        inputs.read_saved_models(spark, sf_dir), valid_cells, LABEL
    )


RULE_COVERAGE_SQL = f"""{sql.node_visits_cte(_VALID_CELLS_SQL)}
SELECT model_id, tree_no, node_no AS leaf_no, prediction, count(id) AS covered_rows,
       count(*) FILTER (cover_type = prediction) AS correct_rows, avg((cover_type = prediction)::INT) AS accuracy
FROM (SELECT *, list_position(class_counts, list_max(class_counts)) AS prediction FROM tree_nodes WHERE left_no < 0)
    LEFT JOIN visits USING (model_id, tree_no, node_no) LEFT JOIN inputs USING (id)
GROUP BY ALL
"""


def decision_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the decision path of every complete reading through each single-tree model, one row per split."""
    trees = inputs.read_saved_models(spark, sf_dir).single_trees()
    return diagnostics.decision_paths(
        trees, _distinct_readings(spark, sf_dir), ["reading_id"]
    ).drop("tree_no")


DECISION_PATHS_SQL = f"""{sql.node_visits_cte(_READINGS_SQL)}
SELECT model_id, id AS reading_id, depth + 1 AS step, node_no, {sql.DECODED_NAMES}[slot + 1] AS feature,
       x[slot + 1] AS value, lead(node_no) OVER (route ORDER BY depth) = left_no AS went_left,
       arg_max(node_class, depth) OVER route AS prediction
FROM visits WHERE model_id NOT IN (SELECT model_id FROM tree_nodes WHERE tree_no > 0)
WINDOW route AS (PARTITION BY model_id, id) QUALIFY left_no >= 0
"""


def forest_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature contributions to the latest model's predicted-class probability for each complete reading."""
    return explain_readings(
        inputs.read_saved_models(spark, sf_dir).newest(),
        inputs.read_readings(spark, sf_dir),
    )


FOREST_CONTRIBUTIONS_SQL = f"""{sql.votes_cte(_READINGS_SQL)},
steps AS (
    SELECT id, prediction, probability[prediction] AS probability, num_trees, depth, slot,
           class_counts[prediction] / list_sum(class_counts) AS share,
           lead(share) OVER (PARTITION BY id, tree_no ORDER BY depth) - share AS credit
    FROM visits JOIN newest_votes USING (id, model_id)),
credits AS (
    SELECT id AS reading_id, feature, prediction, probability, avg(share) FILTER (depth = 0) AS base_probability,
           sum(if(slot = credited, credit, 0) / num_trees) AS contribution
    FROM (SELECT *, unnest({sql.DECODED_NAMES}) AS feature, unnest(range(12)) AS credited FROM steps) GROUP BY ALL)
SELECT * REPLACE (if(abs(contribution) < 1e-9, 0, contribution) AS contribution) FROM credits
"""


def forest_size_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latest model's accuracy on the valid rows as a function of the number of trees."""
    model = inputs.read_saved_models(spark, sf_dir).newest()
    curve = diagnostics.forest_size_curve(
        model, sound_rows(inputs.cells(spark, sf_dir)), LABEL
    )
    return curve.drop("model_id").withColumnRenamed("scored_rows", "sound_rows")


FOREST_SIZE_CURVE_SQL = f"""{sql.votes_cte(_VALID_CELLS_SQL)}
SELECT num_trees, count(id) AS sound_rows, count(*) FILTER (prediction = cover_type) AS correct_rows,
       avg((prediction = cover_type)::INT) AS accuracy
FROM (SELECT DISTINCT model_id, tree_no + 1 AS num_trees FROM tree_nodes)
    LEFT JOIN staged_votes USING (model_id, num_trees) LEFT JOIN inputs USING (id)
WHERE model_id = (SELECT max(model_id) FROM tree_nodes) GROUP BY num_trees
"""


def tree_depth_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each single-tree model's accuracy on training and current data by depth, to detect overfitting."""
    trees = inputs.read_saved_models(spark, sf_dir).single_trees()
    curve = diagnostics.depth_curve(
        trees, sound_rows(inputs.cells(spark, sf_dir)), LABEL
    )
    return curve.drop("tree_no").withColumnRenamed("accuracy", "survey_accuracy")


TREE_DEPTH_CURVE_SQL = f"""{sql.node_visits_cte(_VALID_CELLS_SQL)}, {_PATHS_SQL},
cuts AS (
    SELECT model_id, unnest(range(max(len(path)) + 1))::INT AS cut
    FROM paths GROUP BY model_id HAVING max(tree_no) = 0),
in_training AS (
    SELECT model_id, cut, count(*) AS leaves, sum(list_max(class_counts)) / sum(list_sum(class_counts)) AS accuracy
    FROM cuts JOIN paths USING (model_id) WHERE len(path) = cut OR (left_no < 0 AND len(path) < cut) GROUP BY ALL),
today AS (
    SELECT model_id, cut, avg((node_class = cover_type)::INT) AS accuracy
    FROM cuts JOIN visits USING (model_id) JOIN inputs USING (id)
    WHERE depth = cut OR (left_no < 0 AND depth < cut) GROUP BY ALL)
SELECT model_id, cut AS depth, leaves, in_training.accuracy AS train_accuracy, today.accuracy AS survey_accuracy
FROM in_training LEFT JOIN today USING (model_id, cut)
"""


def predicted_cover_by_tract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each cell's latest reading with the latest model, and return the class distribution per tract."""
    predictions = classify_cells(
        inputs.read_saved_models(spark, sf_dir).newest(),
        inputs.read_readings(spark, sf_dir),
    )
    return class_by_category(predictions, "prediction", ["tract_id"]).withColumnRenamed(
        "n", "cells"
    )


PREDICTED_COVER_BY_TRACT_SQL = f"""
{sql.votes_cte(f"(SELECT cell_id AS id, *, {sql.CODES} FROM {sql.LATEST_READINGS})")}
SELECT tract_id, prediction, count(*) AS cells, count(*) / sum(count(*)) OVER (PARTITION BY tract_id) AS share
FROM inputs LEFT JOIN newest_votes USING (id) GROUP BY tract_id, prediction
"""


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latest model's drop in accuracy when each feature is permuted across the valid rows."""
    model = inputs.read_saved_models(spark, sf_dir).newest()
    valid_cells = build_valid_cells(inputs.cells(spark, sf_dir))
    return diagnostics.permutation_importance(model, valid_cells, LABEL).drop(
        "model_id"
    )
