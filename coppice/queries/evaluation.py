"""Evaluation of external classifier runs. A row is evaluable if it has both a label and a prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.landcover import CLASSES, ONE_HOT_GROUPS, LABEL, decode_one_hot_groups
from coppice.operators import metrics
from coppice.operators.classes import class_priors
from coppice.operators.ordering import top_n_per_group
from coppice.queries import inputs, sql

RUN = "run_id"
MAX_ERRORS_PER_TRACT = 5


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's accuracy over its evaluable rows."""
    return metrics.accuracy(inputs.read_scored_cells(spark, sf_dir), LABEL, by=[RUN])


ACCURACY_SQL = """
SELECT run_id, count(*) AS scored_rows,
       count(*) FILTER (NOT isnan(cover_type) AND NOT isnan(prediction)) AS judged_rows,
       count(*) FILTER (cover_type = prediction AND NOT isnan(prediction)) AS correct_rows,
       correct_rows / nullif(judged_rows, 0) AS accuracy
FROM scored_cells GROUP BY run_id
"""


def weighted_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's F1 score, weighted by class support."""
    return metrics.weighted_f1(
        inputs.read_scored_cells(spark, sf_dir), LABEL, by=[RUN]
    ).drop("accuracy")


WEIGHTED_F1_SQL = f"""
SELECT run_id, sum(true_rows)::BIGINT AS judged_rows, sum(f1 * true_rows) / sum(true_rows) AS weighted_f1
FROM {sql.per_class_counts(sql.EVALUABLE_ROWS, RUN)} GROUP BY run_id
"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each run's confusion matrix, with true classes as rows and predicted classes as columns."""
    return metrics.confusion_matrix(
        inputs.read_scored_cells(spark, sf_dir), LABEL, CLASSES, by=[RUN]
    )


CONFUSION_MATRIX_SQL = f"""
SELECT run_id, cover_type,
       {", ".join(f"count(*) FILTER (prediction = {value}) AS pred_{value}" for value in CLASSES)},
       count(*) FILTER (prediction NOT IN {CLASSES}) AS pred_other
FROM {sql.EVALUABLE_ROWS} GROUP BY ALL
"""


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each run's square confusion matrix in long format over the observed classes."""
    return metrics.confusion_counts(
        inputs.read_scored_cells(spark, sf_dir), LABEL, by=[RUN]
    )


CONFUSION_COUNTS_SQL = f"""
WITH classes AS {sql.per_class_counts(sql.EVALUABLE_ROWS, RUN)},
square AS (
    SELECT run_id, t.class_value AS cover_type, p.class_value AS prediction, t.true_rows
    FROM classes t JOIN classes p USING (run_id))
SELECT run_id, cover_type, prediction, count(cell_id) AS n, count(cell_id) / nullif(true_rows, 0) AS true_share
FROM square LEFT JOIN {sql.EVALUABLE_ROWS} USING (run_id, cover_type, prediction)
GROUP BY run_id, cover_type, prediction, true_rows
"""


def per_class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class, since overall accuracy hides minority-class errors."""
    return metrics.per_class_metrics(
        inputs.read_scored_cells(spark, sf_dir), LABEL, by=[RUN]
    )


PER_CLASS_METRICS_SQL = f"""
SELECT run_id, class_value, true_rows, predicted_rows, correct_rows,
       correct_rows / greatest(predicted_rows, 1) AS precision, correct_rows / greatest(true_rows, 1) AS recall, f1
FROM {sql.per_class_counts(sql.EVALUABLE_ROWS, RUN)}
"""


def run_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank runs by accuracy, with random and majority-class baselines from the labelled cells' class priors."""
    priors_df = class_priors(
        inputs.cells(spark, sf_dir).filter(F.col(LABEL).isNotNull()), LABEL
    )
    return metrics.build_leaderboard(
        inputs.read_scored_cells(spark, sf_dir), priors_df, LABEL, RUN
    )


RUN_LEADERBOARD_SQL = f"""
WITH priors AS (
    SELECT cover_type AS class_value, count(*) / sum(count(*)) OVER () AS prior,
           row_number() OVER (ORDER BY count(*) DESC, cover_type) AS place
    FROM cover_cells WHERE cover_type IS NOT NULL GROUP BY cover_type)
SELECT *, (rank() OVER (ORDER BY accuracy DESC))::INT AS rank
FROM (SELECT run_id, sum(correct_rows) / sum(true_rows) AS accuracy,
             avg(correct_rows / true_rows) AS balanced_accuracy,
             sum(coalesce(prior, 0) * true_rows) / sum(true_rows) AS random_baseline,
             sum(if(place = 1, true_rows, 0)) / sum(true_rows) AS majority_baseline
      FROM {sql.per_class_counts(sql.EVALUABLE_ROWS, RUN)} LEFT JOIN priors USING (class_value)
      WHERE true_rows > 0 GROUP BY run_id)
"""


def accuracy_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's accuracy by wilderness area and soil type. Both are null for deleted cells."""
    sites_df = decode_one_hot_groups(inputs.cells(spark, sf_dir)).select(
        "cell_id", *ONE_HOT_GROUPS
    )
    return metrics.accuracy_by_attributes(
        inputs.read_scored_cells(spark, sf_dir), sites_df, "cell_id", LABEL, RUN
    )


ACCURACY_BY_SITE_SQL = f"""
SELECT run_id, wilderness, soil, count(*) AS judged_rows,
       count(*) FILTER (cover_type = prediction) AS correct_rows, avg((cover_type = prediction)::INT) AS accuracy
FROM {sql.EVALUABLE_ROWS} LEFT JOIN (SELECT DISTINCT cell_id, {sql.CODES} FROM cover_cells) USING (cell_id)
GROUP BY ALL
"""


def compare_runs_paired(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each pair of runs on the cells that are evaluable in both."""
    pairs_df = metrics.compare_paired(
        inputs.read_scored_cells(spark, sf_dir), "cell_id", LABEL, RUN
    )
    return pairs_df.withColumnRenamed("shared_items", "shared_cells")


COMPARE_RUNS_PAIRED_SQL = f"""
WITH verdicts AS (SELECT DISTINCT cell_id, run_id, prediction, cover_type = prediction AS ok FROM {sql.EVALUABLE_ROWS})
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_cells,
       count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right, count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       avg((a.prediction = b.prediction)::INT) AS agreement
FROM verdicts a JOIN verdicts b ON a.cell_id = b.cell_id AND a.run_id < b.run_id GROUP BY ALL
"""


def probability_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each run's calibration by comparing mean confidence with accuracy in ten bins."""
    return metrics.compute_calibration(
        inputs.read_scored_cells(spark, sf_dir), LABEL, by=[RUN]
    )


PROBABILITY_CALIBRATION_SQL = f"""
SELECT run_id, least(floor(10 * list_max(probability)), 9)::INT AS bin, count(*) AS n,
       avg(list_max(probability)) AS mean_confidence, avg((cover_type = prediction)::INT) AS accuracy
FROM {sql.EVALUABLE_ROWS} WHERE probability IS NOT NULL GROUP BY ALL
"""


def worst_errors_per_tract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest-confidence misclassifications per run and tract for field verification."""
    errors_df = (
        metrics.judged_rows(inputs.read_scored_cells(spark, sf_dir), LABEL)
        .filter(
            (F.col(LABEL) != F.col("prediction")) & F.col("probability").isNotNull()
        )
        .select(
            "cell_id",
            RUN,
            LABEL,
            "prediction",
            F.array_max("probability").alias("confidence"),
        )
        .distinct()
    )
    tracts_df = (
        inputs.cells(spark, sf_dir)
        .filter(F.col("tract_id").isNotNull())
        .select("cell_id", "tract_id")
    )
    joined_df = errors_df.join(tracts_df.dropDuplicates(["cell_id"]), "cell_id")
    ranked_df = top_n_per_group(
        joined_df,
        [RUN, "tract_id"],
        [F.desc("confidence"), "cell_id"],
        MAX_ERRORS_PER_TRACT,
    )
    return ranked_df.select(
        RUN, "tract_id", "rank", "cell_id", LABEL, "prediction", "confidence"
    )


WORST_ERRORS_PER_TRACT_SQL = f"""
SELECT run_id, tract_id,
       (row_number() OVER (PARTITION BY run_id, tract_id ORDER BY confidence DESC, cell_id))::INT AS rank,
       cell_id, cover_type, prediction, confidence
FROM (SELECT DISTINCT *, list_max(probability) AS confidence FROM {sql.EVALUABLE_ROWS})
    JOIN (SELECT DISTINCT cell_id, tract_id FROM cover_cells) USING (cell_id)
WHERE cover_type <> prediction AND probability IS NOT NULL AND tract_id IS NOT NULL
QUALIFY rank <= {MAX_ERRORS_PER_TRACT}
"""
