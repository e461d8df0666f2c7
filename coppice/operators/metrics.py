"""Classification metrics, computed per group of a scored DataFrame.

A row is *evaluable* (counted in ``judged_rows``) if neither its label nor its prediction is null or NaN.
The class-based metrics all derive from one aggregate, the counts per label and prediction, so each
needs a single scan and shuffles only as much data as a confusion matrix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.values import is_missing

PREDICTION = "prediction"


def has_label_and_prediction(
    scored: DataFrame, label: str, prediction: str = PREDICTION
) -> Column:
    """Return a condition that is true for rows with both a label and a prediction."""
    return ~is_missing(scored.schema[label]) & ~is_missing(scored.schema[prediction])


def judged_rows(
    scored: DataFrame, label: str, prediction: str = PREDICTION
) -> DataFrame:
    """Keep the rows that have both a label and a prediction."""
    return scored.filter(has_label_and_prediction(scored, label, prediction))


def accuracy(
    scored: DataFrame, label: str, prediction: str = PREDICTION, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored_rows, judged_rows, correct_rows`` and ``accuracy``, which is null if no row is evaluable."""
    is_evaluable = has_label_and_prediction(scored, label, prediction)
    counts = scored.groupBy(*by).agg(
        F.count("*").alias("scored_rows"),
        F.count_if(is_evaluable).alias("judged_rows"),
        F.count_if(is_evaluable & (F.col(label) == F.col(prediction))).alias(
            "correct_rows"
        ),
    )
    return counts.withColumn("accuracy", F.try_divide("correct_rows", "judged_rows"))


def count_outcomes(
    scored: DataFrame,
    label: str,
    prediction: str = PREDICTION,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count evaluable rows as ``n`` for each observed (label, prediction) pair. Supports streaming DataFrames.

    ``weight`` names a column holding the number of rows that each input row represents.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    return (
        judged_rows(scored, label, prediction)
        .groupBy(*by, label, prediction)
        .agg(row_count.alias("n"))
    )


def per_class_metrics(
    scored: DataFrame,
    label: str,
    prediction: str = PREDICTION,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute row counts, ``precision``, ``recall`` and ``f1`` for each true or predicted ``class_value``.

    Precision and recall are 0 when their denominator is 0.
    """
    n, is_label = F.col("n"), F.col("side") == 0
    support = F.col("true_rows")
    predicted = F.col("predicted_rows")
    correct = F.col("correct_rows")
    return (
        count_outcomes(scored, label, prediction, by, weight)
        .select(
            "*", F.posexplode(F.array(label, prediction)).alias("side", "class_value")
        )
        .groupBy(*by, "class_value")
        .agg(
            _sum_if(is_label, n).alias("true_rows"),
            _sum_if(~is_label, n).alias("predicted_rows"),
            _sum_if(is_label & (F.col(label) == F.col(prediction)), n).alias(
                "correct_rows"
            ),
        )
        .withColumns(
            {
                "precision": F.zeroifnull(F.try_divide(correct, predicted)),
                "recall": F.zeroifnull(F.try_divide(correct, support)),
                "f1": 2 * correct / (support + predicted),
            }
        )
    )


def _overall_accuracy() -> Column:
    return (F.sum("correct_rows") / F.sum("true_rows")).alias("accuracy")


def weighted_f1(
    scored: DataFrame,
    label: str,
    prediction: str = PREDICTION,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``judged_rows``, ``accuracy`` and ``weighted_f1``, the mean per-class F1 weighted by support."""
    return (
        per_class_metrics(scored, label, prediction, by, weight)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("true_rows"), F.lit(0)).alias("judged_rows"),
            _overall_accuracy(),
            (F.sum(F.col("f1") * F.col("true_rows")) / F.sum("true_rows")).alias(
                "weighted_f1"
            ),
        )
    )


def confusion_matrix(
    scored: DataFrame,
    label: str,
    classes: Sequence | None = None,
    prediction: str = PREDICTION,
    by: Sequence[str] = (),
    max_classes: int = 1_000,
) -> DataFrame:
    """Build a confusion matrix with a row per true class and a zero-filled ``pred_<class>`` column per listed class.

    ``pred_other`` counts all other predictions, so the cells always sum to the evaluable row count. If ``classes``
    is None, an extra scan infers them from both columns and raises an error if there are more than ``max_classes``.
    """
    evaluable_rows = judged_rows(scored, label, prediction)
    predicted = F.col(prediction)
    if classes is None:
        class_rows = (
            evaluable_rows.select(F.explode(F.array(label, prediction)))
            .distinct()
            .take(max_classes + 1)
        )
        if len(class_rows) > max_classes:
            raise ValueError(
                f"More than {max_classes} classes occur; use outcome_counts instead."
            )
        classes = sorted(value for (value,) in class_rows)
    return evaluable_rows.groupBy(*by, label).agg(
        *(
            F.count_if(predicted == value).alias(f"pred_{value}".removesuffix(".0"))
            for value in classes
        ),
        F.count_if(~predicted.isin(list(classes))).alias("pred_other"),
    )


def confusion_counts(
    scored: DataFrame, label: str, prediction: str = PREDICTION, by: Sequence[str] = ()
) -> DataFrame:
    """Build the square confusion matrix in long format, over all true and predicted classes.

    ``n`` is 0 for an empty cell. ``true_share`` is the cell's fraction of its true class, or null for a
    class that only appears as a prediction.
    """
    counts = count_outcomes(scored, label, prediction, by)
    # Referencing n in both branches keeps their aggregates identical, so Spark scans and shuffles only once.
    empty_cells = (
        counts.filter(F.col("n") > 0)
        .select(*by, F.explode(F.array(label, prediction)).alias("class"))
        .groupBy(*by)
        .agg(F.collect_set("class").alias("classes"))
        .select(*by, "classes", F.explode("classes").alias(label))
        .select(*by, label, F.explode("classes").alias(prediction), F.lit(0).alias("n"))
    )
    cells = (
        counts.unionByName(empty_cells)
        .groupBy(*by, label, prediction)
        .agg(F.sum("n").alias("n"))
    )
    return cells.withColumn(
        "true_share", F.try_divide("n", F.sum("n").over(Window.partitionBy(*by, label)))
    )


def build_leaderboard(
    scored: DataFrame,
    priors: DataFrame,
    label: str,
    run: str,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Rank runs by accuracy, alongside baseline accuracies for the same rows.

    ``priors`` is the output of ``class_priors``. ``random_baseline`` predicts at random from those priors and
    ``majority_baseline`` always predicts the majority class. ``balanced_accuracy`` is the mean recall over
    the true classes. Runs with equal accuracy share a ``rank``.
    """
    is_majority = F.row_number().over(Window.orderBy(F.desc("n"), label)) == 1
    baseline_priors = priors.select(
        F.col(label).alias("class_value"), "prior", is_majority.alias("is_majority")
    )
    support = F.col("true_rows")
    return (
        per_class_metrics(scored, label, prediction, [run])
        .filter(support > 0)
        .join(baseline_priors, "class_value", "left")
        .groupBy(run)
        .agg(
            _overall_accuracy(),
            F.avg("recall").alias("balanced_accuracy"),
            (F.sum(F.zeroifnull("prior") * support) / F.sum(support)).alias(
                "random_baseline"
            ),
            (_sum_if(F.col("is_majority"), support) / F.sum(support)).alias(
                "majority_baseline"
            ),
        )
        .withColumn("rank", F.rank().over(Window.orderBy(F.desc("accuracy"))))
    )


def compute_calibration(
    scored: DataFrame,
    label: str,
    prediction: str = PREDICTION,
    probability: str = "probability",
    by: Sequence[str] = (),
    num_bins: int = 10,
) -> DataFrame:
    """Compare predicted confidence with observed accuracy, returning ``bin, n, mean_confidence, accuracy``.

    A row's confidence is its highest class probability. Bins have equal width and are numbered from 0.
    """
    confidence = F.col("_confidence")
    bin_index = F.least(F.floor(confidence * num_bins), F.lit(num_bins - 1)).cast("int")
    return (
        judged_rows(scored, label, prediction)
        .filter(F.col(probability).isNotNull())
        .withColumn("_confidence", F.array_max(probability))
        .groupBy(*by, bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg(confidence).alias("mean_confidence"),
            F.avg((F.col(label) == F.col(prediction)).cast("int")).alias("accuracy"),
        )
    )


def accuracy_by_attributes(
    scored: DataFrame,
    attributes: DataFrame,
    key: str,
    label: str,
    run: str,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Compute each run's accuracy per combination of item attributes. Unmatched items have null attributes.

    ``attributes`` holds ``key`` and the columns to group by; rows that share a key must be exact duplicates. Both
    sides are reduced per item before the join, so repeated items cause neither fan-out nor skew.
    """
    item_counts = (
        judged_rows(scored, label, prediction)
        .groupBy(key, run)
        .agg(
            F.count("*").alias("judged"),
            F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
        )
    )
    return (
        item_counts.join(attributes.dropDuplicates([key]), key, "left")
        .groupBy(run, *attributes.drop(key).columns)
        .agg(
            F.sum("judged").alias("judged_rows"), F.sum("correct").alias("correct_rows")
        )
        .withColumn("accuracy", F.col("correct_rows") / F.col("judged_rows"))
    )


def compare_paired(
    scored: DataFrame, key: str, label: str, run: str, prediction: str = PREDICTION
) -> DataFrame:
    """Compare each pair of runs on the items evaluable in both. Rows that share a key and run must be duplicates.

    Each item is aggregated to its set of outcomes, one per run, and items with the same set are counted
    together. Runs are then paired within those few distinct sets rather than per item.
    """
    outcome = F.struct(
        F.col(run).alias("run"),
        F.col(prediction).alias("prediction"),
        (F.col(label) == F.col(prediction)).alias("right"),
    )
    outcome_set_counts = (
        judged_rows(scored, label, prediction)
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(outcome)).alias("verdicts"))
        .filter(F.size("verdicts") > 1)
        .groupBy("verdicts")
        .count()
    )
    n = F.col("count")
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    return (
        outcome_set_counts.withColumn("a", F.explode("verdicts"))
        .withColumn(
            "b",
            F.explode(
                F.filter("verdicts", lambda other: other["run"] > F.col("a.run"))
            ),
        )
        .groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"))
        .agg(
            F.sum(n).alias("shared_items"),
            _sum_if(a_correct & b_correct, n).alias("both_right"),
            _sum_if(a_correct & ~b_correct, n).alias("only_a_right"),
            _sum_if(~a_correct & b_correct, n).alias("only_b_right"),
            _sum_if(~a_correct & ~b_correct, n).alias("both_wrong"),
            (
                _sum_if(F.col("a.prediction") == F.col("b.prediction"), n) / F.sum(n)
            ).alias("agreement"),
        )
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
