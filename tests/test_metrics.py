import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from coppice.operators import metrics
from coppice.queries import inputs
from tests.support import rows


@pytest.fixture(scope="module")
def seven_rows(spark):
    return spark.sql(
        "FROM VALUES (1, 1), (1, 1), (1, 1), (1, 2), (2, 2), (2, 4), (3, 2) AS t(label, prediction)"
    )


def test_accuracy_and_weighted_f1_match_hand_computed_values(seven_rows):
    assert rows(metrics.accuracy(seven_rows, "label")) == [(7, 7, 4, 4 / 7)]
    assert metrics.weighted_f1(
        seven_rows, "label"
    ).first().weighted_f1 == pytest.approx((4 * 6 / 7 + 2 * 2 / 5) / 7)


def test_confusion_matrix_includes_class_seen_only_in_predictions(seven_rows):
    assert rows(metrics.confusion_matrix(seven_rows, "label", [1, 2])) == [
        (1, 3, 1, 0),
        (2, 0, 1, 1),
        (3, 0, 1, 0),
    ]
    full_matrix_df = metrics.confusion_matrix(seven_rows, "label")
    assert full_matrix_df.columns[-2:] == ["pred_4", "pred_other"] and rows(
        full_matrix_df
    )[1] == (2, 0, 1, 0, 1, 0)
    pair_counts = rows(metrics.confusion_counts(seven_rows, "label"))
    assert len(pair_counts) == 16 and sum(n for _, _, n, _ in pair_counts) == 7
    assert pair_counts[-1] == (4, 4, 0, None)


def test_metrics_match_mllib(spark, small_tables):
    scored_df = metrics.judged_rows(
        inputs.read_scored_cells(spark, small_tables), "cover_type"
    ).drop("probability")
    evaluator = MulticlassClassificationEvaluator(
        labelCol="cover_type", metricLabel=2.0
    )
    overall_metrics = metrics.weighted_f1(scored_df, "cover_type").first()
    class_metrics = (
        metrics.per_class_metrics(scored_df, "cover_type")
        .filter("class_value = 2")
        .first()
    )
    actual = {
        "accuracy": overall_metrics.accuracy,
        "f1": overall_metrics.weighted_f1,
        "precisionByLabel": class_metrics.precision,
        "recallByLabel": class_metrics.recall,
    }
    assert actual == pytest.approx(
        {name: evaluator.setMetricName(name).evaluate(scored_df) for name in actual}
    )


def test_weighted_f1_supports_string_labels(spark):
    scored_df = spark.sql(
        "FROM VALUES ('oak', 'oak'), ('elm', 'oak'), (NULL, 'elm') AS t(kind, guess)"
    )
    assert rows(metrics.weighted_f1(scored_df, "kind", "guess")) == [
        (2, 0.5, pytest.approx(1 / 3))
    ]
