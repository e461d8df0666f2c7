import pytest

from coppice.models import mllib, scoring, training
from coppice.models.features import FeatureSet
from coppice.models.trees import NODE_SCHEMA, TreeModels
from coppice.plans import loading
from coppice.sources.tables import create_small_table
from tests.support import rows


def test_shallow_tree_on_large_input_matches_mllib_without_building_vectors(
    spark, monkeypatch
):
    df = spark.range(14_000).selectExpr(
        "pmod(hash(id, 1), 900) AS height", "int(id % 9 = 0) AS wet", "id % 4 kind"
    )
    features = FeatureSet(["height", "wet"])
    expected = training.fit_tree(df, "kind", features)
    monkeypatch.setattr(training, "MAX_VECTOR_ROWS", 10_000)
    monkeypatch.setattr(
        mllib, "with_vector", lambda *_: pytest.fail("Vectors were built.")
    )
    actual = training.fit_tree(df, "kind", features)
    assert rows(actual.nodes.drop("gain")) == rows(expected.nodes.drop("gain"))
    assert [row[-2] for row in rows(actual.nodes)] == pytest.approx(
        [row[-2] for row in rows(expected.nodes)]
    )
    assert actual.params == expected.params


def test_load_csv_limits_codegen_max_fields_and_restores_session_config(
    spark, delivery, output, monkeypatch
):
    original_write = loading.write_screened
    observed_limits = []

    def recording_write(*args):
        observed_limits.append(int(spark.conf.get("spark.sql.codegen.maxFields")))
        return original_write(*args)

    monkeypatch.setattr(loading, "write_screened", recording_write)
    original_limit = spark.conf.get("spark.sql.codegen.maxFields", None)
    loading.load_csv(spark, delivery, output)
    assert observed_limits == [40]
    assert spark.conf.get("spark.sql.codegen.maxFields", None) == original_limit


def test_missing_feature_gives_null_prediction_even_if_unused_in_splits(spark):
    stump = [
        (0, 0, 0, 1, 2, 1, 5.0, None, 0.5, [1, 1]),
        (0, 0, 1, -1, -1, -1, None, None, 0.0, [1, 0]),
        (0, 0, 2, -1, -1, -1, None, None, 0.0, [0, 1]),
    ]
    model = TreeModels(
        create_small_table(spark, stump, NODE_SCHEMA),
        FeatureSet(["age", "height", "girth"]),
        [1, 2],
    )
    samples = [
        (1, 9, 1, 9.0),
        (2, 1, 9, 1.0),
        (3, None, 1, 1.0),
        (4, 1, 1, float("nan")),
        (5, 1, None, 1.0),
    ]
    scored = scoring.predict(
        model,
        create_small_table(spark, samples, "id int, age int, height int, girth double"),
    )
    assert rows(scored.select("id", "prediction")) == [
        (1, 1),
        (2, 2),
        (3, None),
        (4, None),
        (5, None),
    ]
