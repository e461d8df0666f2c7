import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.llm import queries
from coppice.llm.labelled import labelled_sample, sigmoid
from coppice.llm.quality_classifier import fit_quality, init_weights, loss_and_gradients
from coppice.llm.toxicity import Ftrl, fit_toxicity
from coppice.sources.tables import read_table
from tests.llm.support import make_df, make_edge_case_corpus, sort_rows, random_text

LABEL_SCHEMA = "doc_id long, mark int"


def make_labelled_sample(spark, examples, **limits):
    docs = make_df(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    labels = make_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    return labelled_sample(docs, labels, "mark", **limits)


def score_texts(spark, model, texts):
    return (
        model.score(make_df(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )


def low_quality_text(seed):
    return " ".join(f"{word}###" for word in random_text(seed, 60).split())


@pytest.fixture(scope="module")
def toxicity(spark):
    # "Grumbix" and "sour X fig" are synthetic insults. The words in the phrase are not toxic on their own.
    def make_text(seed, phrase):
        return f"{random_text(seed, 40)} {phrase} {random_text(-seed, 40)}"

    examples = [(make_text(seed, "Grumbix!"), 1) for seed in range(1, 40)]
    examples += [(make_text(seed, f"sour {seed} fig"), 1) for seed in range(40, 80)]
    examples += [(make_text(seed, f"fig {seed} sour"), 0) for seed in range(80, 300)]
    return fit_toxicity(make_labelled_sample(spark, examples))


@pytest.fixture(scope="module")
def quality(spark):
    examples = [(random_text(seed, 100 + 5 * seed), 1) for seed in range(80)]
    examples += [
        (
            f"{random_text(seed, 5 * seed)} {low_quality_text(seed)} {random_text(-seed, 150)}",
            0,
        )
        for seed in range(60)
    ]
    return fit_quality(make_labelled_sample(spark, examples))


def test_toxicity_detects_words_and_skip_grams_in_long_text(spark, toxicity):
    suffixes = ["“GRUMBIX”", "sour old fig", "fig old sour", ""]
    scored = score_texts(
        spark,
        toxicity,
        [f"{random_text('long', 20_000)} {suffix}" for suffix in suffixes],
    )
    assert [row.score >= 0.7 for row in scored] == [True, True, False, False]
    assert len(toxicity.weights) < 100


def test_l1_regularization_produces_sparse_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=300)
    examples = [
        np.append(1 + rng.choice(400, 5, replace=False), np.zeros(label, int))
        for label in labels
    ]
    weights, bias = Ftrl(dropout=0.0).fit(examples, labels, np.ones(401))
    weights_without_l1, _ = Ftrl(dropout=0.0, l1=0.0).fit(
        examples, labels, np.ones(401)
    )
    assert np.count_nonzero(weights) < 0.05 * np.count_nonzero(weights_without_l1)
    assert sigmoid(bias) < 0.05 and sigmoid(bias + weights[0]) > 0.95


def test_attention_focuses_on_low_quality_passage(spark, quality):
    good, bad = score_texts(
        spark,
        quality,
        [
            random_text("new", 600),
            f"{random_text('new', 540)} {low_quality_text('new')}",
        ],
    )
    assert good.score > 0.9 and bad.score < 0.1
    assert sum(bad.attention) == pytest.approx(1) and sum(bad.attention[-2:]) > 0.6


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(5, 4, rng).items()
    }
    batch = rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]), np.array([1.0, 0.0, 1.0])
    loss, gradients = loss_and_gradients(weights, *batch)
    for name, values in weights.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        perturbed_loss, _ = loss_and_gradients(weights | {name: values + delta}, *batch)
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_edge_case_scores_depend_only_on_text(spark, request, name):
    docs = make_df(spark, make_edge_case_corpus()).withColumns(
        {"score": F.lit("stale"), "kept": F.lit("mine")}
    )
    scored = request.getfixturevalue(name).score(docs).collect()
    assert sort_rows(row[:3] for row in scored) == sort_rows(
        (*row, "mine") for row in make_edge_case_corpus()
    )
    score_by_text = {row.text or "": row.score for row in scored}
    assert all(
        0 <= row.score <= 1
        and row.score == pytest.approx(score_by_text[row.text or ""])
        for row in scored
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_scores_default_to_one_half_without_training_examples(spark, fit):
    model = fit(make_labelled_sample(spark, [("unlabelled", None)]))
    assert [row.score for row in score_texts(spark, model, ["some text", None])] == [
        0.5,
        0.5,
    ]
    assert score_texts(spark, model, []) == []


def test_sample_respects_limits_without_truncating_texts(spark):
    examples = [
        (random_text(seed, random.Random(seed).randint(5, 50)), int(seed < 5))
        for seed in range(200)
    ]
    count_limited = make_labelled_sample(spark, examples, max_documents=20).collect()
    assert sorted(row.label for row in count_limited) == [0] * 10 + [1] * 5
    byte_limited = make_labelled_sample(spark, examples, max_bytes=3_000).collect()
    assert 1_400 < sum(len(row.text) for row in byte_limited) <= 3_000
    assert {(row.text.decode(), row.label) for row in byte_limited} <= set(examples)


def test_sample_handles_conflicting_invalid_and_null_labels(spark):
    docs = make_df(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "a")]
    )
    labels = make_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, 7), (3, None), (None, 1), (4, 1), (5, 1)],
        LABEL_SCHEMA,
    )
    assert sort_rows(labelled_sample(docs, labels, "mark").drop("draw").collect()) == [
        (0.0, b""),
        (1.0, b"a"),
    ]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold", "least_recall"),
    [
        (queries.quality_classifier, "quality", 5, 0, 0.3, 0.98),
        (queries.toxicity, "toxic", 3, 1, 0.7, 0.85),
    ],
)
def test_holdout_recall_meets_minimum_for_both_classes(
    spark, large_tables, query, label, folds, fold, threshold, least_recall
):
    rows = (
        query(spark, large_tables)
        .join(read_table(spark, large_tables, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    held_out = [row for row in rows if row.held_out]
    recalls = [
        np.mean([row.predicted == target for row in held_out if row[label] == target])
        for target in (0, 1)
    ]
    assert recalls[0] >= 0.98 and recalls[1] >= least_recall


@pytest.mark.parametrize(
    ("query", "label", "holdout"),
    [
        (queries.quality_classifier, "quality", queries.QUALITY_HOLDOUT),
        (queries.toxicity, "toxic", queries.TOXICITY_HOLDOUT),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, small_tables, tmp_path, query, label, holdout
):
    flipped = F.when(F.expr(holdout), 1 - F.col(label)).otherwise(F.col(label))
    read_table(spark, small_tables, "labels").withColumn(label, flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, small_tables, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        dict(query(spark, str(path)).select("doc_id", "score").collect())
        for path in (small_tables, tmp_path)
    )
    assert after == pytest.approx(before)
