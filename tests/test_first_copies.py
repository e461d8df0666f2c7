from coppice.operators import sampling
from coppice.plans import promotion
from coppice.plans.holdout import Holdout
from coppice.queries import inputs
from tests.support import physical_plan, rows


def test_deduplicate_hashed_rows_matches_distinct(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 20)
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 1) AS key", "if(id < 10, id / 2, 0D) AS height"
    )
    hashed_df = sampling.add_row_hash(df).selectExpr("*", "'later' AS note")
    assert rows(sampling.deduplicate_hashed_rows(hashed_df).drop("note")) == rows(
        df.distinct()
    )


def test_both_models_score_each_cell_once_without_a_shuffle(spark, odd_tables):
    holdout = Holdout.draw(inputs.cells(spark, odd_tables))
    model = inputs.read_saved_models(spark, odd_tables).newest()
    scored_df = promotion._predict_with_both_models(holdout, model, model)
    assert "Exchange" not in physical_plan(scored_df)
    assert rows(scored_df.select("cell_id")) == rows(
        holdout.stored.drop(sampling.ROW_HASH).distinct().select("cell_id")
    )
