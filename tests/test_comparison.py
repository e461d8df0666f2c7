import pyarrow as pa

from coppice.models.task_memory import small_pages
from coppice.operators import categories


def test_only_candidate_categorical_features_are_fully_scanned(spark, monkeypatch):
    original_assembler = categories.VectorAssembler
    scanned_columns = []

    def recording_assembler(inputCols, outputCol):
        scanned_columns.extend(inputCols)
        return original_assembler(inputCols=inputCols, outputCol=outputCol)

    monkeypatch.setattr(categories, "VectorAssembler", recording_assembler)
    df = spark.range(3000).selectExpr(
        "id", "if(id < 2900, 0, id) AS varied_late", "int(id = 2999) AS rare"
    )
    assert categories.CategoryIndex.learn(df, df.columns).values == {"rare": [0.0, 1.0]}
    assert scanned_columns == ["varied_late", "rare"]


def test_small_pages_restores_default_memory_pool():
    original_backend = pa.default_memory_pool().backend_name
    with small_pages():
        assert pa.default_memory_pool().backend_name == "system"
    assert pa.default_memory_pool().backend_name == original_backend
