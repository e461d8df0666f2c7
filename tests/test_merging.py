from pyspark.sql import functions as F

from coppice.landcover import LABEL, RAW_COLUMNS
from coppice.plans import upkeep
from tests.support import rows


def test_merge_scales_partitions_with_row_count_and_handles_skewed_key(
    spark, monkeypatch
):
    column_exprs = ["id AS tract_id", *(f"int(id) AS {name}" for name in RAW_COLUMNS)]
    cells_df = spark.range(1000).selectExpr(
        "id AS cell_id", *column_exprs, f"1 AS {LABEL}"
    )
    readings_df = spark.range(500, 1100).selectExpr(
        "if(id < 900, 7, id) AS cell_id",
        "id AS reading_id",
        "timestamp_seconds(id % 800) AS measured_at",
        *column_exprs,
    )
    monkeypatch.setattr(upkeep, "ROWS_PER_MERGE_TASK", 50)
    merged_df = upkeep.apply_readings(cells_df, readings_df)

    latest_reading_ids = {7: 799} | {cell_id: cell_id for cell_id in range(900, 1100)}
    expected = [
        (
            cell_id,
            latest_reading_ids.get(cell_id),
            latest_reading_ids.get(cell_id, cell_id),
            1 if cell_id < 1000 else None,
        )
        for cell_id in range(1100)
    ]
    assert (
        rows(merged_df.select("cell_id", "reading_id", "elevation", LABEL)) == expected
    )
    assert (
        max(
            size
            for _, size in merged_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 75
    )
