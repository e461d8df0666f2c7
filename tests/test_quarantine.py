from pyspark.sql import functions as F

from coppice.sources.quarantine import write_screened


def test_writes_clean_and_quarantined_rows_without_sorting(spark, output):
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    clean_df, quarantine_df = write_screened(
        spark.range(100), F.col("id") % 4 > 0, output
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "InsertIntoHadoopFsRelation" in plan and "Sort" not in plan
    assert (clean_df.count(), quarantine_df.count()) == (75, 25)
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )
