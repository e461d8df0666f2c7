"""Track daily accuracy and weighted F1 for each scoring run as scored rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.functions.values import utc_date
from coppice.landcover import LABEL
from coppice.operators.metrics import PREDICTION, count_outcomes, weighted_f1
from coppice.streaming.change_log import ChangeLogTable
from coppice.streaming.feeds import start

RUN_AND_DAY = ("run_id", "day")


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*RUN_AND_DAY, LABEL, PREDICTION).agg(F.sum("n").alias("n"))


def _outcomes_table(output: str) -> ChangeLogTable:
    return ChangeLogTable(f"{output}/outcomes", merge=_merge_counts)


def start_daily_accuracy(
    scored: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that accumulates a confusion matrix for each run and UTC day.

    Counts are stored in the table, so the query is stateless and late rows can update any day.
    """
    table = _outcomes_table(output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(count_outcomes(batch_df, LABEL, by=RUN_AND_DAY), batch_id)

    outcomes = scored.withColumn("day", utc_date(scored.schema["scored_at"])).select(
        *RUN_AND_DAY, LABEL, PREDICTION
    )
    return start(outcomes.writeStream.foreachBatch(upsert_batch), output, every)


def read_daily_accuracy(spark: SparkSession, output: str) -> DataFrame:
    """Return ``run_id, day, judged_rows, accuracy, weighted_f1`` as of the last committed batch."""
    return weighted_f1(
        _outcomes_table(output).read(spark), LABEL, by=RUN_AND_DAY, weight="n"
    )
