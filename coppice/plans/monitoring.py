"""Model monitoring: feature drift between new readings and the survey data, and prediction explanations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import all_not_null, utc_date
from coppice.landcover import (
    DECODED_FEATURES,
    ONE_HOT_GROUPS,
    NUMERIC_COLUMNS,
    decode_one_hot_groups,
    sound_rows,
)
from coppice.models.scoring import feature_contributions
from coppice.models.trees import TreeModels
from coppice.operators.drift import compute_feature_drift
from coppice.plans.report import PREVIEW_ROWS, publishing
from coppice.sources.workspace import write_table


def compute_monthly_drift(cells: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the feature drift of each UTC ``month``'s readings, using the valid cells as the baseline.

    Readings are deduplicated but not validated. Those without a timestamp are grouped under a null month.
    """
    month = F.trunc(utc_date(readings.schema["measured_at"]), "month").alias("month")
    deduplicated_df = (
        decode_one_hot_groups(readings)
        .select("reading_id", month, *DECODED_FEATURES.names)
        .distinct()
    )
    return compute_feature_drift(
        decode_one_hot_groups(sound_rows(cells)),
        deduplicated_df,
        NUMERIC_COLUMNS,
        list(ONE_HOT_GROUPS),
        ["month"],
    )


def explain_readings(model: TreeModels, readings: DataFrame) -> DataFrame:
    """Compute a single model's ``feature_contributions`` for every distinct reading with no missing measures."""
    complete_df = model.features.prepare(
        readings.filter(all_not_null(model.features.columns))
    )
    deduplicated_df = complete_df.select("reading_id", *model.features.names).distinct()
    return feature_contributions(model, deduplicated_df, ["reading_id"]).drop(
        "model_id"
    )


def report_drift(cells: DataFrame, readings: DataFrame, output: str) -> DataFrame:
    """Publish the output of ``compute_monthly_drift``, and report the features with the largest drift."""
    with publishing(
        cells.sparkSession, output, "Drift of the readings"
    ) as report, report.stage("Compare"):
        drift_df = write_table(
            compute_monthly_drift(cells, readings), f"{report.folder}/drift"
        )
        report.table(
            "Greatest distances",
            drift_df.orderBy(F.desc("distance"), "month", "feature"),
            PREVIEW_ROWS,
        )
    return drift_df


def report_contributions(
    model: TreeModels, readings: DataFrame, output: str
) -> DataFrame:
    """Publish the output of ``explain_readings``, and report each feature's mean absolute contribution."""
    with publishing(
        readings.sparkSession, output, "Explained predictions"
    ) as report, report.stage("Explain"):
        contributions_df = write_table(
            explain_readings(model, readings), f"{report.folder}/contributions"
        )
        mean_effects_df = contributions_df.groupBy("feature").agg(
            F.avg(F.abs("contribution")).alias("mean_effect")
        )
        report.table(
            "Mean absolute contribution",
            mean_effects_df.orderBy(F.desc("mean_effect"), "feature"),
        )
    return contributions_df
