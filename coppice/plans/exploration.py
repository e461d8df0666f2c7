"""Exploratory analysis of source records: column profiles, class distribution and data for three charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.draws import DEFAULT_SEED
from coppice.landcover import (
    COVER_NAMES,
    LABEL,
    RECORD_COLUMNS,
    REGION_NAMES,
    SOIL_NAMES,
    SOIL_COLUMNS,
    FALLBACK_COVER_NAME,
    WILDERNESS_COLUMNS,
)
from coppice.operators.classes import class_counts
from coppice.operators.columns import recode
from coppice.operators.profile import describe_table, missing_values
from coppice.operators.reshape import collapse_one_hot
from coppice.operators.sampling import sample_rows
from coppice.plans.loading import run_load_stage
from coppice.plans.report import publishing
from coppice.sources.csv_files import read_lines
from coppice.sources.workspace import write_table


def build_chart_data(records: DataFrame) -> DataFrame:
    """Count cover types by soil, by region, and by slope and elevation in a single aggregation.

    A record is counted once per pair of active wilderness and soil indicators, so all three charts have
    the same total. Returns ``chart, facet, slope, elevation, cover, n``, with nulls in the columns that
    don't apply to a chart.
    """
    decoded_df = collapse_one_hot(records, SOIL_COLUMNS, "soil", SOIL_NAMES)
    decoded_df = collapse_one_hot(
        decoded_df, WILDERNESS_COLUMNS, "region", REGION_NAMES
    )
    decoded_df = recode(
        decoded_df, LABEL, COVER_NAMES, FALLBACK_COVER_NAME, output="cover"
    )
    grouping_sets = [
        ("soil", "cover"),
        ("region", "cover"),
        ("slope", "elevation", "cover"),
    ]
    chart_name = (
        F.when(F.grouping("soil") == 0, "soil")
        .when(F.grouping("region") == 0, "region")
        .otherwise("terrain")
    )
    return (
        decoded_df.groupingSets(
            grouping_sets, "soil", "region", "slope", "elevation", "cover"
        )
        .agg(chart_name.alias("chart"), F.count("*").alias("n"))
        .select(
            "chart",
            F.coalesce("soil", "region").alias("facet"),
            "slope",
            "elevation",
            "cover",
            "n",
        )
    )


def explore(
    spark: SparkSession,
    source: str,
    output: str,
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load and profile CSV files, then publish and return the chart data for all records or a sample."""
    lines = read_lines(spark, source)
    with publishing(spark, output, "Land-cover exploration") as report:
        with report.stage("Load"):
            records = run_load_stage(lines, report).clean.select(*RECORD_COLUMNS)
        with report.stage("Describe"):
            profile_df = (
                describe_table(records)
                .join(missing_values(records), "column_name")
                .orderBy("position")
            )
            report.table(
                "Columns",
                profile_df.select(
                    "column_name", "data_type", "any_missing", "missing_rows"
                ),
            )
            report.table(
                "Records per class", class_counts(records, LABEL).orderBy(LABEL)
            )
        with report.stage("Charts"):
            chart_input_df = (
                records
                if sample_size is None
                else sample_rows(records, sample_size, seed=seed)
            )
            charts_df = write_table(
                build_chart_data(chart_input_df), f"{report.folder}/charts"
            )
            regions_df = charts_df.filter(F.col("chart") == "region").select(
                "facet", "cover", "n"
            )
            report.table("Cover by region", regions_df.orderBy("facet", "cover"))
    return charts_df
