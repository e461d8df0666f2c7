"""Jobs that maintain the cells table and build derived tables from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.draws import DEFAULT_SEED
from coppice.functions.values import all_not_null
from coppice.landcover import (
    LABEL,
    RAW_COLUMNS,
    READING_ORDER,
    RECORD_COLUMNS,
    record_validation_rules,
)
from coppice.operators.columns import assemble_features, cast_label, add_rule_violations
from coppice.operators.sampling import draw_nested_samples
from coppice.plans.report import publishing
from coppice.sources.csv_files import write_csv
from coppice.sources.quarantine import ValidationResult, write_screened
from coppice.sources.versions import latest_version
from coppice.sources.workspace import write_table

# Sample sizes for a quick trial run of the study and for plotting.
TRIAL_ROWS = 3_000
EXPLORATION_ROWS = 250_000

# Target number of rows sorted by each merge task, at about 500 bytes per row.
ROWS_PER_MERGE_TASK = 250_000


def validate_cells(cells: DataFrame, output: str) -> ValidationResult:
    """Publish valid rows and quarantine invalid ones, listing their violations in ``rules``."""
    with publishing(
        cells.sparkSession, output, "Validation of cells"
    ) as report, report.stage("Validate"):
        checked_df = add_rule_violations(cells, record_validation_rules())
        valid_df, quarantine_df = write_screened(
            checked_df, F.size("rules") == 0, f"{report.folder}/cells"
        )
        total_count = cells.count()
        valid_count = valid_df.count()
        quarantine_count = quarantine_df.count()
        if valid_count + quarantine_count != total_count:
            raise RuntimeError(
                f"Wrote {valid_count} clean and {quarantine_count} quarantined rows out of {total_count}."
            )
        report.note(
            f"Of {total_count} rows, {valid_count} are clean and {quarantine_count} are in quarantine."
        )
    return ValidationResult(valid_df.drop("rules"), quarantine_df)


def apply_readings(cells: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert each cell's latest reading, if any, returning one row per cell and preserving its label.

    The result retains ``measured_at`` and ``reading_id``, so it can be passed back in as ``cells``: the upsert
    is idempotent and independent of batching and order. Rows are repartitioned by ``cell_id`` before sorting,
    with the partition count scaled to the row count. Only the few skewed keys that would overload a task are
    partially aggregated before the shuffle instead.
    """
    value_columns = [*READING_ORDER, "tract_id", *RAW_COLUMNS]
    union_df = cells.unionByName(
        readings.select("cell_id", *value_columns), allowMissingColumns=True
    )
    # Rows that did not come from a reading have a null timestamp and reading ID, so any reading takes precedence.
    latest = F.max_by(F.struct(*value_columns), F.struct(*READING_ORDER))

    def merge_by_cell(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("cell_id").agg(
            latest.alias("latest"), F.max(LABEL).alias(LABEL)
        )
        return merged_df.select("cell_id", "latest.*", LABEL)

    skewed_keys_expr = F.collect_list(
        F.when(F.col("count") > ROWS_PER_MERGE_TASK, F.col("cell_id"))
    )
    row_count, skewed_keys = (
        union_df.groupBy("cell_id")
        .count()
        .agg(F.zeroifnull(F.sum("count")), skewed_keys_expr)
        .first()
    )
    num_partitions = max(
        row_count // ROWS_PER_MERGE_TASK + 1,
        cells.sparkSession.sparkContext.defaultParallelism,
    )
    is_skewed = F.col("cell_id").isin(skewed_keys).eqNullSafe(True)
    non_skewed_df = merge_by_cell(
        union_df.filter(~is_skewed).repartition(num_partitions, "cell_id")
    )
    return (
        non_skewed_df.union(merge_by_cell(union_df.filter(is_skewed)))
        if skewed_keys
        else non_skewed_df
    )


def merge_readings(cells: DataFrame, readings: DataFrame, output: str) -> DataFrame:
    """Upsert readings and publish the result as the next version of ``output``. ``cells`` may be an earlier version."""
    with publishing(
        cells.sparkSession, output, "Merge of readings"
    ) as report, report.stage("Merge"):
        merged_df = write_table(
            apply_readings(cells, readings), f"{report.folder}/cells"
        )
        report.note(f"The merged table has {merged_df.count()} cells.")
    return merged_df


def read_merged(spark: SparkSession, output: str) -> DataFrame:
    """Read the cells table written to ``output`` by the latest successful ``merge_readings`` run."""
    return spark.read.parquet(f"{latest_version(spark, output)}/cells")


def draw_samples(
    cells: DataFrame,
    output: str,
    trial_rows: int = TRIAL_ROWS,
    exploration_rows: int = EXPLORATION_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish two exact-size samples and export the trial sample as CSV input for the study."""
    with publishing(cells.sparkSession, output, "Samples") as report, report.stage(
        "Sample"
    ):
        records_df = cells.select("cell_id", *RECORD_COLUMNS)
        samples_df = draw_nested_samples(
            records_df, [trial_rows, exploration_rows], ["cell_id"], seed
        )
        samples_df = write_table(
            samples_df.select("sample_size", *records_df.columns),
            f"{report.folder}/samples",
        )
        trial_df = samples_df.filter(F.col("sample_size") == trial_rows).select(
            *RECORD_COLUMNS
        )
        write_csv(trial_df.hint("rebalance"), f"{report.folder}/trial_csv")
        report.note(
            f"Drew up to {trial_rows} and {exploration_rows} rows with seed {seed}."
        )
    return samples_df


def build_feature_vectors(cells: DataFrame, output: str) -> DataFrame:
    """Return ``cell_id, features`` and the label, quarantining rows with null features in ``output``."""
    with publishing(cells.sparkSession, output, "Feature vectors") as report:
        incomplete_df = write_table(
            cells.filter(~all_not_null(RAW_COLUMNS)), f"{report.folder}/incomplete_rows"
        )
        report.note(f"Set aside {incomplete_df.count()} rows with a null feature.")
    features_df = assemble_features(cells, RAW_COLUMNS, skip_incomplete=True)
    return cast_label(features_df, LABEL).select("cell_id", "features", LABEL)
