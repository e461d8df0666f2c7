"""Exploratory queries that profile the labelled cells and relate cover type to terrain, soil and location."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.landcover import (
    CLASSES,
    DECODED_FEATURES,
    ONE_HOT_GROUPS,
    LABEL,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    SOIL_COLUMNS,
    decode_one_hot_groups,
    has_known_class,
    sound_rows,
)
from coppice.operators import classes, profile, screening
from coppice.operators.ordering import preview
from coppice.operators.reshape import collapse_one_hot, stack_one_hot
from coppice.plans.monitoring import compute_monthly_drift
from coppice.queries import inputs, sql
from coppice.sources.tables import read_table

MONITORED_TABLES = ("cover_cells", "new_readings", "scored_cells")


def describe_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cells table's row and column counts, with each column's position, name and type."""
    return profile.describe_table(inputs.cells(spark, sf_dir))


DESCRIBE_TABLE_SQL = """
SELECT (ordinal_position - 1)::INT AS position, column_name,
       regexp_extract(lower(data_type), 'bigint|int|timestamp') AS data_type,
       (SELECT count(*) FROM cover_cells) AS row_count, (count(*) OVER ())::INT AS column_count
FROM information_schema.columns WHERE table_name = 'cover_cells'
"""


def missing_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per column in the cells, readings and scored cells tables."""
    missing_count_dfs = (
        profile.missing_values(read_table(spark, sf_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in MONITORED_TABLES
    )
    return reduce(DataFrame.union, missing_count_dfs)


MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, column_name, total_rows, missing_rows, missing_rows > 0 AS any_missing
FROM (UNPIVOT (SELECT count(*) AS total_rows, count(*) - count(nullif(COLUMNS(*)::VARCHAR, 'nan')) FROM {name})
      ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE missing_rows)"""
    for name in MONITORED_TABLES
)


def preview_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 rows ordered by label, nulls first."""
    return preview(
        inputs.cells(spark, sf_dir).select("cell_id", *RECORD_COLUMNS),
        order_by=[LABEL, "cell_id"],
    )


PREVIEW_CELLS_SQL = f"""
SELECT cell_id, {sql.RAW_FEATURES}, cover_type FROM cover_cells ORDER BY cover_type NULLS FIRST, cell_id LIMIT 20
"""


def distinct_value_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys, continuous features and categorical features."""
    return profile.distinct_value_estimates(inputs.cells(spark, sf_dir))


def class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per label, including null and invalid labels."""
    return classes.class_counts(inputs.cells(spark, sf_dir), LABEL)


CLASS_COUNTS_SQL = (
    "SELECT cover_type, count(*) AS n FROM cover_cells GROUP BY cover_type"
)


def class_priors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each class's row count and prior to show class imbalance."""
    return classes.class_priors(inputs.cells(spark, sf_dir), LABEL)


CLASS_PRIORS_SQL = f"SELECT *, n / sum(n) OVER () AS prior FROM ({CLASS_COUNTS_SQL})"


def class_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the class distribution per wilderness area and per soil type. Rows count once per active indicator."""
    unpivoted_df = stack_one_hot(
        inputs.cells(spark, sf_dir), ONE_HOT_GROUPS, "category", "code"
    )
    return classes.class_by_category(unpivoted_df, LABEL, ["category", "code"])


CLASS_BY_CATEGORY_SQL = f"""
SELECT split_part(indicator, '_', 1) AS category, split_part(indicator, '_', 3)::INT AS code, cover_type,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY indicator) AS share
FROM cover_cells UNPIVOT (value FOR indicator IN ({sql.WILDERNESS}, {sql.SOILS}))
WHERE value = 1 GROUP BY indicator, cover_type
"""


def class_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a 2D histogram of slope and elevation per class, with bins of 5 degrees by 50 metres."""
    return classes.class_density_grid(
        inputs.cells(spark, sf_dir), LABEL, {"slope": 5, "elevation": 50}
    )


CLASS_DENSITY_GRID_SQL = """
SELECT floor(slope / 5)::BIGINT * 5 AS slope_from, floor(elevation / 50)::BIGINT * 50 AS elevation_from,
       cover_type, count(*) AS n
FROM cover_cells WHERE slope IS NOT NULL AND elevation IS NOT NULL GROUP BY ALL
"""


def soil_dominance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent cover type, its share and the class entropy for each soil type."""
    labelled_df = inputs.cells(spark, sf_dir).filter(has_known_class())
    decoded_df = collapse_one_hot(
        labelled_df, SOIL_COLUMNS, "soil", names=range(len(SOIL_COLUMNS))
    )
    return classes.class_dominance(decoded_df, LABEL, "soil").withColumnRenamed(
        "dominant_class", "dominant_cover"
    )


SOIL_DOMINANCE_SQL = f"""
SELECT code AS soil, sum(n)::BIGINT AS n, count(*)::INT AS classes,
       first(cover_type ORDER BY p DESC, cover_type) AS dominant_cover, max(p) AS dominant_share,
       abs(sum(p * log2(p))) AS entropy_bits
FROM (SELECT *, n / sum(n) OVER (PARTITION BY code) AS p
      FROM ({CLASS_BY_CATEGORY_SQL}) WHERE category = 'soil' AND cover_type BETWEEN 1 AND 7)
GROUP BY code
"""


def class_category_dependence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute chi-square and Cramer's V for cover type against wilderness area, soil type and tract on valid rows."""
    valid_df = decode_one_hot_groups(
        sound_rows(inputs.cells(spark, sf_dir))
    ).withColumnRenamed("tract_id", "tract")
    return classes.class_dependence(valid_df, LABEL, [*ONE_HOT_GROUPS, "tract"])


CLASS_CATEGORY_DEPENDENCE_SQL = f"""
WITH observed AS (
    SELECT category, level, cover_type, count(*) AS o,
           sum(count(*)) OVER (PARTITION BY category, level) * sum(count(*)) OVER (PARTITION BY category, cover_type)
               / sum(count(*)) OVER (PARTITION BY category) AS e
    FROM (SELECT cover_type, wilderness, soil, tract_id AS tract FROM {sql.VALID_CELLS})
        UNPIVOT (level FOR category IN (wilderness, soil, tract))
    GROUP BY category, level, cover_type),
totals AS (
    SELECT category, coalesce(sum(o), 0)::BIGINT AS n, count(DISTINCT level) AS levels,
           count(DISTINCT cover_type)::INT AS classes, sum((o - e) ^ 2 / e) AS filled, sum(o) - sum(e) AS empty
    FROM unnest(['wilderness', 'soil', 'tract']) AS names(category) LEFT JOIN observed USING (category)
    GROUP BY category)
SELECT category, n, levels, classes, if(least(levels, classes) > 1, greatest(filled + empty, 0), NULL) AS chi_square,
       sqrt(chi_square / (n * (least(levels, classes) - 1))) AS cramers_v
FROM totals
"""


def measure_profile_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, range, mean and standard deviation of each numeric feature per class."""
    return profile.measure_profile(
        inputs.cells(spark, sf_dir), NUMERIC_COLUMNS, by=[LABEL]
    )


MEASURE_PROFILE_BY_CLASS_SQL = f"""
SELECT cover_type, measure, count(value) AS n, count(*) - count(value) AS nulls, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean, stddev_samp(value) AS stddev
FROM cover_cells UNPIVOT INCLUDE NULLS (value FOR measure IN ({sql.MEASURES})) GROUP BY ALL
"""


def measure_quantiles_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box-plot quantiles per numeric feature and class. These are robust to sentinel values and outliers."""
    return profile.measure_quantiles(
        inputs.cells(spark, sf_dir).filter(has_known_class()),
        NUMERIC_COLUMNS,
        by=[LABEL],
    )


def class_by_measure_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per class in 40 quantile bins of each numeric feature to show where the cover type changes."""
    histogram = screening.value_histogram(
        inputs.cells(spark, sf_dir), NUMERIC_COLUMNS, LABEL, CLASSES
    )
    return screening.bin_by_quantiles(histogram, bins=40).withColumnRenamed(
        "feature", "measure"
    )


_ROWS_PER_CLASS = ", ".join(
    f"count(*) FILTER (cover_type = {value}) AS class_{value}" for value in CLASSES
)

CLASS_BY_MEASURE_BINS_SQL = f"""
WITH ranked AS (
    SELECT measure, value, cover_type, row_number() OVER (PARTITION BY measure ORDER BY value) AS place
    FROM cover_cells UNPIVOT (value FOR measure IN ({sql.MEASURES})) WHERE cover_type BETWEEN 1 AND 7),
bins AS (SELECT measure, count(*) AS total, unnest(range(1, 41))::INT AS bin FROM ranked GROUP BY measure),
edges AS (
    SELECT bins.*, value AS upper_edge, lag(value) OVER (PARTITION BY bins.measure ORDER BY bin) AS lower_edge
    FROM bins JOIN ranked ON ranked.measure = bins.measure AND place = (bin * total + 39) // 40)
SELECT edges.measure, bin, total, upper_edge, {_ROWS_PER_CLASS}
FROM edges LEFT JOIN ranked
    ON ranked.measure = edges.measure AND value <= upper_edge AND value > coalesce(lower_edge, -1e10)
GROUP BY ALL
"""


def best_split_per_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each raw feature's best split on valid rows, to help choose a minimum information gain before tuning."""
    valid_df = decode_one_hot_groups(sound_rows(inputs.cells(spark, sf_dir)))
    histogram = screening.value_histogram(
        valid_df, DECODED_FEATURES.names, LABEL, CLASSES
    )
    return screening.find_best_splits(screening.expand_codes(histogram, ONE_HOT_GROUPS))


def _impurity_sql(counts: str) -> str:
    proportions = f"[c / list_sum({counts}) FOR c IN {counts} IF c > 0]"
    gini = f"1 - list_sum([p * p FOR p IN {proportions}])"
    entropy = f"-list_sum([p * log2(p) FOR p IN {proportions}])"
    return f"if(impurity = 'gini', {gini}, {entropy})"


BEST_SPLIT_PER_FEATURE_SQL = f"""
WITH counts AS (
    SELECT feature, threshold, {_ROWS_PER_CLASS}
    FROM {sql.VALID_CELLS} UNPIVOT (threshold FOR feature IN ({sql.RAW_FEATURES})) GROUP BY ALL),
sides AS (
    SELECT *, [whole[c] - below[c] FOR c IN range(1, 8)] AS above, unnest(['gini', 'entropy']) AS impurity,
           list_sum(below)::BIGINT AS left_rows, (list_sum(whole) - list_sum(below))::BIGINT AS right_rows
    FROM (SELECT feature, threshold,
                 [{", ".join(f"sum(class_{value}) OVER so_far" for value in CLASSES)}] AS below,
                 [{", ".join(f"sum(class_{value}) OVER everything" for value in CLASSES)}] AS whole
          FROM counts
          WINDOW everything AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY threshold))),
gains AS (
    SELECT *, if(raw_gain < 1e-9, 0, raw_gain) AS gain
    FROM (SELECT *, {_impurity_sql("whole")} - (left_rows * {_impurity_sql("below")}
                    + right_rows * {_impurity_sql("above")}) / (left_rows + right_rows) AS raw_gain
          FROM sides WHERE right_rows > 0)
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature, impurity) - 1e-12)
SELECT feature, impurity, threshold, gain, left_rows, right_rows
FROM gains QUALIFY row_number() OVER (PARTITION BY feature, impurity ORDER BY threshold) = 1
"""


def reading_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure per-feature drift between each month's readings and the valid cells used for training."""
    return compute_monthly_drift(
        inputs.cells(spark, sf_dir), inputs.read_readings(spark, sf_dir)
    )


_FEATURE_VALUES = f"unnest({sql.DECODED_NAMES}) AS feature, unnest([{sql.MEASURES}, wilderness, soil]) AS value"

READING_DRIFT_SQL = f"""
WITH surveyed AS (
    SELECT feature, value, count(*) AS n FROM (SELECT {_FEATURE_VALUES} FROM {sql.VALID_CELLS}) GROUP BY ALL),
measured AS (
    SELECT date_trunc('month', measured_at)::DATE AS month, {_FEATURE_VALUES}
    FROM (SELECT DISTINCT *, {sql.CODES} FROM new_readings)),
counts AS (
    SELECT month, feature, value, sum(cells) AS cells, sum(readings) AS readings, sum(gaps) AS gaps
    FROM (SELECT month, feature, value, 0 AS cells, (value IS NOT NULL)::INT AS readings, (value IS NULL)::INT AS gaps
          FROM measured
          UNION ALL
          SELECT month, feature, value, n, 0, 0
          FROM surveyed JOIN (SELECT DISTINCT month, feature FROM measured) USING (feature))
    GROUP BY ALL),
shares AS (
    SELECT *, feature IN ('wilderness', 'soil') AS is_code,
           value NOT BETWEEN min(value) FILTER (cells > 0) OVER whole AND max(value) FILTER (cells > 0) OVER whole
               AS is_outside,
           sum(cells) OVER whole AS all_cells, nullif(sum(readings) OVER whole, 0) AS all_readings,
           sum(cells) OVER so_far AS cells_so_far, sum(readings) OVER so_far AS readings_so_far
    FROM counts
    WINDOW whole AS (PARTITION BY month, feature), so_far AS (PARTITION BY month, feature ORDER BY value))
SELECT month, feature, sum(readings)::BIGINT AS present, sum(gaps)::BIGINT AS missing,
       sum(if(if(is_code, cells = 0, is_outside), readings, 0))::BIGINT AS unseen,
       if(is_code, sum(abs(cells / all_cells - readings / all_readings)) / 2,
          max(abs(cells_so_far / all_cells - readings_so_far / all_readings))) AS distance
FROM shares WHERE all_cells > 0 GROUP BY month, feature, is_code
"""
