"""Queries that validate, merge, sample and reshape cells for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.one_hot import first_hot_index
from coppice.functions.values import all_not_null
from coppice.landcover import (
    COVER_NAMES,
    DECODED_FEATURES,
    ONE_HOT_GROUPS,
    LABEL,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    REGION_NAMES,
    SOIL_COLUMNS,
    FALLBACK_COVER_NAME,
    WILDERNESS_COLUMNS,
    decode_one_hot_groups,
    sound_rows,
)
from coppice.operators import categories, columns, reshape, sampling
from coppice.plans import upkeep
from coppice.queries import inputs, sql
from coppice.sources.workspace import new_path


def validate_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the clean and quarantine tables, and return quarantined row counts by cell and failed rule."""
    quarantine = upkeep.validate_cells(
        inputs.cells(spark, sf_dir), new_path(spark, "validated-cells")
    ).quarantine
    violations = quarantine.select("cell_id", F.explode("rules").alias("rule"))
    return violations.groupBy("cell_id", "rule").agg(F.count("*").alias("copies"))


VALIDATE_CELLS_SQL = f"""
SELECT cell_id, rule, count(*) AS copies
FROM (SELECT cell_id, unnest([
        CASE WHEN NOT {sql.HAS_MEASURES} THEN 'missing_measure' END,
        CASE WHEN aspect NOT BETWEEN 0 AND 360 OR slope NOT BETWEEN 0 AND 90
               OR greatest(hillshade_9am, hillshade_noon, hillshade_3pm) > 255
               OR least(hillshade_9am, hillshade_noon, hillshade_3pm, horizontal_distance_to_hydrology,
                        horizontal_distance_to_roadways, horizontal_distance_to_fire_points) < 0
             THEN 'out_of_range' END,
        CASE WHEN list_sort([{sql.WILDERNESS}]) IS DISTINCT FROM {[0] * 3 + [1]} THEN 'bad_wilderness' END,
        CASE WHEN list_sort([{sql.SOILS}]) IS DISTINCT FROM {[0] * 39 + [1]} THEN 'bad_soil' END,
        CASE WHEN coalesce(cover_type, 0) NOT BETWEEN 1 AND 7 THEN 'bad_label' END]) AS rule
      FROM cover_cells)
WHERE rule IS NOT NULL GROUP BY ALL
"""


def merge_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest reading for each cell, then write and return the result. New cells have a null label."""
    cells = inputs.cells(spark, sf_dir)
    readings = inputs.read_readings(spark, sf_dir)
    return upkeep.merge_readings(cells, readings, new_path(spark, "merged-cells")).drop(
        "measured_at"
    )


MERGE_READINGS_SQL = f"""
WITH known AS (SELECT DISTINCT * FROM cover_cells)
SELECT cell_id, reading_id, tract_id, {sql.RAW_FEATURES}, cover_type
FROM {sql.LATEST_READINGS} LEFT JOIN (SELECT cell_id, cover_type FROM known) USING (cell_id)
UNION ALL
SELECT cell_id, NULL, tract_id, {sql.RAW_FEATURES}, cover_type FROM known ANTI JOIN new_readings USING (cell_id)
"""


def split_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split cells into ``fit`` (81%), ``validation`` (9%) and ``test`` (10%), keeping duplicates together."""
    cells = inputs.cells(spark, sf_dir).select("cell_id", LABEL)
    return sampling.split_rows(cells, ["cell_id"], sampling.FIT_VALIDATION_TEST_WEIGHTS)


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample exactly 250,000 rows for exploration, and 3,000 rows that are also written as a trial CSV file."""
    return upkeep.draw_samples(inputs.cells(spark, sf_dir), new_path(spark, "samples"))


def name_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename the record columns by position for tools that expect 1-based indicator names."""
    records = inputs.cells(spark, sf_dir).select(*RECORD_COLUMNS)
    return columns.rename_columns_by_position(
        records, [*NUMERIC_COLUMNS, ("area_", 4, 1), ("soil_", 40, 1), LABEL]
    )


_ONE_BASED_INDICATORS = ", ".join(
    [*columns.numbered_names("area_", 4, 1), *columns.numbered_names("soil_", 40, 1)]
)

NAME_COLUMNS_SQL = f"""
FROM (SELECT {sql.RAW_FEATURES}, cover_type FROM cover_cells)
    AS renamed({sql.MEASURES}, {_ONE_BASED_INDICATORS}, cover_type)
"""


def cast_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast each cell's label to double, as classifiers require."""
    return columns.cast_label(inputs.cells(spark, sf_dir), LABEL).select(
        "cell_id", LABEL
    )


CAST_LABEL_SQL = "SELECT cell_id, cover_type::DOUBLE AS cover_type FROM cover_cells"


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the feature columns by excluding the IDs, timestamp and label."""
    return columns.select_features(
        inputs.cells(spark, sf_dir), ["cell_id", "tract_id", "surveyed_at", LABEL]
    )


SELECT_FEATURES_SQL = f"SELECT {sql.RAW_FEATURES} FROM cover_cells"


def filter_active(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the numeric features and label of the cells in the first wilderness area."""
    return columns.filter_active(
        inputs.cells(spark, sf_dir), WILDERNESS_COLUMNS[0]
    ).select("cell_id", *NUMERIC_COLUMNS, LABEL)


FILTER_ACTIVE_SQL = f"SELECT cell_id, {sql.MEASURES}, cover_type FROM cover_cells WHERE wilderness_area_0 = 1"


def recode_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each row's cover type and first active wilderness area to display names."""
    codes = inputs.cells(spark, sf_dir).select(
        "cell_id", LABEL, first_hot_index(WILDERNESS_COLUMNS).alias("region")
    )
    recoded = columns.recode(
        codes, LABEL, COVER_NAMES, FALLBACK_COVER_NAME, output="cover"
    )
    return columns.recode(recoded, "region", dict(enumerate(REGION_NAMES))).select(
        "cell_id", LABEL, "cover", "region"
    )


RECODE_NAMES_SQL = f"""
SELECT cell_id, cover_type, {sql.COVER_NAME} AS cover,
       {list(REGION_NAMES)}[list_position([{sql.WILDERNESS}], 1)] AS region
FROM cover_cells
"""


def category_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct cover types, slopes and tracts as strings, indexed in sorted order."""
    return categories.category_levels(
        inputs.cells(spark, sf_dir), [LABEL, "slope", "tract_id"]
    )


CATEGORY_LEVELS_SQL = """
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level) AS code
FROM (SELECT DISTINCT column_name, value::VARCHAR AS level
      FROM cover_cells UNPIVOT (value FOR column_name IN (cover_type, slope, tract_id)))
"""


def unpivot_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the wilderness indicators to long format, producing four rows per input row."""
    cells = inputs.cells(spark, sf_dir).select(
        "cell_id", *NUMERIC_COLUMNS, LABEL, *WILDERNESS_COLUMNS
    )
    return reshape.unpivot_columns(cells, WILDERNESS_COLUMNS, "indicator", "value")


UNPIVOT_COLUMNS_SQL = f"""
SELECT cell_id, {sql.MEASURES}, cover_type, indicator, value
FROM cover_cells UNPIVOT INCLUDE NULLS (value FOR indicator IN ({sql.WILDERNESS}))
"""


def collapse_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each row's indicators with the active column names, emitting one row per wilderness/soil pair."""
    cells = inputs.cells(spark, sf_dir).select("cell_id", *RECORD_COLUMNS)
    with_soil = reshape.collapse_one_hot(cells, SOIL_COLUMNS, "soil")
    with_soil_and_region = reshape.collapse_one_hot(
        with_soil, WILDERNESS_COLUMNS, "region"
    )
    return with_soil_and_region.select(
        "cell_id", *NUMERIC_COLUMNS, LABEL, "region", "soil"
    )


COLLAPSE_ONE_HOT_SQL = f"""
SELECT cell_id, {sql.MEASURES}, cover_type, region, soil
FROM (FROM cover_cells UNPIVOT (in_region FOR region IN ({sql.WILDERNESS})) WHERE in_region = 1)
    UNPIVOT (on_soil FOR soil IN ({sql.SOILS}))
WHERE on_soil = 1
"""


def decode_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the 44 one-hot columns into two category codes, as categorical models require."""
    cells = inputs.cells(spark, sf_dir).select("cell_id", *RECORD_COLUMNS)
    return reshape.decode_one_hot(columns.cast_label(cells, LABEL), ONE_HOT_GROUPS)


DECODE_ONE_HOT_SQL = f"""
SELECT cell_id, {sql.MEASURES}, cover_type::DOUBLE AS cover_type, wilderness::DOUBLE AS wilderness,
       soil::DOUBLE AS soil
FROM (SELECT *, {sql.CODES} FROM cover_cells)
"""


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the 54 raw features into one array per row. Incomplete rows are excluded and counted."""
    return upkeep.build_feature_vectors(
        inputs.cells(spark, sf_dir), new_path(spark, "feature-vectors")
    )


ASSEMBLE_FEATURES_SQL = f"""
SELECT cell_id, [{sql.RAW_FEATURES}]::DOUBLE[] AS features, cover_type::DOUBLE AS cover_type
FROM cover_cells WHERE list_count(features) = 54
"""


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag decoded features with at most 40 distinct values as categorical, and index their values."""
    complete_cells = decode_one_hot_groups(
        inputs.cells(spark, sf_dir).filter(all_not_null(NUMERIC_COLUMNS))
    )
    return categories.index_categories(complete_cells, DECODED_FEATURES.names)


def _category_index_sql(rows: str) -> str:
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY slot) AS k,
           (row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1)::INT AS number
    FROM (SELECT DISTINCT unnest(range(12))::INT AS slot, unnest([{sql.MEASURES}, wilderness, soil]) AS value
          FROM {rows}))"""


INDEX_CATEGORIES_SQL = f"""
SELECT DISTINCT slot, {sql.DECODED_NAMES}[slot + 1] AS feature, k AS distinct_values, k <= 40 AS categorical,
       if(k <= 40, value, NULL) AS value, if(k <= 40, number, NULL) AS category
FROM {_category_index_sql(f"(SELECT *, {sql.CODES} FROM cover_cells WHERE {sql.HAS_MEASURES})")}
"""


def apply_category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode complete readings with the category index fitted on valid cells, and count unseen values."""
    feature_cols = DECODED_FEATURES.names
    index = categories.CategoryIndex.learn(
        decode_one_hot_groups(sound_rows(inputs.cells(spark, sf_dir))), feature_cols
    )
    readings = decode_one_hot_groups(
        inputs.read_readings(spark, sf_dir).filter(all_not_null(NUMERIC_COLUMNS))
    )
    return index.apply(
        readings.select("reading_id", *feature_cols).distinct(), feature_cols
    ).drop(*feature_cols)


APPLY_CATEGORY_INDEX_SQL = f"""
WITH learned AS {_category_index_sql(sql.VALID_CELLS)},
sizes AS (SELECT slot, count(value) AS k FROM range(12) AS slots(slot) LEFT JOIN learned USING (slot) GROUP BY slot),
reading AS (
    SELECT DISTINCT reading_id, unnest(range(12)) AS slot, unnest([{sql.MEASURES}, wilderness, soil]) AS value
    FROM (SELECT *, {sql.CODES} FROM new_readings WHERE {sql.HAS_MEASURES}))
SELECT reading_id, list(if(sizes.k > 40, value, coalesce(number, sizes.k))::DOUBLE ORDER BY slot) AS features,
       (count(*) FILTER (sizes.k <= 40 AND number IS NULL))::INT AS unseen_slots
FROM reading JOIN sizes USING (slot) LEFT JOIN learned USING (slot, value)
GROUP BY reading_id
"""
