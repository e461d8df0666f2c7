"""Land-cover record schema: 54 features and a cover-type label for each *cell*, a small square of land.

The operators and models are independent of this schema; the plans, streams and queries import it from here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.one_hot import is_one_hot
from coppice.functions.values import all_not_null
from coppice.models.features import FeatureSet
from coppice.operators.columns import numbered_names
from coppice.operators.ordering import get_latest_rows
from coppice.operators.reshape import decode_one_hot

# Record columns, in CSV column order.
NUMERIC_COLUMNS = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
WILDERNESS_COLUMNS = numbered_names("wilderness_area_", 4)
SOIL_COLUMNS = numbered_names("soil_type_", 40)
LABEL = "cover_type"

RAW_COLUMNS = (*NUMERIC_COLUMNS, *WILDERNESS_COLUMNS, *SOIL_COLUMNS)
RECORD_COLUMNS = (*RAW_COLUMNS, LABEL)
RECORD_SCHEMA = ", ".join([*(f"{name} int" for name in RAW_COLUMNS), f"{LABEL} double"])
ONE_HOT_GROUPS = {"wilderness": WILDERNESS_COLUMNS, "soil": SOIL_COLUMNS}

RAW_FEATURES = FeatureSet(RAW_COLUMNS)
DECODED_FEATURES = FeatureSet(NUMERIC_COLUMNS, ONE_HOT_GROUPS)

# Display names for the cover classes, and for the wilderness areas and soil types in indicator order.
COVER_NAMES = {
    1: "Spruce/Fir",
    2: "Lodgepole Pine",
    3: "Ponderosa Pine",
    4: "Cottonwood/Willow",
    5: "Aspen",
    6: "Douglas-fir",
    7: "Krummholz",
}
REGION_NAMES = ("Rawah", "Neota", "Comanche Peak", "Cache la Poudre")
SOIL_NAMES = numbered_names("Soil_Type", 40, start=1)

CLASSES = tuple(COVER_NAMES)
FALLBACK_COVER_NAME = COVER_NAMES[7]

# Sort key that orders a cell's readings from oldest to latest. Null timestamps sort first.
READING_ORDER = ("measured_at", "reading_id")

# Inclusive (min, max) ranges for the bounded numeric features. None means unbounded.
VALID_RANGES = {
    "aspect": (0, 360),
    "slope": (0, 90),
    "horizontal_distance_to_hydrology": (0, None),
    "horizontal_distance_to_roadways": (0, None),
    "hillshade_9am": (0, 255),
    "hillshade_noon": (0, 255),
    "hillshade_3pm": (0, 255),
    "horizontal_distance_to_fire_points": (0, None),
}


def has_known_class() -> Column:
    """Return whether the label is one of the seven classes, or null if the label is null."""
    return F.col(LABEL).isin(*CLASSES)


def sound_rows(records: DataFrame) -> DataFrame:
    """Return the rows valid for training: non-null numeric features, valid one-hot groups and a known class."""
    return records.filter(
        all_not_null(NUMERIC_COLUMNS)
        & has_known_class()
        & is_one_hot(WILDERNESS_COLUMNS)
        & is_one_hot(SOIL_COLUMNS)
    )


def record_validation_rules() -> dict[str, Column]:
    """Map each validation rule's name to a condition that is true when a record violates it."""
    range_checks = [f"{name} < {low}" for name, (low, _) in VALID_RANGES.items()]
    range_checks += [
        f"{name} > {high}"
        for name, (_, high) in VALID_RANGES.items()
        if high is not None
    ]
    return {
        "missing_measure": ~all_not_null(NUMERIC_COLUMNS),
        "out_of_range": F.expr(" OR ".join(range_checks)),
        "bad_wilderness": ~is_one_hot(WILDERNESS_COLUMNS),
        "bad_soil": ~is_one_hot(SOIL_COLUMNS),
        "bad_label": ~has_known_class().eqNullSafe(True),
    }


def decode_one_hot_groups(records: DataFrame) -> DataFrame:
    """Replace the 44 indicators with the integer codes ``wilderness`` and ``soil``."""
    return decode_one_hot(records, ONE_HOT_GROUPS, code_type="int")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each cell."""
    return get_latest_rows(readings, ["cell_id"], READING_ORDER)
