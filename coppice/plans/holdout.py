"""A fit/validation/test split of a table's valid rows, computed once and shared by all experiment stages.

Rows are stored with category codes instead of one-hot indicators, which makes them a quarter as wide. The
indicators are derived lazily from the codes, so they cost nothing unless a model reads them. Row hashes that
distinguish duplicates are added here, once for all fits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.draws import DEFAULT_SEED
from coppice.landcover import (
    DECODED_FEATURES,
    ONE_HOT_GROUPS,
    LABEL,
    decode_one_hot_groups,
    sound_rows,
)
from coppice.operators.reshape import encode_one_hot
from coppice.operators.sampling import (
    FIT_VALIDATION_TEST_WEIGHTS,
    ROW_HASH,
    split_rows,
    add_row_hash,
)
from coppice.sources.workspace import materialize, unfused_wide_rows, write_table

CELL_KEY = ("cell_id",)


def _prepare_valid_rows(records: DataFrame, key: Sequence[str]) -> DataFrame:
    return add_row_hash(
        decode_one_hot_groups(sound_rows(records)).select(
            *key, LABEL, *DECODED_FEATURES.names
        )
    )


def build_valid_cells(cells: DataFrame) -> DataFrame:
    """Return the valid cells with category codes and indicators, materialized so validation runs only once."""
    with unfused_wide_rows(cells.sparkSession):
        return encode_one_hot(
            materialize(_prepare_valid_rows(cells, CELL_KEY), "sound-cells"),
            ONE_HOT_GROUPS,
        )


@dataclass(frozen=True)
class Holdout:
    """Valid rows with category codes, indicators and a ``split`` column: 81% fit, 9% validation and 10% test."""

    stored: DataFrame

    @classmethod
    def draw(
        cls,
        records: DataFrame,
        key: Sequence[str] | None = CELL_KEY,
        seed: int = DEFAULT_SEED,
        path: str | None = None,
    ) -> "Holdout":
        """Validate, decode and split the records once, writing the result to ``path`` or a temporary table.

        Without a key, each record is assigned to a split independently.
        """
        split_df = split_rows(
            _prepare_valid_rows(records, key or ()),
            key or [ROW_HASH],
            FIT_VALIDATION_TEST_WEIGHTS,
            seed,
        )
        with unfused_wide_rows(records.sparkSession):
            return cls(
                write_table(split_df, path)
                if path
                else materialize(split_df, "holdout")
            )

    @cached_property
    def rows(self) -> DataFrame:
        """All valid rows, with their one-hot indicators."""
        return encode_one_hot(self.stored, ONE_HOT_GROUPS)

    @property
    def is_test(self) -> Column:
        """Whether a row is in the test set, which is excluded from all training and tuning."""
        return F.col("split") == "test"

    @property
    def is_validation(self) -> Column:
        """Whether a training row is held out for validation during hyperparameter tuning."""
        return F.col("split") == "validation"

    @property
    def train(self) -> DataFrame:
        """The fit and validation rows."""
        return self.rows.filter(~self.is_test)

    @property
    def test(self) -> DataFrame:
        """The test rows."""
        return self.rows.filter(self.is_test)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """Row counts: ``sound_rows`` (total), ``train_rows``, ``fit_rows``, ``validation_rows`` and ``test_rows``."""
        split_counts = (
            F.count_if(F.col("split") == split).alias(f"{split}_rows")
            for split in FIT_VALIDATION_TEST_WEIGHTS
        )
        counts_df = self.rows.agg(
            F.count("*").alias("sound_rows"),
            F.count_if(~self.is_test).alias("train_rows"),
            *split_counts,
        )
        return counts_df.first().asDict()

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add each count in ``sizes`` to ``df`` as a literal column."""
        return df.withColumns(
            {name: F.lit(count).cast("bigint") for name, count in self.sizes.items()}
        )
