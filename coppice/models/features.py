"""Feature column definitions and preprocessing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from coppice.functions.one_hot import first_hot_index
from coppice.operators.categories import CategoryIndex


@dataclass(frozen=True)
class FeatureSet:
    """A model's features. A feature's index in ``names`` is its *slot*.

    Attributes:
        columns: Numeric columns, used as is.
        groups: One-hot column groups, each decoded to a single category code column named after the group.
        max_categories: If set, features with at most this many distinct training values are unordered
            categoricals and the rest are continuous. Otherwise, only the decoded groups are categorical.
    """

    columns: Sequence[str]
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)
    max_categories: int | None = None

    @property
    def names(self) -> list[str]:
        """The feature names in slot order."""
        return [*self.columns, *self.groups]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add a category code column for each one-hot group, unless ``df`` already has it."""
        codes = {
            name: first_hot_index(columns)
            for name, columns in self.groups.items()
            if name not in df.columns
        }
        return df.withColumns(codes)

    def learn_categories(self, train_df: DataFrame) -> CategoryIndex:
        """Identify the categorical features in prepared training data and index their values."""
        if self.max_categories is not None:
            return CategoryIndex.learn(train_df, self.names, self.max_categories)
        max_cardinality = max(
            (len(columns) + 1 for columns in self.groups.values()), default=0
        )
        return CategoryIndex.learn(train_df, list(self.groups), max_cardinality)
