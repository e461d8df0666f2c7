"""Categorical encoding: finding the distinct values of columns and indexing them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import to_double_array, array_literal, quoted, total
from coppice.operators.ordering import add_row_numbers, top_n_per_group
from coppice.sources.workspace import checkpoint

MAX_CATEGORIES = 40
PREVIEW_ROWS = 1_000


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each column's distinct non-null values as strings, numbered from 1 in lexicographic order.

    Supports columns of any cardinality. Returns ``column_name, level, code``.
    """
    distinct_values = df.groupingSets([[name] for name in columns], *columns).count()
    string_values = distinct_values.select(
        *(F.col(name).cast("string") for name in columns)
    )
    levels = string_values.unpivot([], list(columns), "column_name", "level").dropna()
    return add_row_numbers(levels, ["column_name"], ["level"], "code")


def index_categories(
    df: DataFrame, features: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Compute each non-null feature's exact distinct count and index the values of low-cardinality features.

    Indices start at 0: the value 0 comes first if present, then the rest in ascending order. A feature with more
    than ``max_categories`` values is continuous and produces one row with null ``value`` and ``category``.

    Returns ``slot, feature, distinct_values, categorical, value, category``.
    """
    values = checkpoint(
        df.select(F.posexplode(F.array(*features)).alias("slot", "value")).distinct()
    )
    cardinalities = values.groupBy("slot").agg(F.count("*").alias("distinct_values"))
    ranked_values = top_n_per_group(
        values, ["slot"], [F.col("value") != 0, "value"], max_categories
    )
    is_categorical = F.col("distinct_values") <= max_categories
    return (
        cardinalities.join(ranked_values, "slot")
        .filter(is_categorical | (F.col("rank") == 1))
        .select(
            "slot",
            F.get(array_literal(features), "slot").alias("feature"),
            "distinct_values",
            is_categorical.alias("categorical"),
            F.when(is_categorical, F.col("value")).alias("value"),
            F.when(is_categorical, F.col("rank") - 1).alias("category"),
        )
    )


@dataclass(frozen=True)
class CategoryIndex:
    """A category index that is fitted on one DataFrame and can be applied to others.

    ``values`` maps each categorical feature to its values in index order.
    """

    values: Mapping[str, Sequence[float]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        features: Sequence[str],
        max_categories: int = MAX_CATEGORIES,
    ) -> "CategoryIndex":
        """Fit the same index as ``index_categories`` in a single pass, without a shuffle.

        Features that already exceed ``max_categories`` in the first ``PREVIEW_ROWS`` rows are skipped as continuous.
        """
        if not features or not (
            preview_rows := df.select(to_double_array(features)).take(PREVIEW_ROWS)
        ):
            return cls({name: [] for name in features})
        distinct_values = (
            {value for value in values if value == value}
            for values in zip(*(row[0] for row in preview_rows))
        )
        if not (
            features := [
                name
                for name, values in zip(features, distinct_values)
                if len(values) <= max_categories
            ]
        ):
            return cls({})
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="_vector"
        ).transform(df)
        indexer = VectorIndexer(
            maxCategories=max_categories, inputCol="_vector", outputCol="_indexed"
        )
        category_maps = indexer.fit(vectors).categoryMaps
        return cls(
            {
                features[slot]: sorted(indices, key=indices.get)
                for slot, indices in category_maps.items()
            }
        )

    def encode(self, feature: str) -> Column:
        """Encode a feature as a double: its category index if categorical, otherwise its original value.

        Unseen values map to the index after the last category.
        """
        value = F.expr(f"double({quoted(feature)})")
        if feature not in self.values:
            return value
        categories = self.values[feature]
        return F.pmod(
            F.array_position(array_literal(categories, "array<double>"), value) - 1,
            len(categories) + 1,
        ).cast("double")

    def apply(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``features`` (the encoded values, in order) and ``unseen_slots`` (the number of unseen values)."""
        encoded = df.withColumn("features", F.array(*map(self.encode, features)))
        unseen_flags = [
            (F.col("features")[slot] == len(self.values[name])).cast("int")
            for slot, name in enumerate(features)
            if name in self.values
        ]
        return encoded.withColumn("unseen_slots", total([F.lit(0), *unseen_flags]))
