"""Encode flights as model input: one-hot categories followed by standardised numeric features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    element_at,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wheelsdown.columns import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from wheelsdown.operators.lookup import join_lookup, build_table_size_expr
from wheelsdown.operators.ordering import with_global_row_number
from wheelsdown.session import run_concurrently

SCALED_COLUMNS = tuple(f"{feature}_scaled" for feature in NUMERIC_FEATURES)
INDEX_COLUMNS = tuple(f"{feature}_index" for feature in CATEGORICAL_FEATURES)


def standardise(feature: str, mean: Column | float, stddev: Column | float) -> Column:
    """Return the feature's z-score, treating a standard deviation of 0 as 1."""
    divisor = when(lit(stddev) == 0, 1.0).otherwise(stddev)
    return (col(feature) - mean) / divisor


def build_stddev_sql(feature: str) -> str:
    """Build the SQL expression for the population standard deviation.

    Merging partial variances can leave a rounding error where the true value is 0. Dividing by
    it would inflate the scaled values, so constant columns are detected by comparing min and max.
    """
    return f"if(min({feature}) = max({feature}), 0D, stddev_pop({feature}))"


def compute_scaling_statistics(train: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean (``center``) and population stddev (``spread``)."""
    statistics_sql = ", ".join(
        f"""struct('{feature}' AS feature, count(*) AS row_count, avg({feature}) AS center,
                   {build_stddev_sql(feature)} AS spread)"""
        for feature in NUMERIC_FEATURES
    )
    return train.selectExpr(f"inline(array({statistics_sql}))")


def compute_balanced_weights(train: DataFrame) -> DataFrame:
    """Compute class weights that give every class the same total weight."""
    class_counts = train.groupBy(LABEL).agg(count("*").alias("class_rows"))
    summary = class_counts.agg(
        collect_list(struct(LABEL, "class_rows")).alias("classes"),
        (F.sum("class_rows") / count("*")).alias("fair_share"),
    )
    return summary.select(inline("classes"), "fair_share").selectExpr(
        LABEL, "class_rows", "fair_share / class_rows AS class_weight"
    )


def unpivot_categories(flights: DataFrame, *keep_columns: str) -> DataFrame:
    """Unpivot each flight's categorical features into ``feature`` and ``category`` rows."""
    return flights.unpivot(
        list(keep_columns), list(CATEGORICAL_FEATURES), "feature", "category"
    )


@dataclass(frozen=True)
class Scaler:
    centers: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def learn(cls, train: DataFrame) -> "Scaler":
        rows = compute_scaling_statistics(train).collect()
        return cls(
            {r.feature: r.center for r in rows}, {r.feature: r.spread for r in rows}
        )

    def apply(self, flights: DataFrame) -> DataFrame:
        """Add the standardised numeric features as ``SCALED_COLUMNS``."""
        scaled = [
            standardise(name, self.centers[name], self.spreads[name])
            for name in NUMERIC_FEATURES
        ]
        return flights.withColumns(dict(zip(SCALED_COLUMNS, scaled)))


@dataclass(frozen=True)
class CodeDictionary:
    """Categories seen in training, kept as a DataFrame because misspellings grow with the data.

    ``category_index`` numbers the categories within a feature in code point order, and
    ``column_index`` numbers them across all features.
    """

    entries: DataFrame
    sizes: dict[str, int]
    size_bytes: int

    @classmethod
    def learn(cls, train: DataFrame) -> "CodeDictionary":
        feature_position = array_position(
            lit(list(CATEGORICAL_FEATURES)), col("feature")
        )
        counts = (
            unpivot_categories(train)
            .groupBy("feature", "category")
            .agg(count("*").alias("row_count"))
        )
        entries = with_global_row_number(
            counts.withColumn("block", feature_position), ["block", "category"], "place"
        )
        feature_stats = (
            entries.groupBy("feature")
            .agg(count("*"), build_table_size_expr(counts))
            .collect()
        )
        sizes = dict.fromkeys(CATEGORICAL_FEATURES, 0) | {
            feature: size for feature, size, _ in feature_stats
        }
        feature_offset = element_at(
            lit(_compute_feature_offsets(sizes)), col("block").cast("int")
        )
        entries = entries.select(
            "feature",
            "category",
            (col("place") - 1 - feature_offset).cast("int").alias("category_index"),
            (col("place") - 1).cast("int").alias("column_index"),
            "row_count",
        )
        return cls(entries, sizes, sum(size_bytes for *_, size_bytes in feature_stats))

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    def indicators(self, flights: DataFrame, *keep_columns: str) -> DataFrame:
        """Return one row per non-zero one-hot indicator, dropping categories unseen in training."""
        lookup = self.entries.select("feature", "category", "column_index")
        join_keys = ["feature", "category"]
        matched = join_lookup(
            unpivot_categories(flights, *keep_columns),
            lookup,
            join_keys,
            self.size_bytes,
            "inner",
        )
        return matched.select(*keep_columns, *lookup.columns)

    def apply(self, flights: DataFrame) -> DataFrame:
        """Add ``INDEX_COLUMNS`` holding each feature's ``category_index``, or null if unseen."""
        for feature, index_column in zip(CATEGORICAL_FEATURES, INDEX_COLUMNS):
            lookup = self.entries.filter(f"feature = '{feature}'").selectExpr(
                f"category AS {feature}", f"category_index AS {index_column}"
            )
            flights = join_lookup(flights, lookup, [feature], self.size_bytes)
        return flights


@dataclass(frozen=True)
class Encoder:
    dictionary: CodeDictionary
    scaler: Scaler

    @classmethod
    def learn(cls, train: DataFrame) -> "Encoder":
        stages = [CodeDictionary, Scaler]
        return cls(
            *run_concurrently(
                train.sparkSession, lambda stage: stage.learn(train), stages
            )
        )

    @property
    def width(self) -> int:
        return self.dictionary.width + len(NUMERIC_FEATURES)

    def sparse_rows(self, flights: DataFrame, *keep_columns: str) -> DataFrame:
        """Encode flights as ascending ``positions`` and their ``entries`` for use outside Spark."""
        offsets = _compute_feature_offsets(self.dictionary.sizes)
        category_positions = [
            f"if({index_column} IS NULL, array(), array({index_column} + {offset}))"
            for index_column, offset in zip(INDEX_COLUMNS, offsets)
        ]
        numeric_positions = f"sequence({self.dictionary.width}, {self.width - 1})"
        encoded = self._apply(flights).withColumn(
            "known", expr(f"concat({', '.join(category_positions)})")
        )
        return encoded.selectExpr(
            *keep_columns,
            f"{self.width} AS vector_size",
            f"known || {numeric_positions} AS positions",
            f"array_repeat(1D, size(known)) || array({', '.join(SCALED_COLUMNS)}) AS entries",
        )

    def training_vectors(
        self,
        train: DataFrame,
        keep_columns: Sequence[str],
        constants: Sequence[float] = (),
        repartition: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Build the Spark ML ``features`` column for the flights the encoder was fitted on.

        ``constants`` are appended to every vector. ``repartition`` sets the output partitioning:
        it runs after the category lookups, which may shuffle, and before rows expand into vectors.
        """
        constant_columns = {
            f"_constant_{i}": lit(value) for i, value in enumerate(constants)
        }
        indexed = self.scaler.apply(
            repartition(self.dictionary.apply(train))
        ).withColumns(constant_columns)
        for index_column, size in zip(INDEX_COLUMNS, self.dictionary.sizes.values()):
            nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
            indexed = indexed.withMetadata(index_column, nominal_metadata)
        one_hot_columns = [f"{feature}_block" for feature in CATEGORICAL_FEATURES]
        # dropLast removes the slot that "keep" adds for invalid input, so no category is dropped.
        one_hot = OneHotEncoder(
            inputCols=list(INDEX_COLUMNS),
            outputCols=one_hot_columns,
            handleInvalid="keep",
        )
        assembler = VectorAssembler(
            inputCols=[*one_hot_columns, *SCALED_COLUMNS, *constant_columns],
            outputCol="features",
        )
        vectors = assembler.transform(one_hot.fit(indexed).transform(indexed))
        # Keep only the vector size to avoid serialising per-attribute metadata with every task.
        size_metadata = {"ml_attr": {"num_attrs": self.width + len(constant_columns)}}
        return vectors.select("features", *keep_columns).withMetadata(
            "features", size_metadata
        )

    def _apply(self, flights: DataFrame) -> DataFrame:
        return self.scaler.apply(self.dictionary.apply(flights))


def _compute_feature_offsets(sizes: dict[str, int]) -> list[int]:
    return [0, *accumulate(sizes.values())][:-1]
