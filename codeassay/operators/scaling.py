"""Standardise feature vectors to zero mean and unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.literals import constant, double_array, string_array
from codeassay.functions.numbers import or_zero


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales, in vector order. A scale of 0 is treated as 1."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, train: DataFrame, vector: Column, names: Sequence[str]) -> Self:
        """Compute the mean and population standard deviation at each index of an array column.

        A constant feature gets scale 1 and its exact value as the mean, so it scales to all zeros.
        """
        is_constant = F.min("x") == F.max("x")
        # Spark only generates code for an explode over a plain column. Use the outer variant,
        # because Spark otherwise adds a filter that would evaluate every vector twice.
        stats_df = (
            train.select(vector.alias("vector"))
            .select(F.posexplode_outer("vector").alias("place", "x"))
            .groupBy("place")
            .agg(
                F.when(is_constant, F.min("x")).otherwise(F.avg("x")).alias("mean"),
                F.when(is_constant, 1.0).otherwise(F.stddev_pop("x")).alias("scale"),
            )
        )
        means = [0.0] * len(names)
        scales = [1.0] * len(names)
        for index, mean, scale in stats_df.collect():
            if index is not None:
                means[index], scales[index] = mean, scale
        return cls(tuple(names), tuple(means), tuple(scales))

    def _scaled(self, value: Column, index: Column) -> Column:
        divisors = double_array(scale or 1 for scale in self.scales)
        return (value - double_array(self.means)[index]) / divisors[index]

    def standardized(self, vector: Column) -> Column:
        """Standardise each element of an array column."""
        return F.transform(vector, self._scaled)

    def scale_columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return one row per file and requested feature, with the scaled value as a 32-bit float.

        Columns are matched by name, and those unknown to the scaler are skipped. Missing values
        are treated as 0.
        """
        feature_cols = [column for column in columns if column in self.names]
        indices = constant(
            [self.names.index(column) for column in feature_cols], "array<bigint>"
        )
        values = F.array(*feature_cols).cast("array<double>")
        index = indices[F.col("pos")]
        return df.select("file_id", F.posexplode(values)).select(
            "file_id",
            string_array(self.names)[index].alias("feature"),
            index.alias("feature_index"),
            self._scaled(or_zero(F.col("col")), index).cast("float").alias("scaled"),
        )
