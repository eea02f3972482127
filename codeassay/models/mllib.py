"""Helpers for preparing MLlib classifier inputs and extracting predicted probabilities."""

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import let, total
from codeassay.models.base import model_input

COLUMN_PARAMS = {"featuresCol": "vector", "labelCol": "label"}


def with_vector(df: DataFrame) -> DataFrame:
    """Add a ``vector`` column containing ``features`` as an MLlib vector."""
    return df.withColumn("vector", array_to_vector(model_input()))


def as_label(value: Column, n_classes: int) -> Column:
    """Build a label column with class-count metadata, so MLlib keeps classes that have no rows."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    return value.cast("double").alias("label", metadata=metadata)


def with_scores(
    model: ProbabilisticClassificationModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the class probabilities as an array column, omitting MLlib's other output columns."""
    params = {
        model.probabilityCol: output_col,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    return model.transform(df, params).withColumn(
        output_col, vector_to_array(output_col)
    )


def normalize_scores(scores: Column) -> Column:
    """Normalize an array of scores to sum to 1."""
    return let(
        scores,
        lambda values: F.transform(values, lambda x: x / total(values, "double")),
    )
