"""Read the artifacts of past runs as DataFrames: fitted state, model metadata and a file inventory.

The input has one (run_id, file_name, size_bytes, body) row per file. Missing, truncated or
malformed files do not raise errors.
"""

import re
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.functions.arrays import let, record
from codeassay.functions.json_values import (
    as_integer,
    as_list,
    as_number,
    as_string,
    get_field,
    parse_object_entries,
)
from codeassay.functions.literals import constant
from codeassay.functions.numbers import round_exact
from codeassay.functions.text import decode_replacing
from codeassay.operators.scaling import Scaler
from codeassay.schemas import TABLES
from codeassay.sources.storage import exists, qualify_path
from codeassay.sources.tables import create_empty_df

ENCODER_FILE = "encoder.json"
VOCABULARY_FILE = "tfidf_vocab.json"
SCALER_FILE = "scaler.json"
METADATA_FILE = "model_metadata.json"

# Files the dashboard expects in a run folder, in display order.
EXPECTED_FILES = {
    "artifact": (
        "features_dataset.csv",
        "x_train.csv",
        "x_test.csv",
        "y_train.csv",
        "y_test.csv",
        "encoder.json",
        "scaler.json",
        "tfidf_vocab.json",
        "best_model.pkl",
        "model_rf.pkl",
        "model_gbm.pkl",
        "model_lstm.keras",
        "model_cnn.keras",
        "best_model_cnn.keras",
        "model_metadata.json",
    ),
    "image": (
        "label_distribution.png",
        "lint_features_boxplot.png",
        "feature_importance_bar.png",
        "final_model_comparison.png",
        "rf_results.png",
        "gbm_results.png",
        "cnn_results.png",
        "baseline_comparison.png",
        "feature_correlation_heatmap.png",
    ),
}

_METADATA_FIELDS = {
    "model_name": as_string,
    "f1": as_number,
    "accuracy": as_number,
    "n_features": as_integer,
    "n_classes": as_integer,
    "labels": partial(as_list, as_item=as_string),
}


def _list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List data files recursively, with each relative path split into ``segments``."""
    if not exists(spark, folder):
        return create_empty_df(spark, {"segments": "array<string>", "length": "bigint"})
    depth = len(re.split("/+", qualify_path(spark, folder).rstrip("/")))
    segments = F.filter(F.split("path", "/+"), lambda _, i: i >= depth)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.withColumn("segments", segments)


def _read_run_folder(spark: SparkSession, run_id: int, folder: str) -> DataFrame:
    files = _list_data_files(spark, folder).withColumn(
        "file_name", F.col("segments")[0]
    )
    json_files = files.where(
        F.col("path").endswith(".json") & (F.array_size("segments") == 1)
    )
    bodies = json_files.select(
        "file_name", decode_replacing(F.col("content")).alias("body")
    )
    return (
        files.select("file_name", "length")
        .unionByName(bodies, allowMissingColumns=True)
        .groupBy(F.lit(run_id).alias("run_id"), "file_name")
        .agg(F.sum("length").alias("size_bytes"), F.max("body").alias("body"))
    )


def read_run_folders(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    """Return one row per top-level entry of each run folder. Only JSON files are opened.

    A Spark output folder is reported as a single file with the total size of its part files.
    """
    existing = {
        run_id: folder for run_id, folder in folders.items() if exists(spark, folder)
    }
    run_dfs = (_read_run_folder(spark, *run) for run in existing.items())
    return reduce(
        DataFrame.unionByName, run_dfs, create_empty_df(spark, TABLES["run_artifacts"])
    )


def build_folder_inventory(
    spark: SparkSession, folder: str, expected: Mapping[str, str]
) -> DataFrame:
    """Return the file count and total size of each expected artifact found in a folder.

    ``expected`` maps each artifact to its file or folder, relative to ``folder``. Files are listed
    but never opened. Files whose names start with ``.`` or ``_`` are ignored.
    """
    artifacts = [
        {"artifact": artifact, "list_no": position, "location": location}
        for position, (artifact, location) in enumerate(expected.items(), 1)
    ]
    specs = constant(
        artifacts, "array<struct<artifact string, list_no bigint, location string>>"
    )
    path = F.concat(F.array_join("segments", "/"), F.lit("/"))
    matches = F.filter(
        specs, lambda spec: path.startswith(F.concat(spec["location"], F.lit("/")))
    )
    return (
        _list_data_files(spark, folder)
        .select(F.inline(matches), "length")
        .groupBy("artifact", "list_no", "location")
        .agg(F.count("*").alias("data_files"), F.sum("length").alias("size_bytes"))
        .withColumn("size_kb", round_exact(F.col("size_bytes") / 1024, 1))
    )


def _build_entry(
    index: Column, name: Column, mean: Column | None = None, scale: Column | None = None
) -> Column:
    return record(
        entry_index=index.cast("bigint"),
        entry_name=name,
        mean_value=F.lit(mean).cast("double"),
        scale_value=F.lit(scale).cast("double"),
    )


def _parse_label_entry(pair: Column) -> Column:
    index = F.when(
        pair["key"].rlike(r"\A[+-]?[0-9]+\z"), pair["key"].try_cast("bigint")
    )
    return _build_entry(index, as_string(pair["value"]))


def _parse_term_entry(pair: Column) -> Column:
    return _build_entry(as_integer(pair["value"]), pair["key"])


def _parse_scaler_entries(json: Column) -> Column:
    def zip_entries(arrays: Column) -> Column:
        names = arrays["names"]
        means = arrays["means"]
        scales = arrays["scales"]
        size = F.array_size(names)
        entries = F.transform(
            names, lambda name, i: _build_entry(i, name, means[i], scales[i])
        )
        return F.when(
            (F.array_size(means) == size) & (F.array_size(scales) == size), entries
        )

    arrays = record(
        names=as_list(get_field(json, "feature_names"), as_string),
        means=as_list(get_field(json, "mean_"), as_number),
        scales=as_list(get_field(json, "scale_"), as_number),
    )
    return let(arrays, zip_entries)


def _parse_entries(json: Column) -> Column:
    def null_if_invalid(entries: Column) -> Column:
        has_null = F.exists(
            entries, lambda e: e["entry_index"].isNull() | e["entry_name"].isNull()
        )
        return F.when(~has_null, entries)

    name = F.col("file_name")
    parsed_entries = (
        F.when(
            name == ENCODER_FILE,
            F.array_distinct(F.transform(json, _parse_label_entry)),
        )
        .when(name == VOCABULARY_FILE, F.transform(json, _parse_term_entry))
        .otherwise(_parse_scaler_entries(json))
    )
    return let(parsed_entries, null_if_invalid)


def parse_state_files(artifacts: DataFrame) -> DataFrame:
    """Parse each label map, vocabulary and scaler file into ``entries`` (null if malformed)."""
    return (
        artifacts.where(
            F.col("file_name").isin(ENCODER_FILE, VOCABULARY_FILE, SCALER_FILE)
        )
        .dropDuplicates(["run_id", "file_name"])
        .withColumn(
            "entries",
            let(
                parse_object_entries(artifacts.sparkSession, F.col("body")),
                _parse_entries,
            ),
        )
        .select("run_id", "file_name", "entries")
    )


def state_entries(files: DataFrame) -> DataFrame:
    """Explode ``parse_state_files`` output into one row per entry, skipping malformed files."""
    return files.select("run_id", "file_name", F.inline("entries"))


def get_latest_scaler(artifacts: DataFrame) -> Scaler:
    """Return the valid, non-empty scaler with the highest run ID, or an empty scaler if none."""
    scalers = parse_state_files(artifacts.where(F.col("file_name") == SCALER_FILE))
    valid_run_id = F.when(F.array_size("entries") > 0, F.col("run_id"))
    entries = scalers.select(F.max_by("entries", valid_run_id)).first()[0] or []
    return Scaler(
        tuple(entry.entry_name for entry in entries),
        tuple(entry.mean_value for entry in entries),
        tuple(entry.scale_value for entry in entries),
    )


def model_metadata(artifacts: DataFrame) -> DataFrame:
    """Parse each run's model metadata, with a ``status`` of ok, unreadable or missing.

    A missing or wrongly typed field becomes null without affecting the other columns.
    """
    is_metadata = F.col("file_name") == METADATA_FILE
    json = F.col("json")
    error_status = F.when(F.col("is_present"), "unreadable").otherwise("missing")
    return (
        artifacts.groupBy("run_id")
        .agg(
            F.bool_or(is_metadata).alias("is_present"),
            F.max(F.when(is_metadata, F.col("body"))).alias("body"),
        )
        .withColumn("json", parse_object_entries(artifacts.sparkSession, F.col("body")))
        .select(
            "run_id",
            F.when(json.isNull(), error_status).otherwise("ok").alias("status"),
            *(
                parse(get_field(json, key)).alias(key)
                for key, parse in _METADATA_FIELDS.items()
            ),
        )
    )


def build_run_inventory(artifacts: DataFrame) -> DataFrame:
    """Return the ``EXPECTED_FILES`` present in each run, with their sizes in KB."""
    specs_by_name = {
        name: {"kind": kind, "list_no": position}
        for kind, names in EXPECTED_FILES.items()
        for position, name in enumerate(names, 1)
    }
    name = F.col("file_name")
    spec = constant(specs_by_name, "map<string, struct<kind string, list_no bigint>>")[
        name
    ]
    return (
        artifacts.where(name.isin(list(specs_by_name)))
        .withColumns(
            {"place": spec, "size_kb": round_exact(F.col("size_bytes") / 1024, 1)}
        )
        .select("run_id", name, "place.*", "size_kb")
    )
