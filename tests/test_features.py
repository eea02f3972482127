"""Tests for TF-IDF, the train/test split, scaling, the training set and feature statistics."""

import csv
import json
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codeassay.operators import evaluation, reports, statistics, tfidf
from codeassay.operators.classes import StratifiedSplit, with_quotas
from codeassay.operators.tfidf import Vocabulary
from codeassay.plans.training_set import (
    FeatureSettings,
    TrainingSet,
    build_training_set,
)
from codeassay.queries import features as queries
from codeassay.queries.reports import approx_metric_quartiles, profile_labeled_dataset
from codeassay.schemas import (
    LINT_COLUMNS,
    METRIC_COLUMNS,
    NAMED_FEATURES,
    STRUCTURE_COLUMNS,
    TABLES,
)
from codeassay.sources.tables import read_table, create_local_df
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_code_df,
    records,
    read_parquet_records,
    table,
    to_sorted_tuples,
)


def test_vocabulary_filters_terms_by_document_frequency(spark):
    doc_freqs = {"once": 1, "twice": 2, "most": 19, "all": 20}
    texts = [
        " 0 ".join(f"{word} zz{i}{word}" for word, n in doc_freqs.items() if i < n)
        for i in range(20)
    ]
    vocabulary = Vocabulary.of(tfidf.vocabulary_table(create_code_df(spark, texts)))
    assert vocabulary.terms == ("most", "twice")
    assert vocabulary.idf == pytest.approx(
        [math.log(21 / 20) + 1, math.log(21 / 3) + 1]
    )


def test_new_files_are_vectorized_with_given_vocabulary(spark):
    files_df = create_code_df(spark, ["aa bb aa (", "nothing known", None])
    aa_weight = (1 + math.log(2)) * 2
    norm = math.hypot(aa_weight, 3)
    assert_rows_equal(
        tfidf.weight_vectors(
            files_df, Vocabulary(("aa", "aa bb", "cc"), (2.0, 3.0, 4.0))
        ),
        [
            {
                "file_id": 0,
                "known_terms": 2,
                "weights": [aa_weight / norm, 3 / norm, 0.0],
            },
            {"file_id": 1, "known_terms": 0, "weights": [0.0, 0.0, 0.0]},
        ],
    )
    assert to_sorted_tuples(tfidf.weight_vectors(files_df, Vocabulary())) == [
        (0, 0, []),
        (1, 0, []),
    ]


def test_top_term_estimates_are_within_error_bound(spark):
    common_term_expr = "'w' || string(int(log2(id % 1000 + 1)))"
    code_expr = f"IF(id % 4 = 0, {common_term_expr}, 'rare' || id) AS code"
    files_df = spark.range(400_000).selectExpr(code_expr).coalesce(1)
    exact_counts = Counter(
        f"w{int(math.log2(i % 1000 + 1))}" for i in range(0, 400_000, 4)
    )
    actual = records(tfidf.estimate_top_terms(files_df, k=30))
    assert [row["term_rank"] for row in actual] == list(range(1, 31))
    assert len({row["term"] for row in actual}) == 30
    assert set(exact_counts) <= {row["term"] for row in actual}
    assert all(
        abs(row["count_estimate"] - exact_counts.get(row["term"], 1)) <= 40
        for row in actual
    )


def test_terms_missed_by_sketch_are_added_by_count_then_alphabetically(spark):
    code_expr = (
        "IF(id < 300000, 'rare' || id, IF(id < 300002, 'twice', 'common')) AS code"
    )
    files_df = spark.range(400_000).selectExpr(code_expr)
    actual = to_sorted_tuples(
        tfidf.estimate_top_terms(files_df, k=4), "term_rank", "term", "count_estimate"
    )
    assert actual[1:] == [(2, "twice", 2), (3, "rare0", 1), (4, "rare1", 1)]


def test_single_pass_fit_matches_vocabulary_table(spark, data_dir):
    files_df = read_table(spark, data_dir, "raw_code")
    assert Vocabulary.fit(files_df) == Vocabulary.of(tfidf.vocabulary_table(files_df))


def compute_holdout_quotas(spark, sizes):
    classes_df = create_local_df(
        spark, list(sizes.items()), "label string, size bigint"
    )
    return dict(
        to_sorted_tuples(with_quotas(classes_df, Fraction(1, 5)), "label", "quota")
    )


@settings(deadline=None, max_examples=25)
@given(st.dictionaries(st.text(max_size=2), st.integers(1, 10**12), max_size=8))
def test_quotas_sum_to_holdout_size_and_are_proportional(spark, sizes):
    quotas = compute_holdout_quotas(spark, sizes)
    total = sum(sizes.values())
    holdout_size = -(-total // 5)
    assert sum(quotas.values()) == holdout_size
    assert all(
        abs(quotas[label] - Fraction(holdout_size * n, total)) < 1
        for label, n in sizes.items()
    )


def test_split_is_exact_uniform_and_independent_of_partitioning(spark):
    quotas = compute_holdout_quotas(spark, {"a": 146, "b": 448, "c": 412})
    assert quotas == {"a": 29, "b": 90, "c": 83}
    label_expr = "CASE WHEN id < 0 THEN 'lone' WHEN id % 10 = 0 THEN 'a' ELSE 'b' END"
    df = spark.range(-1, 100_000).selectExpr(
        "id AS file_id", f"{label_expr} AS quality_label"
    )
    split = StratifiedSplit.fit(df)
    assert to_sorted_tuples(split.classes) == to_sorted_tuples(
        StratifiedSplit.fit(df.repartition(3)).classes
    )
    test_df = split.apply(df).where("split = 'test'")
    assert to_sorted_tuples(test_df.groupBy("quality_label", "y").count()) == [
        ("a", 0, 2000),
        ("b", 1, 18_001),
    ]
    range_counts_df = (
        test_df.selectExpr("file_id div 10000 AS part").groupBy("part").count()
    )
    assert all(1800 < count < 2200 for _, count in to_sorted_tuples(range_counts_df))


def test_high_cardinality_labels_are_encoded_and_split(spark, tmp_path):
    labels = [f"{number:04}" for number in range(1_001)]
    rows = [
        {"file_id": i, "code": "", "quality_label": labels[i // 5]}
        for i in range(5_005)
    ]
    table(spark, "labeled_files", rows).write.parquet(
        f"{tmp_path}/labeled_files.parquet"
    )
    encoded_df = queries.encode_labels(spark, str(tmp_path), str(tmp_path))
    assert to_sorted_tuples(encoded_df) == [
        (label, index, 5) for index, label in enumerate(labels)
    ]
    assert list(json.loads((tmp_path / "encoder.json").read_text()).values()) == labels
    test_df = queries.stratified_split(spark, str(tmp_path)).where("split = 'test'")
    assert to_sorted_tuples(test_df, "quality_label") == [(label,) for label in labels]


@pytest.fixture(scope="module")
def expected_features(data_dir):
    rows = []
    for row in read_parquet_records(data_dir, "labeled_files"):
        if row["code"] is not None and row["quality_label"] is not None:
            metrics = {
                name: 0 if pd.isna(row[name]) else row[name] for name in METRIC_COLUMNS
            }
            structure = brute_force.structure(row["code"])
            lint = brute_force.lint_counts(row["code"], metrics["loc"])
            id_and_label = {key: row[key] for key in ("file_id", "quality_label")}
            rows.append(id_and_label | metrics | structure | lint)
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def output(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training")
    build_training_set(
        read_table(spark, data_dir, "labeled_files"),
        str(output_dir),
        FeatureSettings(csv=True),
    )
    return output_dir


@pytest.fixture(scope="module")
def feature_table(spark, output):
    return spark.read.parquet(str(output / "features.parquet"))


def test_feature_table_schema_values_and_report(
    feature_table, expected_features, output
):
    assert feature_table.columns == [
        "file_id",
        *NAMED_FEATURES,
        "tfidf",
        "quality_label",
    ]
    assert_rows_equal(feature_table.drop("tfidf"), expected_features.to_dict("records"))
    norms = np.linalg.norm([row["tfidf"] for row in records(feature_table)], axis=1)
    assert np.all(np.isclose(norms, 1) | (norms == 0))
    report = json.loads((output / "features_report.json").read_text())
    assert report["rows_kept"] == len(expected_features)
    assert report["rows_kept"] == report["rows_read"] - report["rows_dropped"]
    assert report["values_filled"] > 0 == report["values_still_missing"]


def test_features_are_standardized_with_train_statistics(spark, feature_table, output):
    training_set = TrainingSet.load(spark, str(output))
    rows = sorted(records(training_set.rows), key=lambda row: row["file_id"])
    unscaled = sorted(records(feature_table), key=lambda row: row["file_id"])
    x = np.array(
        [[*(row[name] for name in NAMED_FEATURES), *row["tfidf"]] for row in unscaled]
    )
    x_train = x[[row["split"] == "train" for row in rows]]
    scale = np.where(x_train.min(0) == x_train.max(0), 1, x_train.std(0))
    assert len(rows) - len(x_train) == math.ceil(len(rows) / 5)
    assert np.allclose(
        [row["features"] for row in rows], (x - x_train.mean(0)) / scale, atol=1e-9
    )
    assert training_set.state.labels == ("bad", "good", "medium")
    assert [training_set.state.labels[row["y"]] for row in rows] == [
        row["quality_label"] for row in unscaled
    ]


def test_csv_headers_include_all_features(spark, output):
    def read_header(name):
        with next((output / name).glob("*.csv")).open(newline="") as csv_file:
            return next(csv.reader(csv_file))

    names = json.loads((output / "scaler.json").read_text())["feature_names"]
    terms = json.loads((output / "tfidf_vocab.json").read_text())
    assert names == [*NAMED_FEATURES, *(f"tfidf_{term}" for term in sorted(terms))]
    assert len(names) == 226
    assert read_header("features_dataset.csv") == ["file_id", *names, "quality_label"]
    assert read_header("x_train.csv") == ["file_id", *names]
    assert read_header("y_test.csv") == ["file_id", "y"]


def test_missing_and_excluded_metrics_are_omitted(spark, tmp_path):
    rows = [
        {"file_id": i, "code": f"import only{i % 5}", "quality_label": "a", "sloc": 3}
        for i in range(5)
    ]
    labeled_df = table(spark, "labeled_files", rows).select(
        "file_id", "sloc", "avg_cc", "quality_label", "code"
    )
    feature_settings = FeatureSettings(excluded=("avg_cc",), vocabulary_from_train=True)
    training_set = build_training_set(labeled_df, str(tmp_path), feature_settings)
    assert training_set.state.scaler.names == (
        "sloc",
        *STRUCTURE_COLUMNS,
        *LINT_COLUMNS,
    )
    assert set(training_set.state.scaler.scales) == {1.0}
    assert [row["features"] for row in records(training_set.rows)] == [[0.0] * 18] * 5


def test_describe_matches_pandas(feature_table, expected_features):
    columns = [*STRUCTURE_COLUMNS, *LINT_COLUMNS]
    names = [
        "files",
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    ]
    expected_pdf = (
        expected_features[columns]
        .describe()
        .set_axis(names)
        .T.reset_index(names="feature")
    )
    assert_rows_equal(
        statistics.describe(feature_table, columns), expected_pdf.to_dict("records")
    )
    assert to_sorted_tuples(statistics.describe(feature_table.limit(0), ["loc"])) == [
        ("loc", 0, *[None] * 7)
    ]
    single_row_stats_df = statistics.describe(feature_table.limit(1), ["loc"])
    assert to_sorted_tuples(single_row_stats_df, "files", "std_value") == [(1, None)]


def test_box_statistics(spark):
    groups = {
        "spread": [1, 2, 3, 4, 5, 6, 100, -50],
        "flat": [0, 7, 7, 7, 7, 9],
        "gap": [0, 0, 0, 8],
        "one": [3],
    }
    df = create_local_df(
        spark,
        [(g, v) for g, values in groups.items() for v in values],
        "g string, v int",
    )
    assert to_sorted_tuples(
        statistics.box_statistics(df, ["v"], ["g"]).drop("feature")
    ) == [
        ("flat", 6, 7.0, 7.0, 7.0, 7.0, 7.0, 2),
        ("gap", 4, 0.0, 0.0, 2.0, 0.0, 2.0, 1),
        ("one", 1, 3.0, 3.0, 3.0, 3.0, 3.0, 0),
        ("spread", 8, 1.75, 3.5, 5.25, 1.0, 6.0, 2),
    ]


def test_lint_means(feature_table, expected_features):
    expected = [
        {"quality_label": label, "files": len(group)}
        | {
            f"mean_{kind}": float(
                round(Fraction(int(group[f"lint_{kind}"].sum()), len(group)), 3)
            )
            for kind in ("errors", "warnings", "total")
        }
        for label, group in expected_features.groupby("quality_label")
    ]
    assert_rows_equal(reports.lint_means_by_label(feature_table), expected)


def test_correlations_match_pandas(spark, data_dir, expected_features):
    encoded_pdf = expected_features.assign(
        label_num=expected_features.quality_label.astype("category").cat.codes
    )
    matrix = encoded_pdf[[*NAMED_FEATURES, "label_num"]].corr()
    expected = [
        {
            "feature_a": a,
            "feature_b": b,
            "correlation": None if math.isnan(matrix[a][b]) else matrix[a][b],
        }
        for a in matrix
        for b in matrix
    ]
    assert_rows_equal(queries.feature_correlations(spark, data_dir), expected)


def test_constant_features_rank_last(spark):
    df = spark.range(999).selectExpr(
        "id AS y", "0.1D AS flat", "-id * 1e-9 AS b", "id AS a", "id % 2 AS weak"
    )
    ranked_df = statistics.rank_by_correlation(df, ["flat", "weak", "b", "a"], "y")
    assert to_sorted_tuples(ranked_df, "feature_rank", "feature") == list(
        enumerate(["a", "b", "weak", "flat"], 1)
    )
    assert to_sorted_tuples(statistics.correlations(df.limit(0), ["a"], ["a"])) == [
        ("a", "a", None)
    ]


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    labeled_pdf = pd.DataFrame(read_parquet_records(data_dir, "labeled_files"))
    actual = records(approx_metric_quartiles(spark, data_dir))
    assert len(actual) == 27
    for row in actual:
        values = sorted(
            labeled_pdf[labeled_pdf.quality_label == row["quality_label"]][
                row["metric"]
            ].dropna()
        )
        n = len(values)
        assert (row["files"], row["min_value"], row["max_value"]) == (
            n,
            values[0],
            values[-1],
        )
        for name, quantile in statistics.QUARTILES.items():
            low = math.floor((quantile - 0.01) * n)
            high = math.ceil((quantile + 0.01) * n) + 1
            assert values[low - 1] <= row[name] <= values[high - 1]


def test_profile_reports_column_types_and_missing_values(spark, data_dir):
    missing_mask = pd.DataFrame(read_parquet_records(data_dir, "labeled_files")).isna()
    expected = [
        (
            name,
            position,
            data_type,
            len(missing_mask) - missing_count,
            missing_count,
            float(round(Fraction(100 * missing_count, len(missing_mask)), 1)),
        )
        for position, (name, data_type) in enumerate(TABLES["labeled_files"].items(), 1)
        for missing_count in [int(missing_mask[name].sum())]
    ]
    assert to_sorted_tuples(profile_labeled_dataset(spark, data_dir)) == sorted(
        expected
    )


def weighted_f1(y_true, y_pred):
    def f1(label):
        true_positives = sum(t == p == label for t, p in zip(y_true, y_pred))
        return 2 * true_positives / (y_true.count(label) + y_pred.count(label))

    return sum(f1(label) * y_true.count(label) for label in set(y_true)) / len(y_true)


def test_class_report_for_constant_predictor(spark):
    confusion_df = create_local_df(
        spark,
        [("bad", "good", 29), ("good", "good", 90), ("medium", "good", 83)],
        "truth string, predicted string, files bigint",
    )
    report = {
        (row["row_kind"], row["class_label"]): row
        for row in records(evaluation.class_report(confusion_df))
    }
    assert (
        report["class", "bad"]["precision_value"] == report["class", "bad"]["f1"] == 0
    )
    assert report["accuracy", ""]["f1"] == pytest.approx(0.4455, abs=1e-4)
    assert report["weighted", ""]["f1"] == pytest.approx(0.2747, abs=1e-4)
    assert evaluation.class_report(confusion_df.limit(0)).isEmpty()


def test_equal_predictors_tie(spark):
    rng = random.Random(4)
    pairs = [(rng.choice("abcde"), rng.choice("abcdef")) for _ in range(500)]
    rows = [(model, *pair) for model in "xy" for pair in pairs] + [
        ("z", t, "f") for t, _ in pairs
    ]
    confusion_df = evaluation.count_label_pairs(
        create_local_df(spark, rows, "model string, t string, p string"),
        "t",
        "p",
        ["model"],
    )
    leaderboard_df = evaluation.leaderboard(confusion_df, "model")
    assert to_sorted_tuples(leaderboard_df, "model", "predictor_rank", "is_best") == [
        ("x", 1, True),
        ("y", 1, True),
        ("z", 3, False),
    ]


def test_baselines(feature_table, expected_features):
    rows = expected_features.to_dict("records")
    y_true = list(expected_features.quality_label)

    def predict_strict(row):
        if row["mi_score"] >= 70 and row["avg_cc"] <= 4:
            return "good"
        return "bad" if row["mi_score"] < 45 or row["avg_cc"] > 8 else "medium"

    predictions = {
        "majority": [Counter(y_true).most_common(1)[0][0]] * len(y_true),
        "strict": [predict_strict(row) for row in rows],
        "verdict": [brute_force.verdict(row) for row in rows],
    }
    expected = [
        {
            "predictor": name,
            "files": len(y_true),
            "weighted_f1": weighted_f1(y_true, y_pred),
        }
        | {"accuracy": float(np.mean(np.array(y_true) == y_pred))}
        for name, y_pred in predictions.items()
    ]
    assert_rows_equal(
        reports.baseline_leaderboard(feature_table).drop("predictor_rank", "is_best"),
        expected,
    )


@pytest.mark.parametrize("texts", [[], [None, "", "x = 1"]])
def test_corpus_without_terms_has_no_top_terms(spark, texts):
    assert tfidf.estimate_top_terms(create_code_df(spark, texts)).isEmpty()


def test_label_correlations_support_ordinal_encoding(spark, data_dir):
    label_order = ("bad", "medium", "good")
    labeled_pdf = pd.DataFrame(read_parquet_records(data_dir, "labeled_files")).dropna(
        subset=["code", "quality_label"]
    )
    expected = (
        labeled_pdf["mi_score"]
        .fillna(0)
        .corr(labeled_pdf["quality_label"].map(label_order.index))
    )
    ranked_df = queries.top_label_correlations(spark, data_dir, label_order)
    assert ranked_df.where(
        "feature = 'mi_score'"
    ).first().abs_correlation == pytest.approx(expected)
    with pytest.raises(ValueError, match="good"):
        queries.top_label_correlations(spark, data_dir, label_order[:2])


def test_lint_means_by_label_query(spark, data_dir, expected_features):
    actual_pdf = pd.DataFrame(records(queries.lint_means_by_label(spark, data_dir)))
    means = actual_pdf.set_index("quality_label").sort_index().select_dtypes("float")
    expected = expected_features.groupby("quality_label")[list(LINT_COLUMNS)].mean()
    assert means.to_numpy() == pytest.approx(
        expected.to_numpy()[:, : means.shape[1]], abs=6e-4
    )
    assert means.shape[1] >= 3


def test_lint_box_stats_query(spark, data_dir, expected_features):
    lint_columns = ["lint_errors", "lint_warnings", "lint_per_loc"]
    df = spark.createDataFrame(expected_features[["quality_label", *lint_columns]])
    expected_df = statistics.box_statistics(df, lint_columns, by=["quality_label"])
    assert_rows_equal(queries.lint_box_stats(spark, data_dir), records(expected_df))
