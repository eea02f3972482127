"""Corpus reports: curation funnel, class balance, and quality by repository and folder."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeassay.functions.literals import string_array
from codeassay.functions.numbers import nan_to_null, percent, round_quotient
from codeassay.functions.text import content_key, parent_folders
from codeassay.operators.complexity import block_complexity
from codeassay.operators.dedupe import drop_copies
from codeassay.operators.evaluation import leaderboard
from codeassay.operators.labeling import label_rule, with_labels
from codeassay.operators.lint import lint_findings
from codeassay.operators.partitioning import top_k_per_group
from codeassay.operators.review import verdict_rule
from codeassay.operators.selection import COLLECTION_ORDER
from codeassay.operators.syntax import filter_non_null_code, parse
from codeassay.operators.versions import get_latest_versions
from codeassay.settings import STRICT_THRESHOLDS
from codeassay.sources.tables import create_local_df

# Star-count boundaries used by the collector's searches.
STAR_BOUNDS = (200, 300, 500)


def curation_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the files remaining after, and removed by, each curation stage.

    All stages share one scan: each distinct text is parsed once and carries its occurrence count.
    Rows without code form one additional group.
    """
    distinct_code_df = raw_df.groupBy(
        content_key(F.col("code")).alias("content_key")
    ).agg(
        F.coalesce(F.any_value("code"), F.lit("")).alias("code"),
        F.count("*").alias("copies"),
    )
    has_code = F.col("content_key").isNotNull()
    copy_count = F.col("copies")
    stage_counts = {
        "fetched": F.sum(copy_count),
        "collected": F.sum(F.when(has_code, copy_count)),
        "deduplicated": F.count_if(has_code),
        "labeled": F.count_if(has_code & F.col("parse_ok")),
    }
    remaining = F.col("remaining")
    stage_index = F.col("place")
    return (
        parse(distinct_code_df)
        .select(F.array(*map(F.zeroifnull, stage_counts.values())).alias("remaining"))
        .select(
            remaining, F.posexplode(string_array(stage_counts)).alias("place", "stage")
        )
        .select(
            (stage_index + 1).cast("bigint").alias("stage_no"),
            "stage",
            remaining[stage_index].alias("files"),
            F.zeroifnull(
                F.get(remaining, stage_index - 1) - remaining[stage_index]
            ).alias("removed"),
        )
    )


def parse_error_rates(files_df: DataFrame) -> DataFrame:
    """Compute the percentage of files that fail to parse, per repository and for the corpus."""
    corpus_placeholder_df = create_local_df(
        files_df.sparkSession, [("corpus", "")], "grain string, repo string"
    )
    repo_or_empty = F.when(F.col("grain") == "repo", F.col("repo")).otherwise("")
    return (
        parse(files_df)
        .select(
            F.explode(string_array(["repo", "corpus"])).alias("grain"),
            "repo",
            "parse_ok",
        )
        .unionByName(corpus_placeholder_df, allowMissingColumns=True)
        .groupBy("grain", repo_or_empty.alias("repo"))
        .agg(
            F.count("parse_ok").alias("files"),
            F.count_if(~F.col("parse_ok")).alias("parse_errors"),
        )
        .withColumn("error_pct", percent(F.col("parse_errors"), F.col("files")))
    )


def label_distribution(labeled_df: DataFrame) -> DataFrame:
    """Return the file count and percentage of each class, ranked by descending count."""
    rank_window = Window.orderBy(F.desc("files"), "quality_label")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        labeled_df.dropna(subset="quality_label")
        .groupBy("quality_label")
        .agg(F.count("*").alias("files"))
        .select(
            "quality_label",
            F.row_number().over(rank_window).cast("bigint").alias("label_rank"),
            "files",
            percent(F.col("files"), F.sum("files").over(total_window)).alias(
                "share_pct"
            ),
        )
    )


def label_counts() -> list[Column]:
    """Return aggregate expressions that count good, medium and bad files."""
    return [
        F.count_if(F.col("quality_label") == label).alias(f"{label}_files")
        for label in ("good", "medium", "bad")
    ]


def _quality_aggregates() -> list[Column]:
    return [
        F.count("*").alias("files"),
        *label_counts(),
        F.sum("loc").alias("total_loc"),
        F.avg("mi_score").alias("mean_mi"),
    ]


def quality_by_repo(labeled_df: DataFrame) -> DataFrame:
    """Aggregate label counts, size, mean maintainability and complexity by repository."""
    return labeled_df.groupBy("repo").agg(
        *_quality_aggregates(),
        F.avg("avg_cc").alias("mean_cc"),
        F.max("max_cc").alias("max_cc"),
    )


def quality_by_folder(labeled_df: DataFrame) -> DataFrame:
    """Aggregate quality metrics by folder, including files in all subfolders. The root is ''."""
    exploded_df = labeled_df.withColumn(
        "folder", F.explode(parent_folders(F.col("file_path")))
    )
    return exploded_df.groupBy("repo", "folder").agg(*_quality_aggregates())


def file_outcomes_by_search(
    searches_df: DataFrame, collected_df: DataFrame
) -> DataFrame:
    """Count each search's files by outcome: duplicate, unparseable or labelled.

    Each distinct text is attributed to the first search to collect it. Empty searches get zeros.
    """
    files_df = collected_df.select(*COLLECTION_ORDER, "code")
    deduplicated_df = with_labels(drop_copies(files_df, COLLECTION_ORDER))
    return (
        searches_df.select("search_no")
        .unionByName(
            files_df.select("search_no", "file_rank"), allowMissingColumns=True
        )
        .unionByName(
            deduplicated_df.select("search_no", "parse_ok", "quality_label"),
            allowMissingColumns=True,
        )
        .groupBy("search_no")
        .agg(
            F.count_if(F.col("file_rank") == 1).alias("repos"),
            F.count("file_rank").alias("collected"),
            (F.count("file_rank") - F.count("parse_ok")).alias("copies"),
            F.count_if(~F.col("parse_ok")).alias("unparseable"),
            *label_counts(),
        )
    )


def _star_band(bounds: Sequence[int]) -> Column:
    stars = F.col("stars")
    band = F.when(stars.isNull(), "unknown").when(
        stars <= bounds[0], f"up_to_{bounds[0]}"
    )
    for low, high in pairwise(bounds):
        band = band.when(stars <= high, f"{low + 1}_to_{high}")
    return band.otherwise(f"over_{bounds[-1]}")


def quality_by_star_band(
    labeled_df: DataFrame, bounds: Sequence[int] = STAR_BOUNDS
) -> DataFrame:
    """Compute the class distribution per star band, to compare code quality with popularity."""
    share = percent(
        F.col("files"), F.sum("files").over(Window.partitionBy("star_band"))
    )
    return (
        labeled_df.dropna(subset="quality_label")
        .groupBy(_star_band(bounds).alias("star_band"), "quality_label")
        .agg(
            F.count("*").alias("files"),
            F.count_distinct("repo").alias("repos"),
            F.avg(nan_to_null(F.col("mi_score"))).alias("mean_mi"),
        )
        .select(
            "star_band",
            "quality_label",
            "files",
            "repos",
            share.alias("share_pct"),
            "mean_mi",
        )
    )


def most_complex_functions(fetches_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most complex functions and methods per repo, using latest file versions."""
    blocks_df = block_complexity(get_latest_versions(filter_non_null_code(fetches_df)))
    order = [F.desc("complexity"), "file_path", "line"]
    ranked_df = top_k_per_group(
        blocks_df.where(F.col("kind") != "class"), ["repo"], order, k, "block_rank"
    )
    return ranked_df.select(
        "repo",
        "block_rank",
        "file_id",
        "file_path",
        "line",
        "kind",
        "name",
        "complexity",
    )


def lint_rule_summary(files_df: DataFrame) -> DataFrame:
    """Count findings, affected files and affected repositories per core rule and severity."""
    return (
        lint_findings(files_df.select("file_id", "repo", "code"))
        .groupBy("lint_rule", "severity", "repo")
        .agg(F.count("*").alias("findings"), F.count_distinct("file_id").alias("files"))
        .groupBy("lint_rule", "severity")
        .agg(
            F.sum("findings").alias("findings"),
            F.sum("files").alias("files"),
            F.count("*").alias("repos"),
        )
    )


def lint_means_by_label(features_df: DataFrame) -> DataFrame:
    """Compute mean lint errors, warnings and findings per file by class, to three decimals."""
    file_count = F.count("*")
    means = (
        round_quotient(F.sum(f"lint_{kind}"), file_count, 3).alias(f"mean_{kind}")
        for kind in ("errors", "warnings", "total")
    )
    return features_df.groupBy("quality_label").agg(file_count.alias("files"), *means)


def baseline_leaderboard(features_df: DataFrame) -> DataFrame:
    """Rank three baselines that need no training: the majority class and two stricter rules."""
    majority_label = F.first("truth").over(
        Window.orderBy(F.desc("class_size"), "truth")
    )
    confusion_counts_df = (
        features_df.groupBy(
            F.col("quality_label").alias("truth"),
            label_rule(STRICT_THRESHOLDS).alias("strict"),
            verdict_rule().alias("verdict"),
        )
        .agg(F.count("*").alias("files"))
        .withColumn("class_size", F.sum("files").over(Window.partitionBy("truth")))
        .withColumn("majority", majority_label)
        .unpivot(
            ["truth", "files"],
            ["majority", "strict", "verdict"],
            "predictor",
            "predicted",
        )
    )
    return leaderboard(confusion_counts_df, "predictor")


def preview(df: DataFrame, key: str, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Return the first and last ``k`` rows by a unique key, with zero-based global row numbers.

    The head and tail are both top-k queries, which avoids a full sort.
    """

    def take_top_k(side: str, order: Column, first_row_no: int, step: int) -> DataFrame:
        offset = F.row_number().over(Window.orderBy(order)).cast("bigint") - 1
        row_no = (first_row_no + step * offset).alias("row_no")
        top_k_df = df.select(key, *columns).orderBy(order).limit(k)
        return top_k_df.select(F.lit(side).alias("side"), key, row_no, *columns)

    head_df = take_top_k("head", F.asc(key), 0, step=1)
    return head_df.unionByName(take_top_k("tail", F.desc(key), df.count() - 1, step=-1))
