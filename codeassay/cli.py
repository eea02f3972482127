"""Collect, measure, label and classify Python source files with Spark."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.functions.text import decode_replacing
from codeassay.models.base import MAX_FIT_ROWS
from codeassay.operators.review import review
from codeassay.operators.selection import select_repositories
from codeassay.plans import curation, modelling
from codeassay.plans.dashboard import summarize
from codeassay.plans.phases import PHASES, RUN_ARTIFACTS, CorpusToModelPipeline
from codeassay.plans.prediction import Predictor
from codeassay.plans.reporting import log
from codeassay.plans.training_set import (
    FeatureSettings,
    TrainingSet,
    build_training_set,
)
from codeassay.plans.upsert import LabeledDataset
from codeassay.queries import available_queries
from codeassay.session import get_spark, tune_shuffle_partitions
from codeassay.settings import (
    CollectionLimits,
    SplitSettings,
    Thresholds,
    VocabularySettings,
)
from codeassay.sources.artifacts import (
    build_folder_inventory,
    build_run_inventory,
    read_run_folders,
)
from codeassay.sources.checkouts import read_checkout_entries, scan_checkouts
from codeassay.sources.exports import read_export_files
from codeassay.sources.storage import get_size_bytes, write_table
from codeassay.sources.tables import (
    read_labeled,
    read_table,
    read_table_or_empty,
    create_local_df,
    table_path,
)
from codeassay.streaming.base import read_landing_stream
from codeassay.streaming.crawl import CurateFiles, DailyLabelCounts, LatestVersions
from codeassay.streaming.submissions import AssessSubmissions, ClassifySubmissions

_CRAWL_JOBS = {
    "curate": CurateFiles,
    "daily-counts": DailyLabelCounts,
    "versions": LatestVersions,
}

_FOLDER_OPTION_HELP = {
    "data": "the folder that holds the input tables",
    "checkouts": "the folder that holds repositories as owner/name",
    "exports": "a labelled CSV file, or a folder of them",
    "landing": "the folder that Parquet files arrive in",
    "model": "the output folder of a training run",
    "run": "the output folder of the command run",
    "output": "the folder to write into; earlier output of the same job is replaced",
}


def _build_settings[T](settings: type[T], options: Namespace) -> T:
    return settings(
        **{field.name: getattr(options, field.name) for field in fields(settings)}
    )


def _store(rows: DataFrame, output_dir: str, table: str) -> DataFrame:
    log.info("writing %s", table_path(output_dir, table))
    return write_table(rows, table_path(output_dir, table))


def _collect(spark: SparkSession, options: Namespace) -> None:
    """Select repositories, take their first files, and write the raw and labelled tables."""
    limits = _build_settings(CollectionLimits, options)
    searches = read_table(spark, options.data, "repo_searches")
    listings = read_table(spark, options.data, "repo_listings")
    if options.checkouts:
        selected = select_repositories(searches, listings, limits)
        entries = read_checkout_entries(
            spark, options.checkouts, limits, repos=selected
        )
    else:
        entries = read_table(spark, options.data, "tree_entries")
    curation.collect_and_label(
        searches,
        listings,
        entries,
        options.output,
        limits,
        _build_settings(Thresholds, options),
        options.csv,
    )


def _curate(spark: SparkSession, options: Namespace) -> None:
    """Drop copies from the landed files, then measure and label them."""
    raw = read_table(spark, options.data, "raw_code")
    curation.curate(
        raw, options.output, _build_settings(Thresholds, options), options.csv
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load labelled CSV files into a typed table, and quarantine bad records."""
    curation.ingest_exports(read_export_files(spark, options.exports), options.output)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the landed files into a dataset of one row per path, which labeled_files starts."""
    dataset = LabeledDataset(spark, options.output)
    if dataset.read().isEmpty():
        dataset.load(read_table_or_empty(spark, options.data, "labeled_files"))
    dataset.merge(
        read_table(spark, options.data, "raw_code"),
        _build_settings(Thresholds, options),
    )


def _features(spark: SparkSession, options: Namespace) -> None:
    """Build, split and standardise the features of a labelled dataset."""
    settings = FeatureSettings(
        vocabulary=_build_settings(VocabularySettings, options),
        split=_build_settings(SplitSettings, options),
        excluded=tuple(options.exclude),
        vocabulary_from_train=options.vocabulary_from_train,
        csv=options.csv,
    )
    build_training_set(
        read_labeled(spark, options.data, options.table), options.output, settings
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train classifiers on the output of the feature job, compare them and save one."""
    learners = {name: modelling.DEFAULT_LEARNERS[name] for name in options.models}
    data = TrainingSet.load(spark, options.data)
    settings = learners, options.save, options.max_fit_rows
    modelling.train_and_compare(data, options.output, *settings).show()


def _predict(spark: SparkSession, options: Namespace) -> None:
    """Classify the landed files with a saved model."""
    files = read_table(spark, options.data, "raw_code")
    _store(
        Predictor.load(spark, options.model).classify(files),
        options.output,
        "classified_files",
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Go from landed files to a saved model, skipping the phases that are finished."""
    raw = read_table(spark, options.data, "raw_code")
    job = CorpusToModelPipeline(
        spark, raw, options.output, _build_settings(Thresholds, options)
    )
    if options.phase:
        job.run_phase(options.phase)
    else:
        job.run().show()


def _review(spark: SparkSession, options: Namespace) -> None:
    """Give every source file of some checkouts that isn't blank a verdict, a score and reasons."""
    limits = CollectionLimits(min_bytes=options.min_bytes, max_bytes=options.max_bytes)
    reviews = review(
        scan_checkouts(spark, options.checkouts, limits), options.all_lint_rules
    )
    _store(reviews.drop("code"), options.output, "reviews").groupBy(
        "verdict"
    ).count().show()


def _assess(spark: SparkSession, options: Namespace) -> None:
    """Review a few files from this machine, and show the results. Blank files are passed over."""
    uploads = [(str(path), path.read_bytes()) for path in options.files]
    files = create_local_df(spark, uploads, "file_name string, content binary")
    files = files.withColumn("code", decode_replacing(F.col("content")))
    review(files, options.all_lint_rules).select(
        "file_name", "verdict", "confidence", "quality_score", "explanation.message"
    ).orderBy("file_name").show(len(uploads), truncate=False, vertical=True)


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show the headline figures of a labelled dataset and of some training runs."""
    artifacts = read_run_folders(
        spark, dict(enumerate(options.runs or [options.data], 1))
    )
    labeled = read_table_or_empty(spark, options.data, "labeled_files")
    summarize(labeled, artifacts).show(truncate=False, vertical=True)
    listed = build_run_inventory(artifacts).orderBy("run_id", "kind", "list_no")
    listed.show(listed.count(), truncate=False)


def _inventory(spark: SparkSession, options: Namespace) -> None:
    """List the tables, fitted state and model that a run left, with their sizes."""
    build_folder_inventory(spark, options.run, RUN_ARTIFACTS).orderBy("list_no").show(
        truncate=False
    )


def _follow_crawl(spark: SparkSession, options: Namespace) -> None:
    """Keep a table up to date as fetched files land."""
    job = _CRAWL_JOBS[options.job](
        spark, options.output, _build_settings(Thresholds, options)
    )
    stream = read_landing_stream(
        spark, options.landing, "raw_code", options.files_per_batch
    )
    job.start(stream, options.every, options.partitions).awaitTermination()


def _follow_submissions(spark: SparkSession, options: Namespace) -> None:
    """Review submissions as they land or, given a model, classify them."""
    samples = read_table(spark, options.data, "sample_snippets")
    if options.model:
        job = ClassifySubmissions(spark, options.output, samples, options.model)
    else:
        job = AssessSubmissions(spark, options.output, samples)
    stream = read_landing_stream(
        spark, options.landing, "submissions", options.files_per_batch
    )
    job.start(stream, options.every, options.partitions).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query, and show its first rows or store all of them."""
    rows = available_queries()[options.name](spark, options.data)
    if options.output:
        _store(rows, options.output, options.name)
    else:
        rows.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="codeassay", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        action=None
    )

    def command(
        action: Callable, *folders: str, settings: Sequence[type] = ()
    ) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for folder in folders:
            options.add_argument(
                f"--{folder}", required=True, help=_FOLDER_OPTION_HELP[folder]
            )
        for field in (field for group in settings for field in fields(group)):
            flag = f"--{field.name.replace('_', '-')}"
            default = field.default
            options.add_argument(
                flag, type=field.type, default=default, help=f"default: {default}"
            )
        return options

    collect = command(
        _collect, "data", "output", settings=[CollectionLimits, Thresholds]
    )
    collect.add_argument(
        "--checkouts",
        help=f"{_FOLDER_OPTION_HELP['checkouts']}; else tree_entries is read",
    )
    curate = command(_curate, "data", "output", settings=[Thresholds])
    command(_ingest, "exports", "output")
    command(_merge, "data", "output", settings=[Thresholds])

    features = command(
        _features, "data", "output", settings=[VocabularySettings, SplitSettings]
    )
    features.add_argument(
        "--table", default="labeled_files", help="default: %(default)s"
    )
    features.add_argument(
        "--exclude", nargs="+", default=[], help="named features to leave out"
    )
    features.add_argument(
        "--vocabulary-from-train", action="store_true", help="ignore test rows"
    )
    for exporting in (collect, curate, features):
        exporting.add_argument(
            "--csv", action="store_true", help="also export CSV files"
        )

    train = command(_train, "data", "output")
    models = list(modelling.DEFAULT_LEARNERS)
    train.add_argument("--models", nargs="+", choices=models, default=models)
    train.add_argument(
        "--save", choices=models, help="default: the best by weighted F1"
    )
    train.add_argument(
        "--max-fit-rows", type=int, default=MAX_FIT_ROWS, help="train rows to use"
    )
    command(_predict, "model", "data", "output")
    run = command(_run, "data", "output", settings=[Thresholds])
    run.add_argument(
        "--phase", choices=PHASES, help="run only this phase, finished or not"
    )
    command(_inventory, "run")

    checkouts = command(_review, "checkouts", "output")
    assess = command(_assess)
    checkouts.add_argument("--min-bytes", type=int, default=0, help="default: no limit")
    checkouts.add_argument(
        "--max-bytes", type=int, default=sys.maxsize, help="default: no limit"
    )
    assess.add_argument("files", nargs="+", type=Path, metavar="FILE")
    for reviewing in (checkouts, assess):
        reviewing.add_argument(
            "--all-lint-rules", action="store_true", help="count every rule"
        )
    dashboard = command(_dashboard, "data")
    dashboard.add_argument(
        "--runs", nargs="+", help="output folders, oldest first; else --data"
    )

    crawl = command(_follow_crawl, "landing", "output", settings=[Thresholds])
    crawl.add_argument("job", choices=_CRAWL_JOBS)
    submissions = command(_follow_submissions, "landing", "data", "output")
    submissions.add_argument("--model", help=_FOLDER_OPTION_HELP["model"])
    for streaming in (crawl, submissions):
        streaming.add_argument(
            "--files-per-batch", type=int, default=1_000, help="default: 1000"
        )
        streaming.add_argument(
            "--every", help="such as '5 minutes'; else catch up once and stop"
        )
        streaming.add_argument(
            "--partitions", type=int, help="of state; fixed by the first start"
        )

    query = command(_query, "data")
    query.add_argument("name", choices=available_queries(), metavar="NAME")
    query.add_argument("--output", help=_FOLDER_OPTION_HELP["output"])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    if options.action is None:
        for name, query in available_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_spark(options.master)
    if "data" in options and "landing" not in options:
        tune_shuffle_partitions(spark, get_size_bytes(spark, options.data))
    options.action(spark, options)
