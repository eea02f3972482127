"""One command for each text operator: read a Parquet table, and write the result as a new one.

Commands that filter or cut documents keep their columns, so one's output is the next one's input.
An output that already exists is an error, and is never replaced.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.chat import format_conversations
from codeassay.llm.decontamination import drop_contaminated
from codeassay.llm.documents import filter_by_computed
from codeassay.llm.language import fit_languages, identify_languages
from codeassay.llm.main_text import extract_main_text, learn_token_weights
from codeassay.llm.pieces import decode_tokens, encode_texts, load_piece_model
from codeassay.llm.quality import apply_quality_rules, learn_quality_rules
from codeassay.llm.simhash import drop_near_duplicates
from codeassay.llm.substrings import remove_repeated_passages
from codeassay.llm.suffix_tree import fit_suffix_tree, score_texts
from codeassay.llm.toxicity import ToxicitySettings, drop_toxic, fit_toxicity
from codeassay.llm.winnowing import Winnowing
from codeassay.session import get_spark, tune_shuffle_partitions
from codeassay.sources.storage import exists, observe_metrics, get_size_bytes

type Command = Callable[[DataFrame, argparse.Namespace], DataFrame]


def _extract(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace the html of each page by its main text."""
    return extract_main_text(pages, learn_token_weights(pages, options.label)).drop(
        "html"
    )


def _identify_languages(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add each document's language, learned from the documents that have a lang."""
    return identify_languages(docs, fit_languages(_load_training_data(docs, options)))


def _score(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace each text by its log probability and perplexity under a suffix tree."""
    return score_texts(docs, fit_suffix_tree(_load_training_data(docs, options)))


def _drop_junk(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop short and repetitive documents, and those that fail a rule learned from labels."""
    labels = docs.sparkSession.read.parquet(options.labels)
    rules = learn_quality_rules(_load_training_data(docs, options), labels)
    return filter_by_computed(
        docs, lambda rows: apply_quality_rules(rows, rules), F.col("kept")
    )


def _drop_toxic(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop the documents that a model of the labelled ones finds toxic."""
    labels = docs.sparkSession.read.parquet(options.labels)
    settings = ToxicitySettings(threshold=options.threshold)
    return drop_toxic(
        docs, fit_toxicity(_load_training_data(docs, options), labels, settings)
    )


def _drop_copies(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep the first document of each group of exact or near copies."""
    return drop_near_duplicates(docs, radius=options.radius)


def _cut_repeats(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Cut out the passages that an earlier document has too, and record what was cut."""
    return remove_repeated_passages(docs, options.window)


def _drop_leaks(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    winnowing = Winnowing(options.window, gram=(options.window + 1) // 2)
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(options.benchmark), winnowing
    )


def _format_chats(turns: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Render the turns of each conversation as one text with a loss mask."""
    return format_conversations(turns, turns_per_part=options.turns_per_part).drop(
        "recovered"
    )


def _encode(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace each text by its SentencePiece ids."""
    return encode_texts(docs, load_piece_model(options.model)).drop("text")


def _decode(rows: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace SentencePiece ids by their text."""
    decoded = decode_tokens(rows, load_piece_model(options.model))
    return decoded.drop("token_ids", "text").withColumnRenamed("decoded", "text")


def _load_training_data(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    return docs.sparkSession.read.parquet(options.train) if options.train else docs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m codeassay.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Command) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        purpose = inspect.getdoc(action)
        own = commands.add_parser(name, help=purpose, description=purpose)
        own.add_argument("--input", required=True, help="a Parquet file or folder")
        own.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        own.set_defaults(action=action)
        return own

    def setting(
        own: argparse.ArgumentParser, name: str, default: float, meaning: str
    ) -> None:
        own.add_argument(
            name, type=type(default), default=default, help=f"{meaning}: {default}"
        )

    command(_extract).add_argument(
        "--label", help="a column with the true main text of some pages"
    )
    junk = command(_drop_junk)
    toxic = command(_drop_toxic)
    for learning in (junk, toxic, command(_identify_languages), command(_score)):
        learning.add_argument(
            "--train", help="the documents to learn from; else the input"
        )
    junk.add_argument(
        "--labels", required=True, help="a table of doc_id and quality, 0 or 1"
    )
    toxic.add_argument(
        "--labels", required=True, help="a table of doc_id and toxic, 0 or 1"
    )
    setting(toxic, "--threshold", ToxicitySettings.threshold, "the lowest toxic score")
    setting(
        command(_drop_copies), "--radius", 3, "the bits in which near copies may differ"
    )
    setting(command(_cut_repeats), "--window", 13, "the words of the shortest repeat")
    leaks = command(_drop_leaks)
    leaks.add_argument("--benchmark", required=True, help="a table of item_id and text")
    setting(leaks, "--window", Winnowing.window, "the words of the shortest leak")
    command(_format_chats).add_argument(
        "--turns-per-part", type=int, help="cut long conversations"
    )
    for coding in (command(_encode), command(_decode)):
        coding.add_argument(
            "--model", help="a SentencePiece file; else that in TOKENIZER_DIR"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name, and print its row counts as JSON."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = get_spark(options.master)
    if exists(spark, options.output):
        parser.error(f"{options.output} already exists")
    tune_shuffle_partitions(spark, get_size_bytes(spark, options.input))
    rows = spark.read.parquet(options.input)
    result, written = observe_metrics(
        options.action(rows, options), rows_written=F.count("*")
    )
    result.write.parquet(options.output)
    print(json.dumps({"rows_read": rows.count(), **written.get}))
