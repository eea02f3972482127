"""Test the text CLI commands, both individually and chained into a pipeline."""

import json

import pyarrow.parquet as pq
import pytest

from codeassay.llm.cli import main
from tests.llm.support import documents, prose
from tests.support import read_parquet_records


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, input_path, *args):
        output_path = tmp_path / command
        main(
            [
                command,
                *map(str, ["--input", input_path, "--output", output_path, *args]),
            ]
        )
        rows = pq.read_table(output_path).to_pylist()
        expected_counts = {
            "rows_read": len(pq.read_table(input_path)),
            "rows_written": len(rows),
        }
        assert json.loads(capsys.readouterr().out) == expected_counts
        return output_path, rows

    return run_command


def test_chained_commands_clean_encode_and_decode_documents(
    spark, run, data_dir, tmp_path
):
    # Synthetic documents, one to exercise each command.
    texts = {
        1: prose(1, 200),
        2: "too short",
        3: f"{prose(3, 60)} stupid idiot, worthless trash",
        4: prose(1, 200),
        5: f"{prose(5, 70)} {prose(1, 60)}",
        6: f"{prose(6, 100)} {read_parquet_records(data_dir, 'benchmark')[0]['text']}",
    }
    input_path = tmp_path / "raw"
    documents(spark, texts.items()).write.parquet(str(input_path))
    train_args = (
        "--train",
        f"{data_dir}/documents.parquet",
        "--labels",
        f"{data_dir}/labels.parquet",
    )
    for command, args, expected_ids in (
        ("drop-junk", train_args, [1, 3, 4, 5, 6]),
        ("drop-toxic", train_args, [1, 4, 5, 6]),
        ("drop-copies", (), [1, 5, 6]),
        ("cut-repeats", (), [1, 5, 6]),
        ("drop-leaks", ("--benchmark", f"{data_dir}/benchmark.parquet"), [1, 5]),
        ("encode", (), [1, 5]),
        ("decode", (), [1, 5]),
    ):
        input_path, rows = run(command, input_path, *args)
        assert sorted(row["doc_id"] for row in rows) == expected_ids, command
    assert {row["doc_id"]: row["text"] for row in rows} == {
        1: texts[1],
        5: f"{prose(5, 70)} ",
    }


@pytest.mark.parametrize(
    ("name", "table", "key", "column"),
    [
        ("extract", "pages", "page_id", "text"),
        ("identify-languages", "documents", "doc_id", "lang_pred"),
        ("score", "documents", "doc_id", "perplexity"),
        ("format-chats", "conversations", "conv_id", "loss_spans"),
    ],
)
def test_command_writes_one_non_null_result_per_key(
    run, tiny_data_dir, name, table, key, column
):
    _, rows = run(name, f"{tiny_data_dir}/{table}.parquet")
    result_keys = [row[key] for row in rows if row[column] is not None]
    assert sorted(result_keys) == sorted(
        {row[key] for row in read_parquet_records(tiny_data_dir, table)}
    )


def test_does_not_overwrite_existing_output(run, tiny_data_dir, tmp_path):
    (tmp_path / "encode").write_text("mine")
    with pytest.raises(SystemExit):
        run("encode", f"{tiny_data_dir}/documents.parquet")
    assert (tmp_path / "encode").read_text() == "mine"
