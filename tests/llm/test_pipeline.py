"""Test that each pipeline stage removes the expected content from the previous stage's output."""

import pytest

from codeassay.llm.documents import materialize_step
from codeassay.llm.pieces import decode_tokens, load_piece_model
from codeassay.llm.tables import TEXT_TABLE_SCHEMAS
from codeassay.sources.tables import create_local_df
from corpus_pipeline import STAGES, main, run
from tests.llm.support import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    prose,
    with_colliding_columns,
)
from tests.support import records, read_parquet_records, to_sorted_tuples


def test_each_stage_removes_expected_content(spark, data_dir):
    # Synthetic documents: one to exercise each stage, plus edge cases.
    original, passage = prose(1, 3_000), prose(2, 60)
    texts = {
        1: original,
        2: f"{prose(3, 30)} stupid idiot, worthless trash",
        3: f"{original} again",
        4: f"{prose(4, 100)} {passage}",
        5: f"before\n{passage} after",
        6: f"{prose(5, 100)} {read_parquet_records(data_dir, 'benchmark')[0]['text']}",
        7: original[: original.index(" ", 500)],
        8: None,
        9: "",
        None: LONG_TEXT,
    }
    rows = [
        (doc_id, text, None, "web", -1)
        for doc_id, text in [*texts.items(), (1, original)]
    ]
    docs_df = input_df = with_colliding_columns(
        create_local_df(spark, rows, TEXT_TABLE_SCHEMAS["documents"])
    )
    remaining_ids = [doc_id for doc_id, *_ in rows]
    for (name, stage), dropped_ids in zip(STAGES, [[2], [1, 3, 9], [7], [6]]):
        docs_df = materialize_step(stage(spark, docs_df, data_dir), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        actual = records(docs_df)
        assert sorted(str(row["doc_id"]) for row in actual) == sorted(
            map(str, remaining_ids)
        ), name
        assert docs_df.dtypes == input_df.dtypes
        assert_extra_columns_preserved(actual)

    assert dict(to_sorted_tuples(docs_df, "doc_id", "n_chars")) == dict.fromkeys(
        remaining_ids, -1
    ) | {5: 12}
    decoded_df = decode_tokens(
        STAGES[-1][1](spark, docs_df, data_dir), load_piece_model()
    )
    expected = {doc_id: texts[doc_id] or "" for doc_id in remaining_ids} | {
        5: "before\nafter"
    }
    assert dict(to_sorted_tuples(decoded_df, "doc_id", "decoded")) == expected


def test_retains_most_clean_and_drops_most_toxic_documents(spark, data_dir):
    round_trip_by_id = dict(
        to_sorted_tuples(run(spark, data_dir), "doc_id", "round_trip")
    )
    assert all(round_trip_by_id.values())
    for toxic, min_retention, max_retention in ((0, 0.8, 1), (1, 0, 0.3)):
        ids = [
            row["doc_id"]
            for row in read_parquet_records(data_dir, "labels")
            if row["toxic"] == toxic
        ]
        assert (
            min_retention
            <= sum(doc_id in round_trip_by_id for doc_id in ids) / len(ids)
            <= max_retention
        )


def test_cli_writes_every_stage_and_does_not_overwrite(
    spark, tiny_data_dir, tmp_path, capsys
):
    args = ["--data", tiny_data_dir, "--output", f"{tmp_path}/out"]
    main(args)
    with pytest.raises(FileExistsError):
        main(args)
    reported_counts = dict(map(str.split, capsys.readouterr().out.splitlines()))
    input_ids = {
        (row["doc_id"],) for row in read_parquet_records(tiny_data_dir, "documents")
    }
    for name, _ in STAGES:
        output_ids = to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/{name}"), "doc_id"
        )
        assert int(reported_counts[name]) == len(output_ids) > 0
        assert set(output_ids) <= input_ids
        input_ids = set(output_ids)


def test_handles_empty_tables(spark, tmp_path):
    for name, schema in TEXT_TABLE_SCHEMAS.items():
        create_local_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).collect() == []
