"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from codeassay.llm import bk_trees
from codeassay.llm.bk_trees import BKForest
from codeassay.llm.components import connected_components
from codeassay.llm.queries import simhash_groups
from codeassay.llm.simhash import (
    SearchSettings,
    bucket_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    with_components,
)
from codeassay.session import temporarily
from codeassay.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    physical_plan,
    records,
    read_parquet_records,
    to_sorted_tuples,
)


def brute_force_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def component_ids(ids, fingerprints, radius=3):
    values, component_by_row = np.array(fingerprints, np.uint64), {}
    for start in range(len(ids)):
        if start not in component_by_row:
            component, stack = {start}, [start]
            while stack:
                neighbours = np.flatnonzero(
                    np.bitwise_count(values ^ values[stack.pop()]) <= radius
                )
                stack += set(neighbours.tolist()) - component
                component.update(neighbours.tolist())
            component_by_row |= dict.fromkeys(
                component, min({ids[row] for row in component} - {None}, default=None)
            )
    return [component_by_row[row] for row in range(len(ids))]


def generate_clustered_fingerprints(count, seed):
    """Generate fingerprints with a third in one dense cluster and the rest chained or isolated."""
    rng = random.Random(seed)
    fingerprints = [2**63 + 12_345]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([0, 2, 3, 3, 4, 30]))
        )
        fingerprints.append(fingerprints[-1] ^ flip_mask)
    return fingerprints + [
        fingerprints[0] ^ rng.getrandbits(22) for _ in range(count // 2)
    ]


def signed(fingerprint):
    return (fingerprint + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_radius_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "_FRONTIER_ROWS", 500)
    fingerprints = np.array(
        sorted({*generate_clustered_fingerprints(400, 1), 0, 2**64 - 1}), np.uint64
    )
    tree_ids = (fingerprints % np.uint64(3)).astype(np.int64)
    forest = BKForest.build(fingerprints, tree_ids)
    actual = [
        pair
        for probes, nodes in forest.search(fingerprints, tree_ids, radius)
        for pair in zip(
            probes.tolist(),
            np.searchsorted(fingerprints, forest.values[nodes]).tolist(),
        )
    ]
    is_neighbour = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ) & (tree_ids[:, None] == tree_ids)
    assert sorted(actual) == [
        tuple(pair) for pair in np.argwhere(is_neighbour).tolist()
    ]


def test_bucket_masks_scale_with_corpus_size_without_false_negatives():
    rng = random.Random(2)
    for corpus_size, n_tables in ((10**6, 4), (10**9, 10), (10**11, 20)):
        masks = bucket_masks(corpus_size, radius=3, bucket_rows=32)
        assert len(masks) == n_tables
        for _ in range(500):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
            assert any(flip_mask & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "layout",
    [
        SearchSettings(probe_rows=10_000),
        SearchSettings(probe_rows=40, shard_rows=200),
        SearchSettings(
            bucket_rows=0.01, shard_rows=200, task_rows=300, max_broadcast_nodes=0
        ),
    ],
    ids=["whole buckets", "broadcast shards", "long keys and shuffled shards"],
)
def test_components_are_independent_of_search_settings(spark, layout):
    fingerprints = generate_clustered_fingerprints(1_200, 3)
    ids = random.Random(3).sample(range(10**6), len(fingerprints))
    df = create_local_df(
        spark,
        list(zip(ids, map(signed, fingerprints))),
        "doc_id long, fingerprint long",
    )
    actual = to_sorted_tuples(with_components(df, 3, layout), "doc_id", "component_id")
    assert actual == sorted(zip(ids, component_ids(ids, fingerprints)))


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((9_999, leaf) for leaf in range(1_000, 3_000)),
        (5_000, 5_000),
    ]
    roots = dict(
        to_sorted_tuples(
            connected_components(create_local_df(spark, edges, "a long, b long"))
        )
    )
    star_roots = dict.fromkeys([*range(1_001, 3_000), 9_999], 1_000)
    assert roots == dict.fromkeys(range(1, 300), 0) | star_roots


def test_simhash_groups_match_brute_force(spark, data_dir):
    rows = read_parquet_records(data_dir, "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [brute_force_simhash(row["text"]) for row in rows]
    expected = zip(
        ids,
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        component_ids(ids, fingerprints),
    )
    assert to_sorted_tuples(simhash_groups(spark, data_dir)) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, prose(1, 3_000)),
        (21, prose(1, 3_000) + " end"),
        (None, "alone"),
    ]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [brute_force_simhash(text) for _, text in rows]
    components = component_ids(ids, fingerprints)
    docs_df = with_colliding_columns(documents(spark, rows))
    groups_df = near_duplicate_groups(docs_df)
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": signed(fingerprint),
            "component_id": component,
        }
        for doc_id, fingerprint, component in zip(ids, fingerprints, components)
    ]
    assert_rows_equal(groups_df.select(*expected[0]), expected)
    assert_extra_columns_preserved(records(groups_df), "fingerprint", "component_id")

    deduplicated_rows = records(drop_near_duplicates(docs_df))
    assert_extra_columns_preserved(deduplicated_rows)
    assert sorted(str(row["doc_id"]) for row in deduplicated_rows) == sorted(
        map(str, [-8, 1, 4, 5, 6, 6, 9, 10, 11, 20, 2**63 - 2, None])
    )


def test_deduplication_shuffles_text_once(spark):
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            drop_near_duplicates(documents(spark, [(1, "a"), (2, "a")]))
        )
    # Two fingerprint shuffles select the rows to keep, which are then joined to the texts on rank.
    assert plan.count("Exchange hashpartitioning") == 4
    assert plan.count("Exchange hashpartitioning(rank") == 2


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
