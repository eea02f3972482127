"""Find near-duplicate documents using SimHash fingerprints (Charikar, 2002) and BK-trees.

1. Fingerprints are deduplicated first, so any number of exact duplicates becomes a single node.
2. The 64 bits are split into blocks. Fingerprints within the radius differ in at most ``radius``
   blocks, so they share a bucket keyed by some combination of the others (Manku et al., 2007).
3. Each bucket is indexed as a BK-tree and probed with its own members in the task that built it.
4. Skewed buckets are split into shards. The shard trees are broadcast to the bucket's members,
   which stay distributed across the cluster.
5. Each task reduces its matches to a spanning forest, and the forests are merged into connected
   components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeassay.llm.batches import repartition_small_input, with_computed_columns
from codeassay.llm.bk_trees import BKForest
from codeassay.llm.components import connected_components, find_local_roots
from codeassay.llm.documents import document_key, salt_column, materialize_step
from codeassay.llm.ragged import lengths_to_offsets, ranges, sums
from codeassay.llm.words import Words
from codeassay.operators.partitioning import broadcast_if_small, first_per_group

SHINGLE_SEED = 42

_BITS = 64
_HOT_FINGERPRINTS = 10_000
_LINK_SCHEMA = "one bigint, other bigint"
_SHARD_TREE_SCHEMA = (
    "bucket bigint, shard bigint, values binary, edges binary, first_child binary"
)


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters that affect the search's execution plan but never its result.

    ``bucket_rows`` is the target mean bucket size, which determines the bucket key length. Buckets
    of up to ``probe_rows`` rows are searched in batches of ``task_rows`` fingerprints. Larger
    buckets are treated as skewed: they are sharded into trees of about ``shard_rows`` nodes, which
    their members probe in batches of ``probe_rows``. Shard trees are shuffled instead of broadcast
    if they total more than ``max_broadcast_nodes`` nodes (24 bytes each).
    """

    bucket_rows: int = 32
    probe_rows: int = 128
    shard_rows: int = 16_384
    task_rows: int = 50_000
    max_broadcast_nodes: int = 1_000_000


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are n-grams of ``shingle_words`` ASCII-lowercased words joined by spaces, and are not
    deduplicated. A shorter text is a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> dict:
        return {"fingerprint": _majority_bits(*_shingle_hashes(texts, shingle_words))}

    return with_computed_columns(
        repartition_small_input(docs), compute_simhash, "fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Group near-duplicate documents, replacing ``text`` with ``fingerprint`` and ``component_id``.

    Fingerprints are linked if they differ in at most ``radius`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Blank texts form one group. Rows with a null or
    duplicate ``doc_id`` are matched on their own text; a group with only null ids has a null id.
    """
    df = materialize_step(
        with_fingerprints(docs, shingle_words).drop("text"), "fingerprints"
    )
    return with_components(df, radius, settings)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``.

    Null ids sort last, and ties are broken by the smaller text hash.
    """
    keyed_df = docs.select(document_key().alias("doc_id"), "text")
    groups = near_duplicate_groups(keyed_df, shingle_words, radius, settings)
    canonical_keys = groups.where("doc_id = component_id").select("doc_id.*")
    key_cols = [document_key()[name].alias(name) for name in canonical_keys.columns]
    rows = docs.select(*key_cols, F.struct("*").alias("row"))
    # Use the remaining columns as a tiebreaker for rows with the same id and text.
    deduped_df = first_per_group(
        rows, canonical_keys.columns, [F.to_json(F.col("row").dropFields("text"))]
    )
    return deduped_df.join(canonical_keys, canonical_keys.columns, "left_semi").select(
        "row.*"
    )


def with_components(
    df: DataFrame, radius: int = 3, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Add ``component_id`` to a materialized table with ``doc_id`` and non-null ``fingerprint``."""
    distinct_df = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = materialize_step(distinct_df, "distinct-fingerprints")
    links = find_hamming_links(distinct_df.select("fingerprint"), radius, settings)
    components = materialize_step(
        _assign_component_ids(distinct_df, connected_components(links)), "classes"
    )

    # Broadcast join the most frequent fingerprints to keep hot keys out of the shuffle.
    hot_keys = components.orderBy(F.desc("copies"), "fingerprint").limit(
        _HOT_FINGERPRINTS
    )
    hot_keys = F.broadcast(hot_keys.where("copies > 1").drop("copies"))
    df = df.drop("component_id")
    non_hot_df = df.join(hot_keys, "fingerprint", "left_anti").join(
        components.drop("copies"), "fingerprint"
    )
    return df.join(hot_keys, "fingerprint").union(non_hot_df)


def find_hamming_links(
    fingerprints: DataFrame, radius: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return (one, other) links between distinct fingerprints.

    The links form the same connected components as all pairs within Hamming distance ``radius``.
    """
    n_fingerprints = fingerprints.count()
    masks = bucket_masks(n_fingerprints, radius, settings.bucket_rows)
    keys = (
        F.xxhash64(F.col("fingerprint").bitwiseAND(mask), F.lit(mask)) for mask in masks
    )
    members = fingerprints.select(
        "fingerprint", F.explode(F.array(*keys)).alias("bucket")
    )

    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    skewed_buckets = materialize_step(
        sizes.where(F.col("size") > settings.probe_rows), "crowded-buckets"
    )
    n_skewed, n_nodes = skewed_buckets.agg(F.count("*"), F.sum("size")).first()
    skewed_buckets = broadcast_if_small(skewed_buckets, row_bound=n_skewed)

    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(n_fingerprints * len(masks) // settings.task_rows, n_partitions)
    links = _search_buckets(
        members.join(skewed_buckets, "bucket", "left_anti"), radius, n_tasks
    )
    if not n_skewed:
        return links
    return links.union(
        _search_shards(
            members.join(skewed_buckets, "bucket"), radius, n_nodes, settings
        )
    )


def bucket_masks(n_fingerprints: int, radius: int, bucket_rows: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one.

    More blocks give longer keys but more masks. Uses the fewest blocks that keep the mean bucket
    size within ``bucket_rows``, assuming uniformly distributed fingerprints. At radius 3, 4 masks
    cover two million fingerprints, 10 cover a billion and 20 cover a hundred billion.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1} bits")
    n_blocks = radius + 1
    while (
        n_fingerprints > bucket_rows * 2 ** (_BITS * (n_blocks - radius) / n_blocks)
        and n_blocks < _BITS
    ):
        n_blocks += 1
    boundaries = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
    ]
    masks = [sum(subset) for subset in combinations(block_masks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _search_buckets(members: DataFrame, radius: int, n_tasks: int) -> DataFrame:
    """Build and search the BK-trees of non-skewed buckets, batching many buckets per task."""

    def search(group: pa.Table) -> pa.Table:
        probes = group["fingerprint"].to_numpy().view(np.uint64)
        tree_ids = np.unique(group["bucket"].to_numpy(), return_inverse=True)[1]
        return _spanning_links(
            BKForest.build(probes, tree_ids), probes, tree_ids, radius
        )

    grouped = members.withColumn("task", F.pmod("bucket", F.lit(n_tasks))).groupBy(
        "task"
    )
    return grouped.applyInArrow(search, _LINK_SCHEMA)


def _search_shards(
    members: DataFrame, radius: int, n_nodes: int, settings: SearchSettings
) -> DataFrame:
    """Probe each shard tree of a skewed bucket with fingerprints from its own and later shards."""

    def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        tree = BKForest.build(fingerprints, np.zeros(len(shard), np.int64))
        arrays = {name: [array.tobytes()] for name, array in vars(tree).items()}
        return pa.table({"bucket": [key[0]], "shard": [key[1]], **arrays})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            tree = BKForest(
                np.frombuffer(row["values"], np.uint64),
                np.frombuffer(row["edges"], np.uint64),
                np.frombuffer(row["first_child"], np.int64),
            )
            probes = np.frombuffer(row["probes"], np.uint64)
            tree_ids = np.zeros(len(probes), np.int64)
            yield from _spanning_links(tree, probes, tree_ids, radius).to_batches()

    shard_id = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.col("size") / settings.shard_rows)
    )
    shards = (
        members.withColumn("shard", shard_id).drop("size").groupBy("bucket", "shard")
    )
    trees = materialize_step(
        shards.applyInArrow(build_tree, _SHARD_TREE_SCHEMA), "shard-trees"
    )
    batch_bytes = F.lit(settings.probe_rows * _BITS // 8)
    starts = F.explode(F.sequence(F.lit(1), F.length("values"), batch_bytes))
    probes = trees.withColumn("start", starts).select(
        "bucket",
        F.col("shard").alias("own_shard"),
        F.substr("values", "start", batch_bytes).alias("probes"),
    )
    tree_lookup = broadcast_if_small(
        trees, settings.max_broadcast_nodes, row_bound=n_nodes
    )
    n_tasks = max(
        members.sparkSession.sparkContext.defaultParallelism,
        n_nodes // settings.shard_rows,
    )
    probe_tree_pairs = probes.repartition(n_tasks, "probes").join(tree_lookup, "bucket")
    return probe_tree_pairs.where("shard <= own_shard").mapInArrow(search, _LINK_SCHEMA)


def _spanning_links(
    forest: BKForest, probes: np.ndarray, tree_ids: np.ndarray, radius: int
) -> pa.Table:
    """Search the forest and link each match only to the smallest fingerprint in its component."""
    values, vertex_ids = np.unique(
        np.concatenate([probes, forest.values]), return_inverse=True
    )
    probe_ids = vertex_ids[: len(probes)]
    node_ids = vertex_ids[len(probes) :]
    roots = np.arange(len(values))
    for probe_idx, node_idx in forest.search(probes, tree_ids, radius):
        roots = find_local_roots(
            len(values), roots[probe_ids[probe_idx]], roots[node_ids[node_idx]]
        )[roots]
    values, non_root = values.view(np.int64), roots != np.arange(len(values))
    return pa.table({"one": values[non_root], "other": values[roots[non_root]]})


def _assign_component_ids(distinct_df: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (fingerprint, copies, component_id).

    The aggregation and join are salted to avoid skew from large components.
    """
    members = distinct_df.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumns(
        {"root": F.coalesce("root", "fingerprint"), "salt": salt_column("fingerprint")}
    )
    min_doc_id = F.min(F.min("first_id")).over(Window.partitionBy("root"))
    ids = members.groupBy("root", "salt").agg(min_doc_id.alias("component_id"))
    return members.join(ids, ["root", "salt"]).select(
        "fingerprint", "copies", "component_id"
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    words = Words.of(texts, lower=True)
    joined_text, byte_offsets = words.spaced()
    lengths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - lengths + 1
    start_idx = ranges(words.offsets[:-1], counts)
    starts = byte_offsets[start_idx]
    ends = byte_offsets[start_idx + np.repeat(lengths, counts)] - 1
    shingles = map(joined_text.__getitem__, map(slice, starts.data, ends.data))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    return np.fromiter(hashes, "<u8", len(start_idx)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(counts)
    fingerprints = np.zeros(len(counts), np.uint64)
    # Count bits i and i + 32 together, one in each half of a 64-bit sum.
    for bit in range(_BITS // 2):
        votes = sums(
            (hashes >> np.uint64(bit)) & np.uint64(1 << 32 | 1), offsets, np.uint64
        )
        for half, n_set in enumerate(
            [votes & np.uint64(0xFFFFFFFF), votes >> np.uint64(32)]
        ):
            fingerprints |= (2 * n_set > counts).astype(np.uint64) << np.uint64(
                32 * half + bit
            )
    return fingerprints.view(np.int64)
