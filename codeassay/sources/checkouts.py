"""Read source files from repository checkouts in storage.

Spark's file sources skip names that start with ``_`` or ``.``, including every ``__init__.py``.
They also list files on a single node. This module lists and reads on executors via ``pyarrow.fs``.
"""

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.functions.text import decode_dropping, replace_each
from codeassay.session import ship_module_to_executors
from codeassay.settings import CollectionLimits
from codeassay.sources.storage import materialize, qualify_path
from codeassay.sources.tables import create_local_df

ship_module_to_executors(__name__)

_LISTING_DDL = "path string, is_folder boolean, size bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "size": pa.int64()}
)

_EXTRA_FOLDERS_PER_TASK = 2_000
_PATHS_PER_TASK = 20_000
_FILES_PER_BATCH = 256


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _list_children(
    file_system: fs.FileSystem, root: str, folder: str
) -> Iterator[dict]:
    """Yield a folder's files and subfolders. Skip symlinks, which can loop or escape the root."""
    try:
        file_infos = file_system.get_file_info(
            fs.FileSelector(f"{root}/{folder}".rstrip("/"))
        )
    except OSError:
        return
    for info in file_infos:
        try:
            is_symlink = isinstance(file_system, fs.LocalFileSystem) and os.path.islink(
                info.path
            )
        except UnicodeDecodeError:
            continue
        if not is_symlink and info.type in (fs.FileType.File, fs.FileType.Directory):
            path = f"{folder}/{info.base_name}" if folder else info.base_name
            yield {"path": path, "is_folder": not info.is_file, "size": info.size}


def _walk_folders(
    uri: str, extra: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield files from the given folders and up to ``extra`` subfolders, then unvisited folders."""
    file_system, root = open_file_system(uri)
    pending = deque(path for batch in batches for path in batch["path"].to_pylist())
    for _ in range(len(pending) + extra):
        if not pending:
            return
        children = list(_list_children(file_system, root, pending.popleft()))
        pending.extend(child["path"] for child in children if child["is_folder"])
        if files := [child for child in children if not child["is_folder"]]:
            yield pa.RecordBatch.from_pylist(files, _LISTING_ARROW_SCHEMA)
    unvisited = [{"path": path, "is_folder": True} for path in pending]
    yield pa.RecordBatch.from_pylist(unvisited, _LISTING_ARROW_SCHEMA)


def _read_file_bytes(file_system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except OSError:
        return None


def _read_file_batches(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_file_system(uri)
    for batch in batches:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            paths = batch["path"].slice(start, _FILES_PER_BATCH)
            contents = [
                _read_file_bytes(file_system, f"{root}/{path}")
                for path in paths.to_pylist()
            ]
            yield pa.record_batch(
                {"path": paths, "file_bytes": pa.array(contents, pa.binary())}
            )


def _repartition_paths(paths: DataFrame, count: int) -> DataFrame:
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    return paths.select("path").repartition(
        max(parallelism, count // _PATHS_PER_TASK), "path"
    )


def _run_listing_pass(folders: DataFrame, uri: str, extra: int) -> DataFrame:
    return materialize(
        folders.mapInArrow(partial(_walk_folders, uri, extra), _LISTING_DDL), "listing"
    )


def _decode_repo_name(folder: Column) -> Column:
    return F.coalesce(F.try_url_decode(replace_each(folder, {"+": "%2B"})), folder)


def _find_repo_folders(
    spark: SparkSession, root: str, repos: DataFrame, repo_depth: int
) -> DataFrame:
    """Find the folders of the given repositories without listing any repository's contents."""
    folders = create_local_df(spark, [("",)], "path string")
    for _ in range(repo_depth):
        listing = _run_listing_pass(
            _repartition_paths(folders, folders.count()),
            qualify_path(spark, root),
            extra=0,
        )
        folders = listing.where("is_folder")
    return folders.join(
        repos, _decode_repo_name(F.col("path")) == F.col("repo"), "left_semi"
    )


def list_files(
    spark: SparkSession, root: str, folders: DataFrame | None = None
) -> DataFrame:
    """List the relative ``path`` and ``size`` of all files under ``root``, or only in ``folders``.

    Each task visits a bounded number of folders and returns the unvisited ones, which are
    repartitioned for the next pass. This spreads even one very large repository across the cluster.
    """
    uri = qualify_path(spark, root)
    extra = 0
    file_dfs = []
    if folders is None:
        folders = create_local_df(spark, [("",)], "path string")
    while True:
        listing = _run_listing_pass(folders, uri, extra)
        file_dfs.append(listing.where("NOT is_folder").select("path", "size"))
        unvisited = listing.where("is_folder")
        if not (count := unvisited.count()):
            return reduce(DataFrame.unionByName, file_dfs)
        folders = _repartition_paths(unvisited, count)
        extra = _EXTRA_FOLDERS_PER_TASK


def read_checkout_entries(
    spark: SparkSession,
    root: str,
    limits: CollectionLimits = CollectionLimits(),
    repo_depth: int = 2,
    repos: DataFrame | None = None,
) -> DataFrame:
    """Read source files under ``root`` that meet the size limits, using the tree entries schema.

    The first ``repo_depth`` path segments name the repository, e.g. ``owner/name``, and may be
    percent-encoded. If ``repos`` is given, only repositories in its ``repo`` column are traversed.
    Files are filtered before they are opened; unreadable files have null content.
    """
    path = F.col("path")
    folders = (
        None if repos is None else _find_repo_folders(spark, root, repos, repo_depth)
    )
    eligible_files = (
        list_files(spark, root, folders)
        .where(path.endswith(limits.suffix))
        .where(F.col("size").between(limits.min_bytes, limits.max_bytes))
        .where(F.array_size(F.split(path, "/")) > repo_depth)
    )
    contents = _repartition_paths(eligible_files, eligible_files.count()).mapInArrow(
        partial(_read_file_batches, qualify_path(spark, root)),
        "path string, file_bytes binary",
    )
    repo_folder = F.substring_index(path, "/", repo_depth)
    return contents.select(
        _decode_repo_name(repo_folder).alias("repo"),
        F.substr(path, F.length(repo_folder) + 2).alias("file_path"),
        F.lit("file").alias("entry_type"),
        F.length("file_bytes").cast("bigint").alias("file_size"),
        "file_bytes",
    )


def scan_checkouts(
    spark: SparkSession,
    root: str,
    limits: CollectionLimits = CollectionLimits(),
    repo_depth: int = 2,
) -> DataFrame:
    """Return readable source files under ``root`` as repo, file_path, file_size and decoded code."""
    entries = read_checkout_entries(spark, root, limits, repo_depth).dropna(
        subset="file_bytes"
    )
    code = decode_dropping(F.col("file_bytes"))
    return entries.select("repo", "file_path", "file_size", code.alias("code"))
