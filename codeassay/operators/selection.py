"""Select which repositories and files to collect."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeassay.functions.arrays import let, record
from codeassay.functions.numbers import at_most
from codeassay.functions.text import ascii_lower, decode_dropping
from codeassay.operators.partitioning import (
    WINDOW_GROUP_LIMIT_THRESHOLD,
    MAX_PUSHED_VALUES,
    broadcast_if_small,
    first_per_group,
    top_k_per_group,
)
from codeassay.schemas import PATH_KEY, RAW_COLUMNS
from codeassay.settings import CollectionLimits
from codeassay.sources.storage import materialize
from codeassay.sources.tables import create_local_df

COLLECTION_ORDER = ("search_no", "repo_rank", "file_rank")

_SELECTED_REPOS_SCHEMA = (
    "repo string, search_no bigint, repo_rank bigint, repo_url string, stars bigint"
)


def matching_listings(
    searches: DataFrame, listings: DataFrame, search_count: int | None = None
) -> DataFrame:
    """Join each search to the listings that meet its language, star, size and topic criteria.

    Bounds are exclusive, name matching ignores ASCII case, and null criteria are not applied.
    """
    language = ascii_lower(F.col("main_language"))
    topic = F.col("topic")
    size_limit = F.col("size_below_kb")
    criteria = searches.withColumns(
        {"main_language": language, "topic": ascii_lower(topic)}
    )
    return (
        listings.withColumn("main_language", language)
        .join(broadcast_if_small(criteria, row_bound=search_count), "main_language")
        .where(F.col("stars") > F.col("stars_above"))
        .where(size_limit.isNull() | (F.col("size_kb") < size_limit))
        .where(
            topic.isNull()
            | F.exists("topics", lambda repo_topic: ascii_lower(repo_topic) == topic)
        )
        .select("search_no", "listing_id", "repo", "repo_url", "stars")
    )


def with_search_order(searches: DataFrame) -> DataFrame:
    """Add ``turn``, the zero-based execution order of each search."""
    search_index = F.row_number().over(Window.orderBy("search_no")).cast("bigint") - 1
    return searches.withColumn("turn", search_index)


def _allocate_candidates(searches: Column, quota: int) -> Column:
    """Allocate up to ``quota`` unassigned repos to each (search_no, shortlist) struct in order."""

    def allocate(acc: Column, search: Column) -> Column:
        def build_record(candidate: Column, index: Column) -> Column:
            return record(
                repo=candidate["repo"],
                search_no=search["search_no"],
                repo_rank=index.cast("bigint") + 1,
                repo_url=candidate["repo_url"],
                stars=candidate["stars"],
            )

        def exclude_assigned(assigned: Column) -> Column:
            return F.filter(
                search["shortlist"], lambda c: ~F.array_contains(assigned, c["repo"])
            )

        return F.concat(
            acc,
            F.transform(
                F.slice(let(acc["repo"], exclude_assigned), 1, quota), build_record
            ),
        )

    return F.aggregate(
        searches, F.array().cast(f"array<struct<{_SELECTED_REPOS_SCHEMA}>>"), allocate
    )


def _select_in_single_pass(
    matches: DataFrame, quota: int, search_count: int
) -> DataFrame:
    max_candidates = quota * search_count
    by_stars = [F.desc("stars"), "repo", "listing_id"]
    best_listings = first_per_group(matches, ["search_no", "repo"], by_stars)
    if search_count == 1:
        best_listings = best_listings.orderBy(by_stars).limit(max_candidates)
    candidate = F.struct("place", "repo", "repo_url", "stars")
    return (
        top_k_per_group(best_listings, ["search_no"], by_stars, max_candidates, "place")
        .groupBy("search_no")
        .agg(F.sort_array(F.collect_list(candidate)).alias("shortlist"))
        .agg(
            F.sort_array(F.collect_list(F.struct("search_no", "shortlist"))).alias(
                "turns"
            )
        )
        .select(F.inline(_allocate_candidates(F.col("turns"), quota)))
    )


def _select_by_quota(
    searches: DataFrame, listings: DataFrame, quota: int, search_count: int
) -> DataFrame:
    batch_size = max(1, WINDOW_GROUP_LIMIT_THRESHOLD // max(quota, 1))
    if search_count <= batch_size:
        matches = matching_listings(searches, listings, search_count)
        return _select_in_single_pass(matches, quota, search_count)

    def select_batch(start: int, available_df: DataFrame) -> DataFrame:
        batch_df = with_search_order(searches).where(
            F.col("turn").between(start, start + batch_size - 1)
        )
        return _select_in_single_pass(
            matching_listings(batch_df, available_df, batch_size), quota, batch_size
        )

    selected_df = materialize(select_batch(0, listings), "repositories")
    for start in range(batch_size, search_count, batch_size):
        available_df = listings.join(
            broadcast_if_small(selected_df, row_bound=start * quota), "repo", "anti"
        )
        selected_df = materialize(
            selected_df.unionByName(select_batch(start, available_df)), "repositories"
        )
    return selected_df


def select_repositories(
    searches: DataFrame,
    listings: DataFrame,
    limits: CollectionLimits = CollectionLimits(),
) -> DataFrame:
    """Select each search's most-starred matches, excluding those selected by earlier searches.

    Allocation is sequential, but no search needs more candidates than the combined quota of all
    searches. The catalogue is therefore reduced to the top candidates per search in parallel, and
    only those are processed in order. Hundreds of searches are split into batches to keep the
    candidate lists small.
    """
    return _select_by_quota(
        searches, listings, limits.repos_per_search, searches.count()
    )


def _entry_rules(limits: CollectionLimits) -> dict[str, Column]:
    """Return the predicates a tree entry must pass, in evaluation order, keyed by skip reason."""
    return {
        "directories": F.col("entry_type") != "dir",
        "not_python": F.col("file_path").endswith(limits.suffix),
        "wrong_size": F.col("file_size").between(limits.min_bytes, limits.max_bytes),
        "unreadable": F.col("file_bytes").isNotNull(),
    }


def _filter_eligible_entries(entries: DataFrame, limits: CollectionLimits) -> DataFrame:
    return entries.where(reduce(and_, _entry_rules(limits).values()))


def _deduplicate_and_decode(entries: DataFrame) -> DataFrame:
    """Drop duplicates caused by listing retries, and decode ``file_bytes`` into ``code``."""
    deduped_df = entries.dropDuplicates(PATH_KEY)
    return deduped_df.withColumn("code", decode_dropping(F.col("file_bytes"))).drop(
        "file_bytes"
    )


def eligible_files(
    entries: DataFrame, limits: CollectionLimits = CollectionLimits()
) -> DataFrame:
    """Decode all readable source files within the size limits, with no per-repository cap."""
    return _deduplicate_and_decode(
        _filter_eligible_entries(entries, limits).select(
            *PATH_KEY, "file_size", "file_bytes"
        )
    )


def _breadth_first_order() -> list[Column]:
    segments = F.split("file_path", "/")
    return [F.array_size(segments), segments]


def first_files(
    entries: DataFrame, limits: CollectionLimits = CollectionLimits()
) -> DataFrame:
    """Return each repository's first eligible files in breadth-first order, with ``file_rank``.

    Only paths are ranked, to avoid shuffling file contents.
    """
    paths = (
        _filter_eligible_entries(entries, limits)
        .select(*PATH_KEY, "file_size")
        .distinct()
    )
    ranked_df = top_k_per_group(
        paths, ["repo"], _breadth_first_order(), limits.files_per_repo, "file_rank"
    )
    return ranked_df.select(*PATH_KEY, "file_rank", "file_size")


def collect_files(
    searches: DataFrame,
    listings: DataFrame,
    entries: DataFrame,
    limits: CollectionLimits = CollectionLimits(),
) -> DataFrame:
    """Return each selected repository's first files, with its metadata and the collection order.

    The search count and quota bound the number of selected repositories. Their names are pushed
    down into the entries scan, so only their rows are read, in a single pass. Above
    ``MAX_PUSHED_VALUES``, the join does the filtering instead.
    """
    search_count = searches.count()
    max_repos = search_count * limits.repos_per_search
    selected_df = _select_by_quota(
        searches, listings, limits.repos_per_search, search_count
    )
    if max_repos <= MAX_PUSHED_VALUES:
        selected_rows = selected_df.collect()
        entries = entries.where(F.col("repo").isin([row.repo for row in selected_rows]))
        selected_df = create_local_df(
            entries.sparkSession, selected_rows, _SELECTED_REPOS_SCHEMA
        )
    repos = broadcast_if_small(selected_df, row_bound=max_repos)
    # Use dense_rank so that duplicates from listing retries share a rank.
    file_rank = F.dense_rank().over(
        Window.partitionBy("repo").orderBy(_breadth_first_order())
    )
    ranked_df = (
        _filter_eligible_entries(entries, limits)
        .join(repos, "repo")
        .withColumn("file_rank", file_rank)
        .where(F.col("file_rank") <= limits.files_per_repo)
        .withColumn("file_rank", F.col("file_rank").cast("bigint"))
    )
    return _deduplicate_and_decode(ranked_df).select(*RAW_COLUMNS, *COLLECTION_ORDER)


def skip_reasons(
    entries: DataFrame, limits: CollectionLimits = CollectionLimits()
) -> DataFrame:
    """Count the entries skipped by each rule and the entries collected, per repository."""
    rules = _entry_rules(limits)
    failure_reasons = (
        F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items()
    )
    eligible_count = F.count_if(F.col("reason").isNull())
    collected_count = at_most(eligible_count, limits.files_per_repo)
    return (
        entries.select(*PATH_KEY, F.coalesce(*failure_reasons).alias("reason"))
        .distinct()
        .groupBy("repo")
        .agg(
            F.count("*").alias("entries"),
            *(F.count_if(F.col("reason") == name).alias(name) for name in rules),
            (eligible_count - collected_count).alias("over_cap"),
            collected_count.alias("collected"),
        )
    )
