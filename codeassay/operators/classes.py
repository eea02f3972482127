"""Label encoding, stratified train/test splitting and class weights."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeassay.functions.arrays import record, total
from codeassay.functions.numbers import percent
from codeassay.operators.partitioning import broadcast_if_small
from codeassay.settings import SplitSettings
from codeassay.sources.storage import materialize, materialize_with_metrics

# A bucket of sampling keys is repeatedly split 4,096 ways until it can be sorted in one task.
_RANGE_BITS = 12
_MAX_SORTED_LOTS = 100_000
_CLASS_COLUMNS = ["label", "class_index", "size", "quota"]


def _class_index(label: str) -> Column:
    return F.row_number().over(Window.orderBy(label)).cast("bigint") - 1


def encode_labels(labeled: DataFrame) -> DataFrame:
    """Assign each label a zero-based index in code point order, and count its rows."""
    index = _class_index("quality_label")
    counts_df = labeled.groupBy("quality_label").agg(F.count("*").alias("files"))
    return counts_df.select("quality_label", index.alias("class_index"), "files")


def with_class_index(labeled: DataFrame, output_col: str) -> DataFrame:
    """Add each row's class index to a materialized table."""
    indices_df = materialize(encode_labels(labeled).drop("files"), "classes")
    lookup_df = broadcast_if_small(
        indices_df.withColumnRenamed("class_index", output_col)
    )
    return labeled.join(lookup_df, "quality_label")


def with_quotas(classes: DataFrame, share: Fraction) -> DataFrame:
    """Allocate ceil(share * n) test rows across (label, size) classes by largest remainder."""
    global_window = Window.partitionBy()
    n_rows = F.col("total")
    numerator = F.col("places") * F.col("size").cast("decimal(19, 0)")
    ceil_numerator = n_rows.cast("decimal(19, 0)") * share.numerator + (
        share.denominator - 1
    )
    remainder_rank = F.row_number().over(
        Window.orderBy(F.desc(numerator % n_rows), "label")
    )
    unallocated = F.col("places") - F.sum(_integer_divide(numerator, n_rows)).over(
        global_window
    )
    return (
        classes.withColumn("total", F.sum("size").over(global_window))
        .withColumn("places", _integer_divide(ceil_numerator, F.lit(share.denominator)))
        .withColumn(
            "quota",
            _integer_divide(numerator, n_rows)
            + (remainder_rank <= unallocated).cast("int"),
        )
        .drop("total", "places")
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _sampling_key(seed: int) -> Column:
    """Return each file's pseudo-random key. Hashing a bigint is one-to-one, so keys never tie."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col("file_id").cast("bigint"))


def _sampling_key_histograms(lots: DataFrame, shift: int) -> DataFrame:
    """Build a sorted ``histogram`` of sampling keys per label, with bucket width ``2 ** shift``."""
    buckets_df = lots.groupBy(
        "label", F.shiftright("lot", shift).alias("lot_range")
    ).count()
    histogram = F.sort_array(F.collect_list(F.struct("lot_range", "count")))
    return buckets_df.groupBy("label").agg(histogram.alias("histogram"))


def _find_quota_boundary(quota: Column) -> Column:
    """Find the bucket where a class reaches its quota, and the cutoff key's rank within it."""

    def advance(acc: Column, bucket: Column) -> Column:
        next_acc = record(
            lot_range=bucket["lot_range"],
            place=acc["place"] - acc["lots"],
            lots=bucket["count"],
        )
        return F.when(acc["place"] > acc["lots"], next_acc).otherwise(acc)

    initial = record(
        lot_range=F.lit(None).cast("bigint"), place=quota, lots=F.lit(0).cast("bigint")
    )
    return F.aggregate("histogram", initial, advance)


@dataclass(frozen=True)
class StratifiedSplit:
    """A fitted split that holds out files whose sampling key is at most their class's cutoff.

    ``classes`` is a materialized table of (label, class_index, size, quota, cutoff), so it scales
    to any number of classes. The split doesn't depend on row order or partitioning.
    """

    by: str
    seed: int
    classes: DataFrame
    n_classes: int
    n_train: int
    n_test: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        settings: SplitSettings = SplitSettings(),
        by: str = "quality_label",
    ) -> Self:
        """Find the cutoffs that give every class exactly its test quota.

        Ranking a whole class would sort it in a single task. Instead, a histogram of sampling keys
        locates the bucket containing the cutoff. That bucket is subdivided while it has too many
        keys, and only the final bucket is sorted.
        """
        keys_df = rows.select(
            F.col(by).alias("label"), _sampling_key(settings.seed).alias("lot")
        )
        shift, max_bucket_size_expr = 64 - _RANGE_BITS, F.zeroifnull(F.max("lots"))
        boundaries_df, totals = materialize_with_metrics(
            _sampling_key_histograms(keys_df, shift)
            .withColumn("size", total(F.col("histogram.count")))
            .transform(with_quotas, settings.test_share)
            .withColumns(
                {
                    "class_index": _class_index("label"),
                    "border": _find_quota_boundary(F.col("quota")),
                }
            )
            .select(*_CLASS_COLUMNS, "border.*"),
            "borders",
            n_classes=F.count("*"),
            n_train=F.zeroifnull(F.sum(F.col("size") - F.col("quota"))),
            n_test=F.zeroifnull(F.sum("quota")),
            crowd=max_bucket_size_expr,
        )

        def get_boundary_keys(boundaries_df: DataFrame, shift: int) -> DataFrame:
            bucketed_df = keys_df.withColumn("lot_range", F.shiftright("lot", shift))
            boundaries_df = broadcast_if_small(
                boundaries_df, row_bound=totals["n_classes"]
            )
            return bucketed_df.join(boundaries_df, ["label", "lot_range"])

        max_bucket_size = totals.pop("crowd")
        while max_bucket_size > _MAX_SORTED_LOTS and shift >= _RANGE_BITS:
            histograms_df = _sampling_key_histograms(
                get_boundary_keys(boundaries_df, shift), shift - _RANGE_BITS
            )
            refined_df = boundaries_df.join(histograms_df, "label", "left")
            refined_df = refined_df.withColumn(
                "border", _find_quota_boundary(F.col("place"))
            )
            boundaries_df, metrics = materialize_with_metrics(
                refined_df.select(*_CLASS_COLUMNS, "border.*"),
                "borders",
                crowd=max_bucket_size_expr,
            )
            max_bucket_size, shift = metrics["crowd"], shift - _RANGE_BITS

        cutoff = F.get(F.sort_array(F.collect_list("lot")), F.max("place") - 1)
        classes = (
            get_boundary_keys(boundaries_df, shift)
            .unionByName(boundaries_df, allowMissingColumns=True)
            .groupBy(*_CLASS_COLUMNS)
            .agg(cutoff.alias("cutoff"))
        )
        return cls(by, settings.seed, materialize(classes, "classes"), **totals)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``class_index`` and ``held_out``. Requires ``file_id`` and the class column."""
        cutoffs_df = self.classes.select(
            F.col("label").alias(self.by), "class_index", "cutoff"
        )
        joined_df = rows.join(
            broadcast_if_small(cutoffs_df, row_bound=self.n_classes), self.by, "left"
        )
        held_out = (_sampling_key(self.seed) <= F.col("cutoff")).eqNullSafe(True)
        return joined_df.select(
            *rows.columns, "class_index", held_out.alias("held_out")
        )

    def apply(self, labeled: DataFrame) -> DataFrame:
        """Add the ``split`` column (train or test) and the class index ``y``."""
        split = F.when(F.col("held_out"), "test").otherwise("train")
        split_df = self.mark(labeled).withColumns(
            {"split": split, "y": F.col("class_index")}
        )
        return split_df.drop("class_index", "held_out")

    def per_class(self) -> dict[str, tuple[int, int]]:
        """Return each label's size and test quota in class index order, for a model's label map."""
        rows = sorted(
            self.classes.select("class_index", "label", "size", "quota").collect()
        )
        return {label: (size, quota) for _, label, size, quota in rows}


def split_balance(split_df: DataFrame) -> DataFrame:
    """Compute each class's size and percentage per split, and its balanced training weight."""
    files = F.col("files")
    split_window = Window.partitionBy("split")
    split_size = F.sum(files).over(split_window)
    n_classes = F.count("*").over(split_window)
    weight = F.when(F.col("split") == "train", split_size / (n_classes * files))
    return (
        split_df.groupBy("split", "quality_label", F.col("y").alias("class_index"))
        .agg(F.count("*").alias("files"))
        .withColumns({"share_pct": percent(files, split_size), "class_weight": weight})
    )
