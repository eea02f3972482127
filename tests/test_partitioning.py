"""CPU-heavy work is repartitioned into full task waves so no core idles in the last wave."""

from codeassay.operators.partitioning import spread

IDS_PER_MEGABYTE = 2**20 // 8


def test_partition_count_is_multiple_of_core_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        type(spark.range(0)), "repartition", lambda df, num_partitions: num_partitions
    )
    for megabytes_per_core, partitions_per_core in ((0, 1), (32, 1), (33, 2), (140, 5)):
        assert (
            spread(spark.range(cores * megabytes_per_core * IDS_PER_MEGABYTE))
            == partitions_per_core * cores
        )
    large_df = spark.range(cores * 512 * IDS_PER_MEGABYTE)
    assert spread(large_df) is large_df
