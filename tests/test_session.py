"""Spark settings scale with input size and never override user-configured values."""

import pytest

from codeassay.session import tune_shuffle_partitions
from codeassay.sources.storage import get_size_bytes

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def fresh(spark):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    return session


def test_shuffle_partitions_scale_up_for_terabyte_input(fresh):
    tune_shuffle_partitions(fresh, 2**40)
    assert fresh.conf.get(SHUFFLE_PARTITIONS_KEY) == "32768"


def test_small_input_gets_one_partition_per_core(fresh):
    tune_shuffle_partitions(fresh, 0)
    assert (
        int(fresh.conf.get(SHUFFLE_PARTITIONS_KEY))
        == fresh.sparkContext.defaultParallelism
    )


def test_user_configured_partition_count_is_preserved(fresh):
    fresh.conf.set(SHUFFLE_PARTITIONS_KEY, "200")
    tune_shuffle_partitions(fresh, 2**40)
    assert fresh.conf.get(SHUFFLE_PARTITIONS_KEY) == "200"


def test_get_size_bytes_includes_nested_directories(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    (tmp_path / "a").write_bytes(b"123")
    (tmp_path / "inner" / "b").write_bytes(b"45")
    assert get_size_bytes(spark, str(tmp_path)) == 5
    assert get_size_bytes(spark, str(tmp_path / "absent")) == 0
