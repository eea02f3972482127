"""Read input tables with their declared schemas and create small local DataFrames."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from codeassay.schemas import TABLES, to_ddl
from codeassay.sources.storage import exists, write_table

# Tables written in a single pass as partitions of one dataset, keyed by the dataset's folder.
TABLE_GROUPS = {
    "curated": ("labeled_files", "rejected_files"),
    "ingested": ("ingested_files", "quarantined_records"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's default path, ``name.parquet``, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def partition_path(group: str, name: str) -> str:
    """Return the partition path of a ``TABLE_GROUPS`` table, relative to its job's output folder."""
    return f"{group}/table={name}"


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's job output partition path if it exists, otherwise its default path."""
    for group, names in TABLE_GROUPS.items():
        if name in names and exists(
            spark, path := f"{data_dir}/{partition_path(group, name)}"
        ):
            return path
    return table_path(data_dir, name)


def write_table_group(
    df: DataFrame, output_dir: str, group: str, table: Column
) -> list[DataFrame]:
    """Write ``df`` partitioned by ``table`` in a single pass and return the group's tables."""
    spark, tables = df.sparkSession, []
    write_table(
        df.withColumn("table", table), f"{output_dir}/{group}", partition_by=["table"]
    )
    for name in TABLE_GROUPS[group]:
        path = f"{output_dir}/{partition_path(group, name)}"
        if not exists(spark, path):
            write_table(create_empty_df(spark, dict(df.dtypes)), path)
        tables.append(spark.read.schema(df.schema).parquet(path))
    return tables


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], to_ddl(columns))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES``. Declared columns missing from the files are read as null."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        find_table(spark, data_dir, name)
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist yet."""
    if exists(spark, find_table(spark, data_dir, name)):
        return read_table(spark, data_dir, name)
    return create_empty_df(spark, TABLES[name])


def read_labeled(
    spark: SparkSession, data_dir: str, table: str = "labeled_files"
) -> DataFrame:
    """Read a labelled dataset with the declared types, omitting columns missing from its files."""
    path = find_table(spark, data_dir, table)
    stored_cols = spark.read.parquet(path).columns
    schema = {
        name: dtype
        for name, dtype in TABLES["labeled_files"].items()
        if name in stored_cols
    }
    return spark.read.schema(to_ddl(schema)).parquet(path)
