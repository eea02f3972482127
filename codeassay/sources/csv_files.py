"""Read and write CSV files without altering the source code they contain.

With Spark's defaults, a round trip trims whitespace, rewrites line endings inside quotes and drops
NUL characters, all of which change a file's hash. The only remaining loss is that empty strings
are read back as null. Multiline CSV is not splittable, so each file is kept small enough for a
single task. Prefer Parquet wherever the consumer supports it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from codeassay.schemas import to_ddl

_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_RECORDS_PER_FILE = 100_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write RFC 4180 CSV files with a header, overwriting existing output."""
    df.write.mode("overwrite").options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read RFC 4180 CSV files with an explicit schema, failing on a mismatched record or header."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(
            **_DIALECT,
            multiLine=True,
            charToEscapeQuoteEscaping='"',
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(path)
    )
