"""Logging and JSON reports for job metrics."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from codeassay.sources.storage import write_json

log = logging.getLogger("codeassay")


def publish_report(
    spark: SparkSession, output_dir: str, job_name: str, metrics: Mapping[str, Any]
) -> None:
    """Log a job's figures, and keep them beside its output as ``<job>_report.json``."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    write_json(spark, f"{output_dir}/{job_name}_report.json", metrics)
