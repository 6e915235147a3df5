"""Metrics reporting for job runs."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from rowtide.storage import write_text

logger = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, path: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and write them to a JSON file alongside the job's output."""
    report_json = json.dumps(dict(metrics))
    logger.info("%s: %s", path, report_json)
    write_text(spark, path, report_json)
