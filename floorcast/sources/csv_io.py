"""Reading report CSV files with a header and inferred column types."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScanReport:
    n_rows: int
    n_columns: int
    columns: list[str]


def scan_csv(spark: SparkSession, path: str) -> tuple[DataFrame, ScanReport]:
    """Read CSV with a header, inferring types; timestamps are read without a time zone.

    Inference costs one extra pass over the files; declare a schema instead
    (see :mod:`floorcast.sources.schemas`) for large inputs.
    """
    previous = spark.conf.get("spark.sql.timestampType", "TIMESTAMP_LTZ")
    spark.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    try:
        df = (spark.read.option("header", "true").option("inferSchema", "true")
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").option("dateFormat", "yyyy-MM-dd")
              .csv(path))
    finally:
        spark.conf.set("spark.sql.timestampType", previous)
    report = ScanReport(df.count(), len(df.columns), list(df.columns))
    log.info("read %s: %d rows, %d columns: %s", path, report.n_rows, report.n_columns, report.columns)
    return df, report
