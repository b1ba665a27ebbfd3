"""Side outputs of a job run: written tables and a small metrics report."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from tidewell.session import run_folder

log = logging.getLogger("tidewell")


class RunOutputs:
    """Collects the tables and metrics one job run produces.

    Tables are written as Parquet below the run folder; metrics are kept
    in memory, logged, and written once as a one-line JSON report.
    """

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.dir = (out_dir or run_folder(spark, job)).rstrip("/")
        self.metrics: dict[str, object] = {}

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def table(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the Parquet table ``name``; an existing one is an error."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.path(name)
        writer.parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def metric(self, name: str, value: object) -> None:
        self.metrics[name] = value
        log.info("%s %s = %s", self.job, name, value)

    def metrics_from(self, df: DataFrame) -> dict:
        """Record every column of a one-row aggregate as a metric."""
        row = df.first()
        values = row.asDict() if row is not None else {}
        for k, v in values.items():
            self.metric(k, v)
        return values

    def flush(self) -> None:
        text = json.dumps(self.metrics, default=str, sort_keys=True)
        self.spark.createDataFrame([(self.job, text)], "job string, metrics string") \
            .coalesce(1).write.mode("errorifexists").json(self.path("_report"))
