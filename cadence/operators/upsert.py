"""A current-incident table maintained by merging batches of report deliveries.

The store keeps, per merged batch, that batch's latest version of each id
under ``<root>/batches/batch=<name>``. The state of an id is its version
with the greatest ``updated_on`` over all merged batches, so:

- merging a batch is one write of the batch's own size;
- merging the same batch again is skipped (its folder is complete), and
  even a forced re-merge changes nothing, since taking the greatest
  ``updated_on`` is idempotent;
- the final state is the same for any split into batches and any order;
- a stopped run resumes with the first batch whose folder is incomplete.

The state keeps the newest version even when it fails validation, so an
older, valid version can never stand in for it later. ``publish`` writes
the typed current table and the quarantine from the state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.incidents import checked_latest, latest_versions, split_checked
from cadence.sources.tables import INCIDENT_REPORTS


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


class IncidentStore:
    """Merge-on-read store of the latest raw version per incident id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.batches = os.path.join(root, "batches")

    def is_merged(self, name: str) -> bool:
        return path_exists(self.spark, os.path.join(self.batches, f"batch={name}", "_SUCCESS"))

    def merge(self, batch: DataFrame, name: str, force: bool = False) -> bool:
        """Merge one batch of raw report rows; returns False if it was already merged."""
        if not force and self.is_merged(name):
            return False
        target = os.path.join(self.batches, f"batch={name}")
        latest_versions(batch.select(*INCIDENT_REPORTS.fieldNames())).write.mode("overwrite").parquet(target)
        return True

    def state(self) -> DataFrame:
        """Latest raw version per id over every merged batch."""
        if not path_exists(self.spark, self.batches):
            return self.spark.createDataFrame([], INCIDENT_REPORTS)
        merged = self.spark.read.schema(INCIDENT_REPORTS).parquet(self.batches)
        return latest_versions(merged.select(*INCIDENT_REPORTS.fieldNames()))

    def publish(self) -> tuple[DataFrame, DataFrame]:
        """Write the state, ``current`` (typed, valid) and ``quarantine``; return the last two.

        The state (latest raw version of every id, valid or not, with its
        rejection reason) is written once as ``latest``; the current table
        and the quarantine are split from that file, not recomputed.
        """
        latest_path = os.path.join(self.root, "latest")
        checked_latest(self.state()).write.mode("overwrite").parquet(latest_path)
        checked = self.spark.read.parquet(latest_path)
        current, quarantine = split_checked(checked, INCIDENT_REPORTS.fieldNames())
        cur_path = os.path.join(self.root, "current")
        q_path = os.path.join(self.root, "quarantine")
        quarantine.write.mode("overwrite").parquet(q_path)
        current.write.mode("overwrite").parquet(cur_path)  # last, so a finished current table means a finished quarantine
        return self.spark.read.parquet(cur_path), self.spark.read.parquet(q_path)

    def latest(self) -> DataFrame:
        """The published latest raw version of every id (valid or not)."""
        return self.spark.read.parquet(os.path.join(self.root, "latest")).select(*INCIDENT_REPORTS.fieldNames())


def delivery_batches(raw: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split raw reports into delivery batches by the year of ``updated_on``.

    A batch is named by its year and a fingerprint of its rows, so a year
    that has gained reports since it was merged is a new batch.

    Rows arrive in delivery order, so each batch's filter on ``updated_on``
    is pushed to the Parquet scan and skips the row groups of other years.
    """
    rows = F.xxhash64(*INCIDENT_REPORTS.fieldNames()).cast("decimal(38,0)")
    years = raw.groupBy(F.year("updated_on").alias("y")).agg(F.count("*").alias("n"), F.sum(rows).alias("rows")).orderBy("y").collect()
    out = []
    for y, n, total in years:
        lo = F.make_timestamp_ntz(F.lit(y), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        hi = F.make_timestamp_ntz(F.lit(y + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        out.append((f"{y}-{n}-{int(total) % 2**64:016x}", raw.where((F.col("updated_on") >= lo) & (F.col("updated_on") < hi))))
    return out
