"""A streamed table kept as one snapshot and the changes since.

Micro-batches only write what changed. After every few batches, their changes are folded
into a new snapshot, so a reader needs one snapshot and a few batches, however long the
stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.versions import complete_versions, read_version, write_version

BATCHES_PER_SNAPSHOT = 20


class FoldedTable:
    """The table at ``path``, whose changes ``merge`` turns into one row per key.

    ``merge`` must give the same rows whether changes are merged at once or step by step.
    It gets the columns of the changes and ``batch_id``, the batch they came with, and
    returns the same columns. Batches are grouped by number: group ``g`` is folded into
    snapshot ``g`` when a later group begins, or by ``fold`` from any other job. A stop in
    between leaves an incomplete snapshot, which readers pass over and the next fold writes
    anew; the changes stay.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame],
                 batches: int = BATCHES_PER_SNAPSHOT):
        self.spark, self.merge, self.batches = spark, merge, batches
        self.changes, self.snapshots = f"{path}/changes", f"{path}/snapshots"

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store a batch's changes; a batch that is run again replaces its own."""
        group = batch_id // self.batches
        if group:
            self.fold(group - 1)
        rows = changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_version(rows, f"{self.changes}/{group}", batch_id)

    def fold(self, group: int) -> None:
        """Make the snapshot of all batches up to this group's last one, unless it exists."""
        if group not in complete_versions(self.spark, self.snapshots):
            write_version(self._state(group), self.snapshots, group)

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self._state(None).drop("batch_id")

    def _state(self, last: int | None) -> DataFrame:
        """The state after a group of batches, or the newest one."""
        folded = [g for g in complete_versions(self.spark, self.snapshots) if last is None or g < last]
        parts = [read_version(self.spark, self.snapshots, folded[-1])] if folded else []
        group = folded[-1] + 1 if folded else 0
        while (last is None or group <= last) and (found := complete_versions(self.spark, f"{self.changes}/{group}")):
            parts.append(self.spark.read.parquet(*(f"{self.changes}/{group}/{batch}" for batch in found)))
            group += 1
        if not parts:
            raise ValueError(f"no batch has been written to {self.changes}")
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self.merge(rows)
