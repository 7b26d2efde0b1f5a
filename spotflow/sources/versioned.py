"""A Parquet table that is merged slot by slot, with a manifest naming its current files.

Every merge writes new files for the slots it touches (days, say) and then one manifest that
names each slot's folder. Readers follow the newest manifest, so they see a merge as a whole or
not at all, and untouched slots are neither read nor written. One writer at a time is assumed.
Files that no manifest of interest names any more are left for the storage's own clean-up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "slot string, folder string, source string, version bigint"


class VersionedTable:
    """The table at ``root``, whose rows fall into slots by the text that ``slot`` gives.

    The driver holds one folder name per slot, so slots should be few and wide.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, slot: Column):
        self.spark, self.root, self.schema, self.slot = spark, root.rstrip("/"), schema, slot
        self.version, self.source, self.folders = -1, "", {}
        try:
            manifests = spark.read.schema(_MANIFEST).parquet(f"{self.root}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        newest = manifests.agg(F.max("version")).first()[0]
        for row in manifests.where(F.col("version") == newest).collect():
            self.version, self.source = row.version, row.source
            self.folders[row.slot] = row.folder

    def slots_of(self, rows: DataFrame) -> set[str]:
        """The slots that the rows fall into."""
        return {slot for (slot,) in rows.select(self.slot).distinct().collect()}

    def read(self, slots: Iterable[str] | None = None) -> DataFrame:
        """The current rows, of all slots or of those given."""
        wanted = self.folders if slots is None else self.folders.keys() & set(slots)
        folders = [f"{self.root}/{self.folders[slot]}" for slot in sorted(wanted)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], source: str) -> None:
        """Replace each slot of ``rows`` by ``combine`` of its current rows and the new ones.

        ``source`` names what the rows come from. A merge that is repeated after a failure
        changes nothing if it had been recorded, and starts afresh if not.
        """
        slots = self.slots_of(rows) if source != self.source else set()
        if not slots:
            return
        merged = combine(self.read(slots).unionByName(rows)).withColumn("slot", self.slot)
        data = f"data/version={self.version + 1}"
        (merged.hint("rebalance", "slot").write.mode("overwrite").partitionBy("slot")
         .parquet(f"{self.root}/{data}"))
        folders = self.folders | {slot: f"{data}/slot={slot}" for slot in slots}
        manifest = self.spark.createDataFrame(
            [(slot, folder, source) for slot, folder in folders.items()],
            "slot string, folder string, source string")
        # one file, so that it appears as a whole
        (manifest.coalesce(1).write.mode("overwrite")
         .parquet(f"{self.root}/manifest/version={self.version + 1}"))
        self.version, self.source, self.folders = self.version + 1, source, folders
