"""The ingest's own copies of landed files, removed once they have loaded.

The landing area belongs to whoever writes it, so the ingest doesn't delete there.
An inbox is a new folder of the run: landed files are copied into it, the
stream loads them from it, and files whose batch has committed leave it.
Files that failed their checks stay for inspection.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_dir
from marketlens.sinks import storage
from marketlens.sources.landing import VERDICT_EMPTY, VERDICT_OK
from marketlens.streaming.ingest import IngestPaths

#: Below the folder that landed files are copied to.
LANDING_PATTERN = "landed_at=*/file=*/*.txt"

_COPY = re.compile(r"/(landed_at=[0-9T]+/file=[0-9A-F]+)/[^/]+$")


def copy_landed_files(lines: DataFrame, root: str) -> None:
    """Write each landed file of ``lines(file_name, line_no, line, landed_at)`` to a text file of its own, lines in order.

    Its landing time is in the path, and its name in hexadecimal, which keeps its
    order and suits any path.
    """
    keys = [F.date_format("landed_at", "yyyyMMdd'T'HHmmssSSSSSS").alias("landed_at"), F.hex(F.encode("file_name", "utf-8")).alias("file")]
    (
        lines.select(*keys, "line_no", "line")
        .repartition("landed_at", "file")
        .sortWithinPartitions("landed_at", "file", "line_no")
        .select("landed_at", "file", "line")
        .write.mode("append")
        .partitionBy("landed_at", "file")
        .text(root)
    )


class Inbox:
    """Copies of landed files in a new folder of this run."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root = spark, f"{run_dir(spark, 'inbox')}/landing"
        self.pattern = f"{self.root}/{LANDING_PATTERN}"
        self._done: set[int] = set()

    def add(self, lines: DataFrame) -> None:
        copy_landed_files(lines, self.root)

    def remove_loaded(self, paths: IngestPaths) -> int:
        """Remove the files that loaded, or were empty, in batches that have committed since the last call.

        The stream's own commit log decides: a batch that was cut off is replayed, so its
        files stay. Files that are gone already are no error. Returns the number of files.
        """
        committed = {int(n) for n in storage.list_names(self.spark, f"{paths.checkpoint}/commits") if n.isdigit()}
        new = [f"{paths.file_log}/batch_id={b}" for b in sorted(committed - self._done) if storage.exists(self.spark, f"{paths.file_log}/batch_id={b}/_SUCCESS")]
        removed = 0
        if new:
            loaded = self.spark.read.parquet(*new).filter(F.col("verdict").isin(VERDICT_OK, VERDICT_EMPTY)).select("file_name")
            for row in loaded.toLocalIterator():
                copy = _COPY.search(row.file_name)
                if copy:
                    storage.remove_own(self.spark, f"{self.root}/{copy[1]}")
                    removed += 1
        self._done |= committed
        return removed

    def file_names(self) -> DataFrame:
        """``file_name`` of the landed files whose copies are still here."""
        name = F.decode(F.unhex(F.regexp_extract("path", "/file=([0-9A-F]+)/", 1)), "utf-8")
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").load(self.root)
        return files.select(name.alias("file_name")).distinct()
