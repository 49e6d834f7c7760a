"""Restore CSV exports that were archived as a table of lines."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.operators.timeline import CHUNK, Timeline
from pathcredit.sources.csv_exports import ExportFile, ExportFolder
from pathcredit.sources.files import StorageFolder

HEADER = "uid,time,interaction,channel,conversion"


class RestoredExports(ExportFolder):
    """Archived lines restored to files under ``path`` and exposed by their original file names."""

    def __init__(self, lines: DataFrame, path: str):
        super().__init__(lines.sparkSession, lay_out_exports(lines, path))
        size = F.sum(F.octet_length("line") + 1).alias("size")
        self._names = (
            lines.groupBy("file_name")
            .agg(size)
            .withColumn("digest", F.md5("file_name"))
        )

    def files(self) -> list[ExportFile]:
        """List all exports sorted by name, including those that contain only blank lines."""
        folder = StorageFolder(self.spark, self.path)
        parts = defaultdict(list)
        for entry in folder.entries():
            parts[entry.removeprefix("export=").partition("-")[0]].append(
                folder / entry
            )
        metadata = self._names.collect()
        return sorted(
            ExportFile(name, size, parts[digest]) for name, size, digest in metadata
        )

    def malformed_lines(self, files: Sequence[ExportFile]) -> DataFrame:
        """Return malformed lines with original file names, broadcasting only one row per export."""
        digest = F.regexp_extract("file_name", r"^export=(\w+)", 1).alias("digest")
        invalid = super().malformed_lines(files).select(digest, "line", "faults")
        return invalid.join(F.broadcast(self._names), "digest").select(
            "file_name", "line", "faults"
        )


def lay_out_exports(lines: DataFrame, folder: str) -> str:
    """Write ``(line_id, file_name, line)`` rows as CSV files under ``folder`` and return its path.

    Each export becomes one file, in a subfolder named after a digest of its name. Very large
    exports are written in parallel as consecutive parts, adding a header to each after the first.
    """
    non_blank_lines = lines.where(F.col("line").rlike(r"[^\x00-\x20]"))
    timeline = Timeline(non_blank_lines, ["file_name"], ["line_id"], extra=["line"])
    parts = timeline.whole.selectExpr("file_name", "0 AS part", "line_id", "line")
    if timeline.legs is not None:
        chunks = timeline.legs.selectExpr(
            "file_name", f"{CHUNK} AS part", "line_id", "line"
        )
        headers = (
            chunks.select("file_name", "part")
            .distinct()
            .selectExpr("*", "min(part) OVER (PARTITION BY file_name) AS first_part")
            .where("part > first_part")
            .selectExpr("file_name", "part", "NULL AS line_id", f"'{HEADER}' AS line")
        )
        parts = parts.unionByName(chunks).unionByName(headers)
    (
        parts.selectExpr(
            "concat(md5(file_name), '-', part) AS export", "line_id", "line"
        )
        .repartition("export")
        .sortWithinPartitions("export", "line_id")
        .drop("line_id")
        .write.mode("append")
        .partitionBy("export")
        .text(folder)
    )
    return folder
