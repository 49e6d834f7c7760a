"""Raw CSV exports of touch logs: a header line, then ``uid,time,interaction,channel,conversion``.

Fields bind by position, whatever the header says. A field that is empty, missing or does not
parse becomes null and leaves the rest of its row alone. Times without a zone are UTC.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit import schemas
from pathcredit.sources.audit import WriteProvenance, ProvenanceError
from pathcredit.sources.files import StorageFolder
from pathcredit.sources.logs import LogTable

CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "escape": '"',
    "timeZone": "UTC",
    "recursiveFileLookup": "true",
}

_FIELD_COUNT = 5
_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'
_SCHEME_AND_HOST_PATTERN = r"^[^/]*(//[^/]*)?"
_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")


class ExportFile(NamedTuple):
    """One exported file, which may have been laid out in several parts."""

    name: str
    size: int
    paths: list[str]


class ExportFolder:
    """A folder of CSV exports, each identified by its relative path and size."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StorageFolder(spark, path).path

    def files(self) -> list[ExportFile]:
        """List all exports, sorted by name, without opening them."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        rows = files_df.select(self._file_name(), "length", F.array("path")).collect()
        return sorted(map(ExportFile._make, rows))

    def touches(self, files: Sequence[ExportFile]) -> DataFrame:
        """Read the given exports as typed touches."""
        return read_exports(self.spark, _get_escaped_paths(files))

    def malformed_lines(self, files: Sequence[ExportFile]) -> DataFrame:
        """Return the ``file_name``, raw ``line`` and ``faults`` of each malformed line.

        ``missing_fields`` and ``extra_fields`` indicate a wrong field count. ``bad_time`` and
        ``bad_conversion`` indicate a non-empty field that parses to null.
        """
        # Use a separator that never occurs, so the reader skips headers but does not split lines.
        raw_line_options = CSV_OPTIONS | {"sep": f"\x1f{uuid.uuid4().hex}", "quote": ""}
        lines_df = (
            self.spark.read.schema("line string")
            .options(**raw_line_options)
            .csv(_get_escaped_paths(files))
        )
        parsed_df = lines_df.select(
            self._file_name().alias("file_name"),
            "line",
            F.size(
                F.split(F.regexp_replace("line", _QUOTED_FIELD_PATTERN, ""), ",")
            ).alias("fields"),
            F.from_csv("line", schemas.TOUCH_EXPORT_TEXT, CSV_OPTIONS).alias("text"),
            F.from_csv("line", schemas.TOUCH_EXPORT, CSV_OPTIONS).alias("typed"),
        )
        faults_expr = f"""concat_ws(',',
            IF(fields < {_FIELD_COUNT}, 'missing_fields', NULL),
            IF(fields > {_FIELD_COUNT}, 'extra_fields', NULL),
            IF(text.time != '' AND typed.time IS NULL, 'bad_time', NULL),
            IF(text.conversion != '' AND typed.conversion IS NULL, 'bad_conversion', NULL))"""
        # The explode blocks predicate pushdown, which would parse each line several times.
        validated_df = parsed_df.selectExpr(
            "file_name", "line", f"explode(array({faults_expr})) AS faults"
        )
        return validated_df.where("faults != ''")

    def load_anew(self, log: LogTable) -> None:
        """Overwrite the log with the touches from all exports, recorded as its first batch."""
        files = self.files()
        log.replace(self.touches(files), _build_batch_provenance(1, files))

    def append_new(
        self,
        log: LogTable,
        files: Sequence[ExportFile],
        read_files: Callable[[Sequence[ExportFile]], DataFrame],
    ) -> set[int]:
        """Read the files not yet ingested with ``read_files`` and append them as one batch.

        The file list is committed with the rows, so each file is ingested exactly once across
        restarts. Raises ``ProvenanceError`` if an ingested file has changed size. Returns the
        numbers of the batches that contain ``files``.
        """
        ingested = _get_ingested_files(log)
        for file in files:
            if file.name in ingested and ingested[file.name][0] != file.size:
                raise ProvenanceError(
                    f"{file.name} has changed since {log.name} took it"
                )
        batch_numbers = {
            ingested[file.name][1] for file in files if file.name in ingested
        }
        if new_files := [file for file in files if file.name not in ingested]:
            batch_no = (
                latest.version - log.opening + 2 if (latest := log.latest()) else 1
            )
            log.append(
                read_files(new_files), _build_batch_provenance(batch_no, new_files)
            )
            batch_numbers.add(batch_no)
        return batch_numbers

    def _file_name(self) -> Column:
        depth = (
            re.sub(_SCHEME_AND_HOST_PATTERN, "", self.path).rstrip("/").count("/") + 1
        )
        segments = F.split(
            F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, ""), "/"
        )
        relative_segments = F.slice(
            segments, F.least(F.lit(depth + 1), F.size(segments)), F.size(segments)
        )
        return F.url_decode(
            F.replace(F.array_join(relative_segments, "/"), F.lit("+"), F.lit("%2B"))
        )


def read_exports(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Read all exports under ``folder`` as typed touches."""
    return spark.read.schema(schemas.TOUCH_EXPORT).options(**CSV_OPTIONS).csv(folder)


def preview_exports(
    spark: SparkSession, folder: str, num_records: int = 5
) -> DataFrame:
    """Return a few records as raw strings, for inspection before loading."""
    raw_reader = spark.read.schema(schemas.TOUCH_EXPORT_TEXT).options(**CSV_OPTIONS)
    return raw_reader.csv(folder).limit(num_records)


def read_exports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream typed touches from the exports that land under ``folder``."""
    return (
        spark.readStream.schema(schemas.TOUCH_EXPORT).options(**CSV_OPTIONS).csv(folder)
    )


def _get_escaped_paths(files: Sequence[ExportFile]) -> list[str]:
    return [
        _GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", path)
        for file in files
        for path in file.paths
    ]


def _build_batch_provenance(
    batch_no: int, files: Sequence[ExportFile]
) -> WriteProvenance:
    return WriteProvenance(
        batch_no, files=[{"name": file.name, "size": file.size} for file in files]
    )


def _get_ingested_files(log: LogTable) -> dict[str, tuple[int, int]]:
    """Map each ingested file name to its size and batch number.

    Files from withdrawn batches are excluded, so they can be ingested again.
    """
    if log.latest() is None:
        return {}
    writes_df = log.audit.rows().where(F.col("version") >= log.opening)
    active_df = writes_df.join(
        writes_df.where("withdrawn").select("write_id"), "write_id", "left_anti"
    )
    file_rows = active_df.selectExpr("inline(files)", "batch_no").collect()
    return {name: (size, batch_no) for name, size, batch_no in file_rows}
