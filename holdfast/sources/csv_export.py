"""Versioned CSV exports at a fixed path that any tool can read directly.

Overwriting in place would delete the old data before the new data exists. Instead, an export is staged in
full under ``<path>_history`` and swapped with the current one using two renames. Readers never see a mix of
old and new rows, and a failed write leaves the current export unchanged. Nothing is deleted: earlier exports
stay in the history folder and can be read or restored by version number. Concurrent writers are not
supported. On object stores, where folder renames are not atomic, do not read while an export is running.
"""

import hashlib
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources import files
from holdfast.sources.csv_files import CSV_OPTIONS, read_csv

MANIFEST_FILE = "_export.json"
# Written when an export starts in an existing empty folder, so that an interrupted export can be recognised.
START_MARKER_FILE = "_export_begun"
# Spark's default formats would truncate timestamps to milliseconds.
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable (one task reads each file), so limit their size.
MAX_ROWS_PER_FILE = 1_000_000


class Manifest(NamedTuple):
    """Metadata stored with an export. ``number`` is its version and ``listing`` is a hash of its file names."""

    number: int
    schema: dict
    source: str | None
    listing: str


class CsvExport:
    """A folder of CSV files, each with a header. Nulls and empty strings are both written as empty fields."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.history = f"{self.path}_history"

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{MANIFEST_FILE}")

    def holds(self, source: str) -> bool:
        """Return whether the current export was built from ``source`` and its file listing is unchanged."""
        if not self.exists():
            return False
        manifest = self._manifest(self.path)
        return (manifest.source, manifest.listing) == (source, self._listing(self.path))

    def numbers(self) -> list[int]:
        """Return all version numbers, including the current one. Versions start at 1."""
        archived = [
            int(name)
            for name in files.list_names(self.spark, self.history)
            if name.isdigit()
        ]
        return sorted(
            [*archived, self._manifest(self.path).number] if self.exists() else archived
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, by default the current one, using the schema it was written with."""
        folder = self._folder(version)
        return read_csv(
            self.spark,
            [folder],
            StructType.fromJson(self._manifest(folder).schema),
            line_breaks=True,
        )

    def replace(
        self,
        rows: DataFrame,
        source: str | None = None,
        rows_per_file: int = MAX_ROWS_PER_FILE,
        compression: str | None = None,
    ) -> None:
        """Write ``rows`` as the new current version. They may be derived from the version being replaced.

        ``compression`` is a Spark text codec, such as ``gzip``. Raises ``FileExistsError`` if the path
        contains files that do not belong to an export, to avoid replacing unrelated data.
        """
        staging_dir = self._draft_folder()
        version = max(self.numbers(), default=0) + 1
        writer = rows.write.options(
            **CSV_OPTIONS,
            **TIME_FORMATS,
            emptyValue="",
            maxRecordsPerFile=rows_per_file,
        )
        # Quote single-column output; otherwise a null would be written as a blank line and skipped.
        writer.csv(
            staging_dir,
            mode="append",
            compression=compression,
            quoteAll=len(rows.columns) == 1,
        )
        manifest = Manifest(
            version, rows.schema.jsonValue(), source, self._listing(staging_dir)
        )
        files.create_text(
            self.spark, f"{staging_dir}/{MANIFEST_FILE}", json.dumps(manifest._asdict())
        )
        self._make_current(staging_dir)

    def restore(self, version: int) -> None:
        """Roll back to an earlier version without rewriting data. The current version is archived."""
        self._make_current(self._folder(version))

    def _draft_folder(self) -> str:
        """Return a new staging path in the history folder, or the export path if it is an existing empty folder."""
        if (
            self.exists()
            or self._is_claimed()
            or not files.exists(self.spark, self.path)
        ):
            return f"{self.history}/{files.unique_name('draft')}"
        if self._visible_names(self.path):
            raise FileExistsError(
                f"{self.path} is neither empty nor an earlier export."
            )
        files.create_text(self.spark, f"{self.path}/{START_MARKER_FILE}", "")
        return self.path

    def _is_claimed(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{START_MARKER_FILE}")

    def _resting_place(self) -> str | None:
        """Return the archive path for the complete or partial export at the export path, or None if there is none."""
        if self.exists():
            return self._in_history(self._manifest(self.path).number)
        return (
            f"{self.history}/{files.unique_name('unfinished')}"
            if self._is_claimed()
            else None
        )

    def _make_current(self, folder: str) -> None:
        """Archive the current export and rename ``folder`` to the export path.

        If the job is killed between the two renames, the path is missing until the next run recreates it.
        """
        if folder == self.path:
            return
        if archive_path := self._resting_place():
            files.rename(self.spark, self.path, archive_path)
        try:
            files.rename(self.spark, folder, self.path)
        except Exception:
            if archive_path:
                files.rename(self.spark, archive_path, self.path)
            raise
        self.spark.catalog.refreshByPath(self.path)

    def _folder(self, version: int | None) -> str:
        if self.exists() and version in (None, self._manifest(self.path).number):
            return self.path
        if version not in self.numbers():
            raise FileNotFoundError(f"There is no such export at {self.path}.")
        return self._in_history(version)

    def _in_history(self, version: int) -> str:
        return f"{self.history}/{version:06d}"

    def _manifest(self, folder: str) -> Manifest:
        return Manifest(
            **json.loads(files.read_text(self.spark, f"{folder}/{MANIFEST_FILE}"))
        )

    def _visible_names(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, folder)
            if not name.startswith(("_", "."))
        ]

    def _listing(self, folder: str) -> str:
        return hashlib.sha256(
            "/".join(self._visible_names(folder)).encode()
        ).hexdigest()


def export_csv(
    rows: DataFrame, path: str, source: str, compression: str | None = None
) -> DataFrame:
    """Export ``rows`` as CSV to ``path``, replacing any earlier export, and read them back from the files.

    ``source`` identifies the input data. Re-exporting the same source with the same compression skips the write.
    """
    export = CsvExport(rows.sparkSession, path)
    source = f"{source}, {compression}" if compression else source
    if not export.holds(source):
        export.replace(rows, source, compression=compression)
    return export.read()
