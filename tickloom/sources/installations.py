"""Read the files of many single-machine installations, from the ``live_files`` table or directly from disk.

Both sources expose the same interface and return the same rows. On disk, only status files are read in full.
CSV files are scanned line by line, so they can be any size, and their ``record_no`` is a long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    substring_index,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.operators.frames import create_local_df
from tickloom.operators.ranking import first_per_key
from tickloom.operators.skew import LookupTable
from tickloom.schemas import TEXT, build_schema
from tickloom.sources.csv_files import parse_file_records, read_text_lines
from tickloom.sources.csv_tables import CsvLayout
from tickloom.sources.csv_text import record_count
from tickloom.sources.files import Location, normalize_path
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import load_texts

FILE_KEY = ["file_id", "folder", "file_name"]
STATUS_FILE = "status.json"

_CSV_FILE_GLOBS = ("*_history.csv", "*_latest.csv")


class FilesAsText:
    """Files whose contents are stored in the ``body`` column of ``listing``."""

    def __init__(self, listing: DataFrame) -> None:
        self.listing = listing

    def records(self, layout: CsvLayout, *file_names: str) -> DataFrame:
        """Return the records of files matching ``file_names``, with the ``FILE_KEY`` columns and ``record_no``."""
        return layout.read(filter_by_file_name(self.listing, *file_names), FILE_KEY)

    def preferred_records(self, layout: CsvLayout, *file_names: str) -> DataFrame:
        """For each folder, return the :meth:`records` of the first file in ``file_names`` that has any."""
        nonempty_files = filter_by_file_name(self.listing, *file_names).filter(
            record_count() > 0
        )
        return layout.read(_first_per_folder(nonempty_files, file_names), FILE_KEY)

    def counted(self) -> DataFrame:
        """Return the listing with a ``records`` count for each CSV file; 0 for empty or malformed files."""
        return self.listing.withColumn(
            "records", when(col("file_name").endswith(".csv"), record_count())
        )


class FilesOnDisk:
    """CSV and status files found recursively under a folder. In ``listing``, only status files have a ``body``.

    ``file_id`` is the modification time, or 0 for a zero-byte file.
    """

    def __init__(self, root: Location) -> None:
        self.root = root
        all_files = self._scan(*_CSV_FILE_GLOBS, STATUS_FILE)
        status_files = self._scan(STATUS_FILE)
        mtimes = all_files.select(
            "path", unix_micros("modificationTime").alias("file_id")
        )
        bodies = status_files.select(
            "path", make_valid_utf8(col("content").cast("string")).alias("body")
        )
        # The scan skips empty files, but ``inputFiles()`` still lists them.
        uris = create_local_df(
            root.spark,
            ({"uri": uri} for uri in all_files.inputFiles()),
            build_schema(uri=TEXT),
        )
        files = (
            uris.select(normalize_path("uri").alias("path"))
            .join(mtimes, "path", "left")
            .join(bodies, "path", "left")
        )
        key_columns = {
            "file_id": zeroifnull("file_id"),
            "folder": regexp_replace("path", r"/[^/]*\z", ""),
            "file_name": substring_index("path", "/", -1),
        }
        self.listing = materialize(files.withColumns(key_columns))

    def records(self, layout: CsvLayout, *file_names: str) -> DataFrame:
        """See :meth:`FilesAsText.records`."""
        file_lookup = LookupTable(
            filter_by_file_name(self.listing, *file_names).select("path", *FILE_KEY),
            ["path"],
        )
        records = file_lookup.attach(
            layout.read_lines(self._lines(*file_names)), spread_by=["record_no"]
        )
        return records.select(*FILE_KEY, "record_no", *layout.schema.names)

    def preferred_records(self, layout: CsvLayout, *file_names: str) -> DataFrame:
        """See :meth:`FilesAsText.preferred_records`."""
        records = self.records(layout, *file_names)
        preferred_files = materialize(
            _first_per_folder(
                records.filter("record_no = 1").select(*FILE_KEY), file_names
            )
        )
        return LookupTable(preferred_files, FILE_KEY).attach(
            records, spread_by=["record_no"], how="left_semi"
        )

    def counted(self) -> DataFrame:
        """See :meth:`FilesAsText.counted`."""
        counts = (
            parse_file_records(self._lines(*_CSV_FILE_GLOBS), {})
            .groupBy("file")
            .count()
        )
        files = self.listing.join(
            counts.select(normalize_path("file").alias("path"), "count"), "path", "left"
        )
        return files.withColumn(
            "records", when(col("file_name").endswith(".csv"), zeroifnull("count"))
        )

    def _scan(self, *patterns: str) -> DataFrame:
        files = self.root.spark.read.load(
            str(self.root), "binaryFile", **_recursive_glob_options(patterns)
        )
        return files.withColumn("path", normalize_path("_metadata.file_path"))

    def _lines(self, *patterns: str) -> DataFrame:
        return read_text_lines(self.root, **_recursive_glob_options(patterns))


def load_installation_files(
    spark: SparkSession, folder: str
) -> FilesAsText | FilesOnDisk:
    """Load files from the folder's ``live_files`` table if it exists, otherwise from the folder itself."""
    root = Location(spark, folder)
    if (root / "live_files.parquet").exists():
        return FilesAsText(load_texts(spark, folder, "live_files"))
    if not root.exists():
        raise FileNotFoundError(f"The folder {root} is missing.")
    return FilesOnDisk(root)


def filter_by_file_name(files: DataFrame, *file_names: str) -> DataFrame:
    """Return the rows whose ``file_name`` is in ``file_names``."""
    return files.filter(col("file_name").isin(*file_names))


def _first_per_folder(files: DataFrame, file_names: Sequence[str]) -> DataFrame:
    return first_per_key(
        files, ["folder"], [array_position(lit(list(file_names)), col("file_name"))]
    )


def _recursive_glob_options(patterns: Sequence[str]) -> dict[str, str]:
    """Return reader options that recursively select files whose names match any of the glob ``patterns``."""
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "{" + ",".join(patterns) + "}",
    }
