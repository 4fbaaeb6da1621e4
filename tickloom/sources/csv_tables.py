"""Read CSV files from single-machine installations as typed tables.

Invalid timestamps and numbers become null; their rows are retained.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.functions.numbers import parse_number
from tickloom.functions.text import GENERAL_TAG, symbol
from tickloom.functions.times import parse_time
from tickloom.schemas import (
    DOUBLE,
    MARKET_ROW_SCHEMA,
    NEWS_ITEM_SCHEMA,
    PREDICTION_SCHEMA,
    TIME,
)
from tickloom.sources.csv_files import parse_file_records, read_text_lines
from tickloom.sources.csv_text import parse_csv_records
from tickloom.sources.files import Location, normalize_path

_PARSERS = {TIME: parse_time, DOUBLE: parse_number}


@dataclass(frozen=True)
class CsvLayout:
    """A target schema, the header aliases for its columns (``names``), and ``defaults`` for missing columns."""

    schema: StructType
    names: Mapping[str, Sequence[str]]
    defaults: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, files: DataFrame, keep_columns: Sequence[str] = ("folder", "file_name")
    ) -> DataFrame:
        """Parse each file's ``body`` into records with ``keep_columns``, ``record_no`` and normalized symbols."""
        return self._typed(
            parse_csv_records(
                files.select(*keep_columns, "body"), self._columns(), self.defaults
            )
        )

    def read_file(self, file: Location) -> DataFrame:
        """Read one file of any size from disk into records with ``record_no`` and normalized symbols."""
        return self.read_lines(read_text_lines(file)).drop("path")

    def read_lines(self, lines: DataFrame) -> DataFrame:
        """Parse ``read_text_lines`` output into records with ``path``, ``record_no`` and normalized symbols.

        The lines may come from any number of files.
        """
        records = parse_file_records(lines, self._columns(), self.defaults)
        return self._typed(
            records.withColumn("path", normalize_path("file")).drop("file")
        )

    def _columns(self) -> dict[str, Sequence[str]]:
        return {name: self.names.get(name, (name,)) for name in self.schema.names}

    def _typed(self, records: DataFrame) -> DataFrame:
        parsed_columns = {
            col.name: _PARSERS[col.dataType](col.name)
            for col in self.schema
            if col.dataType in _PARSERS
        }
        return records.withColumns(parsed_columns | {"crypto": symbol("crypto")})


# Header aliases for each column are listed in order of preference.
MARKET_CSV_LAYOUT = CsvLayout(
    MARKET_ROW_SCHEMA, {"price_usd": ("close", "price_usd", "price", "close_usd")}
)
PREDICTION_CSV_LAYOUT = CsvLayout(
    PREDICTION_SCHEMA,
    {"yhat": ("yhat", "prediction"), "yhat_type": ("yhat_type", "target")},
)
NEWS_CSV_LAYOUT = CsvLayout(
    NEWS_ITEM_SCHEMA,
    {
        "ts_utc": (
            "ts_utc",
            "timestamp_utc",
            "timestamp",
            "published",
            "published_at",
            "time",
            "date",
        ),
        "source": ("source", "publisher", "site", "domain"),
        "title": ("title", "headline", "name"),
        "link": ("link", "url", "href"),
    },
    defaults={"crypto": GENERAL_TAG, "title": "", "link": ""},
)
