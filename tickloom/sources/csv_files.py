"""Read any number of CSV files of any size from disk in a single scan, using the ``csv_text`` grammar.

Files are split across tasks even if quoted fields span lines, and no file is ever fully loaded into memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickloom.operators.skew import LookupTable
from tickloom.sources.csv_text import (
    extract_field_values,
    header_indices,
    has_unclosed_quote,
    split_raw_fields,
)
from tickloom.sources.files import Location
from tickloom.sources.scratch import materialize

# Options for Spark's built-in CSV reader: RFC 4180 quoting, with whitespace in fields preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_BLOCK_KEY = ["file", "block"]


def read_text_lines(place: Location, **options: str) -> DataFrame:
    """Read a file, or the files in a folder, as one row per line. Lines are split on line feeds only."""
    return place.spark.read.options(**options).text(str(place), lineSep="\n")


def detect_separator(file: Location) -> str:
    """Detect a file's separator from its first non-empty line, regardless of that line's length."""
    sample_size = 4096
    while True:
        sample = file.read_start(sample_size)
        header, line_end, _ = (
            sample.decode("utf-8-sig", "replace").lstrip("\r\n").partition("\n")
        )
        if line_end or len(sample) < sample_size:
            return ";" if ";" in header else ","
        sample_size *= 4


def parse_file_records(
    lines: DataFrame,
    columns: Mapping[str, Sequence[str]],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse ``read_text_lines`` output into records with ``file`` and a 1-based ``record_no``, skipping malformed files.

    See ``parse_csv_records`` for ``columns`` and ``defaults``. The number of Spark jobs is independent of the input.
    """
    text = col("value")
    is_multiline = {
        sep: bool_or(text.contains('"') & has_unclosed_quote(text, lit(sep)))
        for sep in ";,"
    }
    has_semicolon = min_by(text.contains(";"), struct("block", "place"))
    dialects = (
        _with_line_position(lines.filter(_is_nonempty_line()))
        .groupBy("file")
        .agg(
            when(has_semicolon, ";").otherwise(",").alias("separator"),
            when(has_semicolon, is_multiline[";"])
            .otherwise(is_multiline[","])
            .alias("spans_lines"),
        )
    )
    dialects = materialize(dialects)
    number_records = (
        _number_single_line_records
        if dialects.filter("spans_lines").isEmpty()
        else _number_multiline_records
    )
    raw_records = number_records(
        lines, LookupTable(dialects.drop("spans_lines"), ["file"])
    )
    records = materialize(
        raw_records.select(
            "file",
            "record_no",
            split_raw_fields(text, col("separator")).alias("_fields"),
        )
    )

    header = any_value(
        when(col("record_no") == 0, col("_fields")), ignoreNulls=True
    ).alias("header")
    headers = records.groupBy("file").agg(
        header, F.max(size("_fields")).alias("widest")
    )
    valid_files = headers.filter("widest = size(header)").select(
        "file", *header_indices(col("header"), columns)
    )
    joined = LookupTable(materialize(valid_files), ["file"]).attach(
        records.filter("record_no > 0"), spread_by=["record_no"]
    )
    return joined.select(
        "file",
        "record_no",
        *extract_field_values(col("_fields"), columns, defaults or {}),
    )


def _is_nonempty_line() -> Column:
    return ~col("value").isin("", "\r")


def _with_line_position(lines: DataFrame) -> DataFrame:
    """Add each line's ``file``, its ``block`` offset, and ``place``, an ID that increases within the block."""
    return lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        make_valid_utf8("value").alias("value"),
    )


def _number_single_line_records(lines: DataFrame, separators: LookupTable) -> DataFrame:
    """Assign ``record_no`` (0 for the header) in files with one record per line. Shuffles only one row per block."""
    nonempty = _with_line_position(lines.filter(_is_nonempty_line()))
    blocks = nonempty.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("records"), F.max("place").alias("last_place")
    )
    offset = (
        F.sum("records").over(Window.partitionBy("file").orderBy("block"))
        - 1
        - col("last_place")
    )
    offsets = materialize(
        separators.attach(
            blocks.select(*_BLOCK_KEY, offset.alias("shift")), spread_by=["block"]
        )
    )
    return (
        LookupTable(offsets, _BLOCK_KEY)
        .attach(nonempty, ["place"])
        .withColumn("record_no", col("place") + col("shift"))
    )


def _number_multiline_records(lines: DataFrame, separators: LookupTable) -> DataFrame:
    """Reassemble records that may span multiple lines and assign ``record_no`` (0 for the header)."""
    sorted_lines = sort_array(collect_list(struct("block", "place", "value")))["value"]
    numbered = _assign_lines_to_records(
        separators.attach(_with_line_position(lines), spread_by=["block"])
    )
    return numbered.groupBy("file", "separator", "record_no").agg(
        array_join(sorted_lines, "\n").alias("value")
    )


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Tag each line with its ``record_no``, dropping files that end inside a quoted field.

    Records in each block are counted for both possible start states: outside and inside quotes. A pass
    over one row per block then determines which count applies.
    """
    text = col("value")
    separator = col("separator")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    file_window = Window.partitionBy("file").orderBy("block")
    lines = lines.select(
        "*",
        (text.contains('"') & has_unclosed_quote(text, separator)).alias("opens"),
        (
            ~text.contains('"') | has_unclosed_quote(concat(lit('"'), text), separator)
        ).alias("stays_open"),
    )
    states = {"ended_outside": "opens", "ended_inside": "stays_open"}
    counts = {
        name: count_if(_is_nonempty_line() & ~col(state)).over(block_window)
        for name, state in states.items()
    }
    lines = materialize(
        _accumulate_quote_state(lines, block_window).withColumns(counts)
    )

    completed_count = when(col("inside"), col("ended_inside")).otherwise(
        col("ended_outside")
    )
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        *(max_by(name, "place").alias(name) for name in [*states, *states.values()])
    )
    blocks = _accumulate_quote_state(blocks, file_window).withColumn(
        "inside", lag("opens", 1, False).over(file_window)
    )
    is_unclosed = max_by("opens", "block").over(Window.partitionBy("file"))
    blocks = blocks.withColumns(
        {
            "earlier": F.sum(completed_count).over(file_window) - completed_count,
            "is_unclosed": is_unclosed,
        }
    )
    start_states = materialize(
        blocks.filter("NOT is_unclosed").select(*_BLOCK_KEY, "inside", "earlier")
    )

    ends_in_quotes = when(col("inside"), col("stays_open")).otherwise(col("opens"))
    lines = (
        LookupTable(start_states, _BLOCK_KEY)
        .attach(lines, spread_by=["place"])
        .filter(_is_nonempty_line() | ends_in_quotes)
    )
    return lines.withColumn(
        "record_no", col("earlier") + completed_count - (~ends_in_quotes).cast("long")
    )


def _accumulate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the ``opens`` and ``stays_open`` flags of each text segment to cumulative flags over ``window``.

    The flags indicate whether a segment ends inside quotes when it starts outside or inside them, respectively.
    A segment with equal flags resets the state. After the last reset, only segments that toggle the state matter.
    """
    segments = segments.withColumn("opened", count_if("opens").over(window))
    opens_before_reset = expr("if(opens = stays_open, opened - int(opens), NULL)")
    segments = segments.withColumn("overruled", F.max(opens_before_reset).over(window))
    opens = (col("opened") - zeroifnull("overruled")) % 2 == 1
    segments = segments.withColumns(
        {"opens": opens, "stays_open": opens != col("overruled").isNull()}
    )
    return segments.drop("opened", "overruled")
