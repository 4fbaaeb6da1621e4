"""Parse CSV files stored in a string column, where each file has its own separator and columns.

Spark's CSV reader requires the same header for all files in a scan, so these files are parsed with
regular expressions instead, each within the task that holds its row.

The separator is ``;`` if the header line contains one, otherwise ``,``. Quoted fields may contain separators,
doubled quotes and line breaks. A leading byte-order mark and empty lines are ignored. A file with
an unclosed quote, or with a record that has more fields than the header, is malformed and yields no records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from tickloom.functions.columns import let

# In these patterns ``§`` is a placeholder for the separator. Possessive quantifiers keep matching linear.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))(?:[^§\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:§{_FIELD_PATTERN})*+"
_BALANCED_QUOTES_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:§|\r?\n){_FIELD_PATTERN})*+\z"


def _pattern_for_separator(template: str, separator: Column) -> Column:
    return when(separator == ";", template.replace("§", ";")).otherwise(
        template.replace("§", ",")
    )


def _fields(record: Column, separator: Column) -> Column:
    return regexp_extract_all(
        concat(record, separator),
        _pattern_for_separator(f"({_FIELD_PATTERN})§", separator),
        1,
    )


def _lines(body: Column) -> Column:
    """Split a file into an array of records, header first, each an array of raw fields; null if it is malformed."""

    def split_records(file: Column) -> Column:
        text, separator = file["text"], file["separator"]
        records = regexp_extract_all(
            text, _pattern_for_separator(_RECORD_PATTERN, separator), 0
        )
        lines = transform(records, lambda record: _fields(record, separator))
        return when(
            ~has_unclosed_quote(text, separator), let(lines, _null_if_extra_fields)
        )

    text = regexp_replace(body, r"\A\x{FEFF}?(?:\r?\n)*+|\r\z", "")
    separator = when(body.rlike(r"\A\x{FEFF}?(?:\r?\n)*+[^\n;]*+;"), ";").otherwise(",")
    return let(struct(text.alias("text"), separator.alias("separator")), split_records)


def _null_if_extra_fields(lines: Column) -> Column:
    max_field_count = array_max(transform(lines, lambda fields: size(fields)))
    return when(max_field_count == size(get(lines, 0)), lines)


def has_unclosed_quote(text: Column, separator: Column) -> Column:
    """Return whether ``text`` ends inside a quoted field."""
    return ~regexp_like(
        text, _pattern_for_separator(_BALANCED_QUOTES_PATTERN, separator)
    )


def split_raw_fields(record: Column, separator: Column) -> Column:
    """Split a record into raw fields, preserving quotes. ``record`` must not include its trailing line feed."""
    return _fields(regexp_replace(record, r"\r\z", ""), separator)


def header_indices(
    header: Column, columns: Mapping[str, Sequence[str]]
) -> list[Column]:
    """Return the index of each of ``columns`` in the raw header fields, aliased to the column name; null if missing."""
    return [
        _find_header_index(header, aliases).alias(name)
        for name, aliases in columns.items()
    ]


def extract_field_values(
    fields: Column, columns: Iterable[str], defaults: Mapping[str, str]
) -> list[Column]:
    """Extract each of ``columns`` from the raw fields as a string. The row must have the :func:`header_indices` columns."""
    return [
        when(col(name).isNull(), defaults.get(name))
        .otherwise(_unquote(get(fields, name)))
        .alias(name)
        for name in columns
    ]


def record_count() -> Column:
    """Count the records in ``body``; 0 for an empty, header-only or malformed file."""
    return coalesce(array_size(_lines(col("body"))) - 1, lit(0)).cast("long")


def parse_csv_records(
    files: DataFrame,
    columns: Mapping[str, Sequence[str]],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse ``body`` into one row per record with a 1-based ``record_no``, preserving the other columns of ``files``.

    ``columns`` maps each output string column to its header aliases, in order of preference.
    A column missing from the header takes its value from ``defaults``, or null. Empty fields
    and fields missing from a short record are null.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    lines = col("_lines")
    parsed = files.select(*passthrough_columns, _lines(col("body")).alias("_lines"))
    parsed = parsed.select("*", *header_indices(get(lines, 0), columns))
    records = parsed.select(
        *passthrough_columns,
        *columns,
        posexplode(F.slice(lines, 2, size(lines))).alias("record_no", "_fields"),
    )
    values = extract_field_values(col("_fields"), columns, defaults or {})
    return records.select(
        *passthrough_columns, (col("record_no") + 1).alias("record_no"), *values
    )


def _find_header_index(header: Column, aliases: Sequence[str]) -> Column:
    """Return the 0-based header index of the first of ``aliases`` that is present, quoted or unquoted."""
    candidates = (candidate for alias in aliases for candidate in (alias, f'"{alias}"'))
    return (
        coalesce(*(nullifzero(array_position(header, name)) for name in candidates)) - 1
    ).cast("int")


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_extract(field, _QUOTED_PATTERN, 1), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(
            field.startswith('"'),
            concat(unquoted, regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")),
        )
        .otherwise(field)
    )
