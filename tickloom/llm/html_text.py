"""Extract the visible text from HTML pages, using a layout similar to a text browser's."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from tickloom.functions.columns import exactly
from tickloom.llm.batches import slice_text_batches
from tickloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Document,
    Element,
)

_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_BLANK_LINE_TAGS = (
    HEADINGS
    | LISTS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "optgroup", "option", "textarea", "tr"}
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "flow-root", "grid", "list-item", "table", "table-row"}
)
_INDENTS = {"blockquote": "    ", "dd": "    "}
_SPACE_RUN = re.compile(" {2,}")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
_COLUMN_GAP = 2
_BOX_TAGS = _PREFORMATTED_TAGS | {"li", "table", *_INDENTS}

# A rendering step that yields subtasks to complete before it resumes. This trampolining avoids deep recursion.
_RenderTask = Iterator["_Work"]
_Row = list[tuple[Element, list[str]]]


@dataclass(frozen=True)
class LayoutConfig:
    """Limits on the whitespace added during layout. They never cause visible text to be dropped or merged.

    A table cell is preceded by at most ``max_gap`` spaces. List items, blockquotes and tables that contain more
    than ``max_nesting`` nested levels of such elements are treated as layout wrappers and rendered without
    indentation or alignment.
    """

    max_gap: int = 500
    max_nesting: int = 50


def extract_text(
    pages: DataFrame,
    layout: LayoutConfig = LayoutConfig(),
    *,
    id_col: str = "page_id",
    html_col: str = "html",
) -> DataFrame:
    """Extract the full text of each page, returning ``page_id``, ``title``, ``text`` and ``n_chars``.

    All visible text is kept, including menus and footers. Scripts, styles, templates, comments, closed
    dialogs and details, and content hidden by ``hidden`` or an inline style are excluded; stylesheets are
    not applied. Block elements start a new line, and paragraphs, headings, lists and tables are surrounded
    by blank lines. List items get a bullet or number, and table cells are aligned in columns.

    A null or empty page yields empty text. The title is null if the page has none. Malformed markup is
    repaired rather than rejected. Each input row produces one output row, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns no rows. No shuffle is required.
    """

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "html"):
            documents = (Document(html or "") for html in batch["html"].to_pylist())
            titles, texts = zip(
                *(
                    (extract_title(document), render(document, layout))
                    for document in documents
                )
            )
            columns = [
                pa.array(values, batch["html"].type) for values in (titles, texts)
            ]
            yield pa.record_batch(
                [batch["page_id"], *columns], names=["page_id", "title", "text"]
            )

    pages = pages.select(
        exactly(id_col).alias("page_id"), exactly(html_col).cast("string").alias("html")
    )
    schema = (
        StructType([pages.schema["page_id"]])
        .add("title", "string")
        .add("text", "string")
    )
    return pages.mapInArrow(render_batches, schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def render(document: Document, layout: LayoutConfig = LayoutConfig()) -> str:
    """Render the visible content of a document as plain text."""
    root_box = _TextBox(
        layout.max_gap, _find_layout_wrappers(document, layout.max_nesting)
    )
    task_stack = (
        [root_box.add_children(document.root, False)] if document.root.displayed else []
    )
    while task_stack:
        if subtask := next(task_stack[-1], None):
            task_stack.append(subtask)
        else:
            task_stack.pop()
    return "\n".join(root_box.finish())


def extract_title(document: Document) -> str | None:
    """Return the document's first title with whitespace collapsed, or None if it has none."""
    for element in document.elements:
        if element.tag == "title" and not element.foreign:
            return " ".join("".join(element.children).split())
    return None


def _find_layout_wrappers(document: Document, max_nesting: int) -> set[Element]:
    """Return the elements that contain more than ``max_nesting`` levels of nested boxes."""
    if sum(element.tag in _BOX_TAGS for element in document.elements) <= max_nesting:
        return set()
    depths: dict[Element, int] = {}
    for element in reversed(document.elements):
        children = (child for child in element.children if not isinstance(child, str))
        depths[element] = max(
            (depths.get(child, 0) + (child.tag in _BOX_TAGS) for child in children),
            default=0,
        )
    return {element for element, depth in depths.items() if depth > max_nesting}


class _TextBox:
    """A buffer for the rendered lines of a page, list item, blockquote or table cell."""

    def __init__(
        self, max_gap: int, layout_wrappers: set[Element], in_list: bool = False
    ) -> None:
        self.max_gap = max_gap
        self.scaffolding = layout_wrappers
        self.in_list = in_list
        self.lines: list[str] = []
        self.words: list[str] = []
        self.wants_blank = False
        self.next_number: int | None = None
        self.number_step = 1

    def finish(self) -> list[str]:
        """Flush pending text and return the lines, without leading or trailing blank lines."""
        self._end_block(False)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def add_children(
        self,
        parent: Element,
        preformatted: bool,
        children: list[Element | str] | None = None,
    ) -> _RenderTask:
        """Render ``children`` (by default, all of the parent's), preserving whitespace if ``preformatted``."""
        for child in parent.children if children is None else children:
            if not isinstance(child, str):
                if child.displayed:
                    yield self._add_element(child, preformatted)
            elif parent.visible and not parent.folded:
                self._add_text(child, preformatted)

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.words.append(line)
                self._end_line()
        else:
            text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
            if "  " in text:
                text = _SPACE_RUN.sub(" ", text)
            if not self.words or self.words[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self.words.append(text)

    def _add_element(self, element: Element, preformatted: bool) -> _RenderTask:
        tag = element.tag
        display = element.style.get("display")
        white_space = element.style.get("white-space")
        preformatted = (
            white_space.startswith(("pre", "break"))
            if white_space
            else preformatted or tag in _PREFORMATTED_TAGS
        )
        is_block = (
            tag in _LINE_BREAK_TAGS
            if display is None or tag == "table"
            else display in _BLOCK_DISPLAYS
        )
        if tag == "br":
            self._end_line()
        elif not is_block:
            yield from self.add_children(element, preformatted)
        else:
            needs_blank_line = tag in _BLANK_LINE_TAGS and not (
                tag in LISTS and self.in_list
            )
            self._end_block(needs_blank_line)
            handler = (
                self._add_list
                if tag in LISTS
                else self._add_box if tag in _BOX_TAGS else self.add_children
            )
            yield from handler(element, preformatted)
            self._end_block(needs_blank_line)

    def _add_list(self, list_element: Element, preformatted: bool) -> _RenderTask:
        outer_numbering = self.next_number, self.number_step
        self.next_number, self.number_step = _get_list_numbering(list_element)
        yield from self.add_children(list_element, preformatted)
        self.next_number, self.number_step = outer_numbering

    def _add_box(self, element: Element, preformatted: bool) -> _RenderTask:
        marker = self._marker(element) if element.tag == "li" else ""
        if element in self.scaffolding:
            self._add_text(marker, preformatted)
            yield from self.add_children(element, preformatted)
        elif element.tag == "table":
            rows: list[_Row] = []
            yield from self._read_rows(element, preformatted, rows)
            self._add_lines(_render_table(rows, self.max_gap))
        else:
            inner_box = _TextBox(self.max_gap, self.scaffolding, element.tag == "li")
            yield from inner_box.add_children(element, preformatted)
            self._add_lines(inner_box.finish(), marker or _INDENTS.get(element.tag, ""))

    def _marker(self, item: Element) -> str:
        if self.next_number is None:
            return "* "
        number = _get_int_attribute(item, "value", self.next_number)
        self.next_number = number + self.number_step
        return f"{number}. "

    def _read_rows(
        self, parent: Element, preformatted: bool, rows: list[_Row]
    ) -> _RenderTask:
        """Append each row's rendered cells to ``rows``. Captions and other non-cell content go above the table."""
        head, body, foot, cells = [], [], [], []
        for child in parent.children:
            if isinstance(child, str) or not (
                child.tag in CELLS or child.tag in ROW_GROUPS or child.tag == "tr"
            ):
                yield from self.add_children(parent, preformatted, [child])
            elif child.displayed and child.tag in CELLS:
                cell_box = _TextBox(self.max_gap, self.scaffolding)
                yield from cell_box.add_children(child, preformatted)
                cells.append((child, cell_box.finish()))
            elif child.displayed:
                yield self._read_rows(
                    child,
                    preformatted,
                    {"thead": head, "tfoot": foot}.get(child.tag, body),
                )
        rows += [*([cells] if cells else []), *head, *body, *foot]

    def _add_lines(self, lines: Iterable[str], prefix: str = "") -> None:
        """Append rendered lines, with ``prefix`` on the first and a matching hanging indent on the rest."""
        self._end_block(False)
        for line in lines:
            self.words.append(prefix + line)
            self._end_line()
            prefix = " " * len(prefix)

    def _end_block(self, needs_blank_line: bool) -> None:
        if self.words:
            self._end_line()
        self.wants_blank |= needs_blank_line

    def _end_line(self) -> None:
        line = "".join(self.words).replace("\xa0", " ").rstrip()
        if line and self.wants_blank and self.lines and self.lines[-1]:
            self.lines.append("")
        if line or self.lines:
            self.lines.append(line)
        self.words, self.wants_blank = [], False


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_list_numbering(element: Element) -> tuple[int | None, int]:
    """Return the ``(start, step)`` of a list's numbering. ``start`` is None for unordered lists."""
    if element.tag != "ol":
        return None, 1
    if "reversed" not in element.attributes:
        return _get_int_attribute(element, "start", 1), 1
    n_items = sum(
        not isinstance(child, str) and child.tag == "li" and child.displayed
        for child in element.children
    )
    return _get_int_attribute(element, "start", n_items), -1


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _render_table(rows: list[_Row], max_gap: int) -> Iterator[str]:
    """Yield the aligned lines of a table. Padding is capped so one oversized cell or row can't inflate the rest."""
    grid = list(_assign_grid_columns(rows))
    spans_by_end: dict[int, list[tuple[int, int]]] = {}
    for start, end, lines in (cell for row in grid for cell in row):
        width = max(map(_display_width, lines), default=0)
        spans_by_end.setdefault(start, [])
        spans_by_end.setdefault(end, []).append((start, width and width + _COLUMN_GAP))
    column_offsets, position = {}, 0
    for column in sorted(spans_by_end):
        position = max(
            [
                position,
                *(
                    column_offsets[start] + width
                    for start, width in spans_by_end[column]
                ),
            ]
        )
        column_offsets[column] = position

    for row in grid:
        for texts in zip_longest(*(lines for _, _, lines in row)):
            parts, position = [], 0
            for (start, _, _), text in zip(row, texts):
                if text:
                    gap = max(
                        min(column_offsets[start] - position, max_gap),
                        _COLUMN_GAP if parts else 0,
                    )
                    parts.append(" " * gap + text)
                    position += gap + _display_width(text)
            yield "".join(parts)


def _assign_grid_columns(
    rows: list[_Row],
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as ``(start column, exclusive end column, lines)``."""
    spans: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for cell, lines in row:
            while column in spans and spans[column][0] > row_index:
                column = spans[column][1]
            end = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            spans[column] = (
                row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows)),
                end,
            )
            cells.append((column, end, lines))
            column = end
        yield cells
