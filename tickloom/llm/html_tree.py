"""A lenient HTML tree builder that infers omitted tags and marks hidden elements."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
BLOCKS = (
    HEADINGS
    | LISTS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption colgroup tr")
_VOID = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_NON_RENDERED = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
_FOREIGN = _tag_set("math svg")
_SCOPES = CELLS | _tag_set("button caption object table template")
_ITEM_SCOPES = _SCOPES | BLOCKS - _tag_set("address div p")
_TABLE_SCOPES = _tag_set("table template")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_ENDS = {
    "a": (_tag_set("a"), _SCOPES | BLOCKS),
    "li": (_tag_set("li"), _ITEM_SCOPES),
    "option": (_tag_set("option"), _SCOPES | _tag_set("datalist select")),
    "optgroup": (_tag_set("optgroup option"), _SCOPES | _tag_set("select")),
    **dict.fromkeys(_tag_set("dd dt"), (_tag_set("dd dt"), _ITEM_SCOPES)),
    **dict.fromkeys(_tag_set("rp rt"), (_tag_set("rp rt"), _SCOPES | _tag_set("ruby"))),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPES | BLOCKS)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z) )
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element with its ``attributes``, inline ``style`` and ``children`` (elements and text nodes).

    If ``displayed`` is false, the element and its descendants are excluded from layout. If ``visible`` is
    false, it stays in the layout but its text is hidden; a child can override this.
    """

    def __init__(
        self, tag: str, source: str = "", parent: Element | None = None
    ) -> None:
        self.tag = tag
        self.children: list[Element | str] = []
        self.attributes = attributes = _parse_attributes(source) if source else {}
        self.style = style = (
            _parse_inline_style(attributes["style"]) if "style" in attributes else {}
        )
        self.folded = tag == "details" and "open" not in attributes
        self.displayed = self.visible = True
        self.foreign = tag in _FOREIGN
        if parent is not None:
            hidden = (
                "hidden" in attributes or tag == "dialog" and "open" not in attributes
            )
            hidden = (
                style.get("display", "none" if hidden else "") == "none"
                or tag in _NON_RENDERED
            )
            self.displayed = (
                parent.displayed
                and not hidden
                and not (parent.folded and tag != "summary")
            )
            self.foreign = self.foreign or parent.foreign
            self.inherit_visibility(parent)

    def inherit_visibility(self, parent: Element) -> None:
        """Inherit the parent's visibility unless this element's inline style overrides it."""
        visibility = self.style.get("visibility")
        self.visible = (
            visibility == "visible"
            or parent.visible
            and visibility not in ("hidden", "collapse")
        )


class _OpenElements:
    """The stack of open elements, indexed by tag so that lookup cost is independent of nesting depth."""

    def __init__(self, root: Element) -> None:
        self.current = root
        self.stack: list[Element | None] = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._inline_depths: list[int] = []

    def push(self, element: Element) -> None:
        """Open an element inside the current one."""
        self._depths[element.tag].append(len(self.stack))
        if element.tag not in BLOCKS:
            self._inline_depths.append(len(self.stack))
        self.stack.append(element)
        self.current = element

    def find(self, tags: Collection[str], scopes: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``.

        Returns 0 if there is none, or if an element in ``scopes`` is open inside it.
        """
        depth = self._innermost(tags)
        return depth if depth and self._innermost(scopes) <= depth else 0

    def close(self, depth: int) -> None:
        """Close the element at ``depth`` and all of its open descendants."""
        stack = self.stack
        while len(stack) > depth or stack[-1] is None:
            if element := stack.pop():
                self._depths[element.tag].pop()
                if element.tag not in BLOCKS:
                    self._inline_depths.pop()
        self.current = stack[-1]

    def close_inline(self, depth: int) -> None:
        """Close non-block elements at ``depth`` or deeper, leaving None placeholders so blocks keep their depths."""
        while self._inline_depths and self._inline_depths[-1] >= depth:
            inline_depth = self._inline_depths.pop()
            self._depths[self.stack[inline_depth].tag].pop()
            self.stack[inline_depth] = None
        self.close(len(self.stack))

    def _innermost(self, tags: Collection[str]) -> int:
        max_depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth


class Document:
    """A parsed HTML page, with its tree under ``root`` and all of its ``elements`` in source order.

    Accepts any string, regardless of nesting depth, and parses it in linear time.
    """

    def __init__(self, html: str) -> None:
        self.root = Element("html")
        self.elements: list[Element] = []
        self._open = open_elements = _OpenElements(self.root)
        html = (
            html.removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                open_elements.current.children.append(
                    _decode_entities(html[position : markup.start()])
                )
            position = markup.end()
            closing_slash, tag, source = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif (
                element := self._start(tag, source)
            ) is open_elements.current and tag in _RAW_TEXT:
                end_match = _RAW_TEXT_ENDS[tag].search(html, position)
                text = html[position : end_match.start()]
                position = end_match.end()
                element.children.append(
                    _decode_entities(text) if tag in ("textarea", "title") else text
                )
                self._end(tag)
        open_elements.current.children.append(_decode_entities(html[position:]))
        if not self.root.visible:
            self._pass_down_visibility()

    def _pass_down_visibility(self) -> None:
        """Propagate the visibility of ``html`` or ``body`` to the whole page, even if the tag appears late."""
        for parent in [self.root, *self.elements]:
            for child in parent.children:
                if not isinstance(child, str):
                    child.inherit_visibility(parent)

    def _start(self, tag: str, source: str) -> Element | None:
        if tag in ("html", "head", "body"):
            # These need no tree node: they are always implied, and head content is already non-rendered.
            self.elements.append(structural_element := Element(tag, source, self.root))
            if tag != "head":
                self.root.displayed, self.root.visible = (
                    structural_element.displayed,
                    structural_element.visible,
                )
            return None
        if tag in _TABLE_PARTS and not self._enter_table(tag):
            return None
        if tag in BLOCKS:
            self._close(("p",), _SCOPES)
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        element = Element(tag, source, self._open.current)
        self._open.current.children.append(element)
        self.elements.append(element)
        if tag not in _VOID and not (element.foreign and source.endswith("/")):
            self._open.push(element)
        return element

    def _enter_table(self, tag: str) -> bool:
        """Close open elements up to a table part's parent and insert any missing row. Return False outside a table."""
        parent_tags = (
            ROW_GROUPS | {"tr"}
            if tag in CELLS
            else ROW_GROUPS if tag == "tr" else frozenset()
        )
        if not (depth := self._open.find(parent_tags | {"table"}, _TABLE_SCOPES)):
            return False
        self._open.close(depth + 1)
        if tag in CELLS and self._open.current.tag != "tr":
            self._start("tr", "")
        return True

    def _end(self, tag: str) -> None:
        open_elements = self._open
        if open_elements.current.tag == tag and open_elements.current is not self.root:
            open_elements.close(len(open_elements.stack) - 1)
        elif tag == "br":
            self._start(tag, "")
        elif tag in _TABLE_PARTS or tag in _TABLE_SCOPES:
            self._close((tag,), () if tag == "template" else _TABLE_SCOPES)
        elif tag in BLOCKS or tag in _SCOPES or tag in _NON_RENDERED:
            scopes = _SCOPES | LISTS if tag == "li" else _SCOPES
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), scopes)
                and tag == "p"
            ):
                open_elements.current.children.append(
                    Element("p", "", open_elements.current)
                )
        elif depth := open_elements.find((tag,), _SCOPES):
            # Closing an inline element must not close a block that is still open inside it.
            open_elements.close_inline(depth)

    def _close(self, tags: Collection[str], scopes: Collection[str]) -> bool:
        if depth := self._open.find(tags, scopes):
            self._open.close(depth)
        return bool(depth)


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first value of any duplicate."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _parse_inline_style(style: str) -> dict[str, str]:
    declarations = (
        declaration.partition(":") for declaration in style.lower().split(";")
    )
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }
