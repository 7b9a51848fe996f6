"""Parse possibly malformed HTML into block elements and their text paragraphs."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Element categories, following the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title".split()
# Optional end tags: start tag -> (tags it implicitly closes, scope tags that prevent this if opened in between).
_IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)


@dataclass(slots=True)
class Element:
    """An HTML element, with the indices of its ``parent`` and its nearest enclosing ``block`` (possibly itself)."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int
    in_link: bool


class TextRun(NamedTuple):
    """Decoded text contained directly in one element."""

    element: int
    text: str


def _tokenize(source: str) -> Iterator[tuple[str, str, str]]:
    """Yield ('text', text, ''), ('start', tag, attributes) and ('end', tag, ''), skipping comments and raw text."""
    pos = 0
    while markup := _MARKUP.search(source, pos):
        if markup.start() > pos:
            yield "text", source[pos : markup.start()], ""
        pos = markup.end()
        is_end, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end:
            yield "end", tag, ""
        elif tag not in _RAW_TEXT_END:
            yield "start", tag, attributes
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END[tag].search(source, pos).end()
    yield "text", source[pos:], ""


class Page:
    """A parsed page: its ``elements`` (parents before children, root at index 0) and its ``paragraphs``.

    A paragraph is the list of text runs between two block boundaries. One ``<br>`` is whitespace; two end a paragraph.
    Parsing is iterative and takes linear time, so there is no limit on page size or nesting depth.
    """

    def __init__(self, source: str):
        self.elements = [Element("html", {}, 0, 0, False)]
        self.paragraphs: list[list[TextRun]] = [[]]
        self._open, self._depths = [0], {}
        after_break = False
        for kind, value, attributes in _tokenize(source):
            if kind == "text":
                self.paragraphs[-1].append(TextRun(self._open[-1], _unescape(value)))
                after_break &= value.isspace()
            elif value == "br":
                self.paragraphs[-1].append(TextRun(self._open[-1], " "))
                self._border(after_break)
                after_break = True
            elif value not in ("html", "head", "body"):
                self._border(value in _BLOCKS)
                if kind == "start":
                    self._start(value, attributes)
                else:
                    self._close_from(
                        self._depth_of(HEADINGS if value in HEADINGS else (value,))
                    )

    def _border(self, is_boundary: bool) -> None:
        if is_boundary and self.paragraphs[-1]:
            self.paragraphs.append([])

    def _depth_of(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            self._depths[self.elements[self._open.pop()].tag].pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS and self._depths.get("p"):
            self._close_from(self._depths["p"][-1])
        if tag in _IMPLIED_ENDS:
            close_depth, scope_depth = map(self._depth_of, _IMPLIED_ENDS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)
        if tag in _VOID or attributes.endswith((" /", '"/', "'/")) or attributes == "/":
            return
        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        parsed_attrs = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            if attributes
            else {}
        )
        block = index if tag in _BLOCKS else parent.block
        in_link = parent.in_link or tag == "a" and "href" in parsed_attrs
        self.elements.append(Element(tag, parsed_attrs, self._open[-1], block, in_link))
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(index)


def _unescape(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and code points have at most seven.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )
