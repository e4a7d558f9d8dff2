"""Parse HTML into a tree of block elements with visible text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from feescope.llm.hints import infer_hint

TEXT = "#text"

# Holds the training label ("true" or "false") for an element and its descendants in labelled pages.
LABEL_ATTRIBUTE = "data-main-text"

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre search section summary table tbody
    td tfoot th thead tr ul""".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Inline elements with a boilerplate hint become separate blocks. Within running text, only adverts do.
_INLINE_CONTAINER_TAGS = frozenset("a ins small span".split())
_INLINE_CONTAINER_HINTS = ("advert", "comment", "footer", "menu", "notice", "sidebar")

# These map to the root node and always count as visible: pages only hide them until their scripts run.
_ROOT_TAGS = ("html", "body")

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*HEADINGS, "p"), HEADINGS),
}

# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Matches a tag, comment or declaration. Unclosed ones consume the remaining input to avoid rescanning.
# Python's html.parser raises on some malformed declarations and takes quadratic time on unclosed tags.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """An element or text block. ``names`` joins class and id; sizes count non-whitespace characters."""

    tag: str
    parent: int
    names: str = ""
    hint: str = ""
    is_main: bool = False
    text: str = ""
    size: int = 0
    link_size: int = 0


@dataclass
class Page:
    """A parsed page. Nodes are in document order (parents before children), with the root at index 0."""

    title: str = ""
    nodes: list[Node] = field(default_factory=lambda: [Node("body", -1)])


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    # Truncate overlong numeric character references: they are invalid and can exceed int()'s digit limit.
    html = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html).removeprefix("\ufeff")
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        is_end_tag, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if tag and not is_end_tag:
            builder.start(tag, attributes)
        if is_end_tag or (tag in _IGNORED_TAGS and attributes.endswith("/")):
            builder.end(tag)
        elif tag in _RAW_TEXT_END:
            position = _RAW_TEXT_END[tag].search(html, position).start()
            builder.add_text(html[markup.end() : position])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


class _TreeBuilder:
    def __init__(self):
        self.page = Page()
        # Stack of open elements as (tag, node index). The index is None in hidden or ignored subtrees.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._n_open = Counter()
        self._run: list[str] = []
        self._link_size = 0
        self._link_depth = 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.add_text(" ")
            return
        is_block = tag in _BLOCK_TAGS or ("-" in tag and self._open[-1][0] != "p")
        if is_block:
            self.end_block()
            while (
                innermost := self._open[-1][0]
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()

        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        label = attributes.get(LABEL_ATTRIBUTE)
        parent = self._open[-1][1]
        if tag in _ROOT_TAGS:
            self.page.nodes[0].is_main |= label == "true"
        elif parent is None or tag in _IGNORED_TAGS or is_hidden:
            self._enter(tag, None)
        elif is_block or (attributes and self._is_box(tag, attributes)):
            self.end_block()
            names = " ".join(
                attributes[name] for name in ("class", "id") if name in attributes
            )
            is_main = label == "true" if label else self.page.nodes[parent].is_main
            self._enter(tag, len(self.page.nodes))
            # Skip hints for headings: the id is usually a slug of the text, and the class is often "header".
            hint = "" if tag in HEADINGS else infer_hint(tag, attributes)
            self.page.nodes.append(Node(tag, parent, names, hint, is_main))
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        elif tag == self._open[-1][0]:
            self._enter(tag, parent)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in HEADINGS and self._open[-1][0] in HEADINGS:
            tag = self._open[-1][0]
        if self._n_open[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def add_text(self, raw_text: str) -> None:
        tag, node = self._open[-1]
        if raw_text and node is not None:
            self._run.append(unescape(raw_text))
            self._link_size += (
                len("".join(self._run[-1].split())) if self._link_depth else 0
            )
        elif tag == "title":
            self.page.title = self.page.title or " ".join(unescape(raw_text).split())

    def end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            parent = next(node for _, node in reversed(self._open) if node is not None)
            is_main = self.page.nodes[parent].is_main
            size = len(text) - text.count(" ")
            self.page.nodes.append(
                Node(TEXT, parent, "", "", is_main, text, size, self._link_size)
            )
        self._run, self._link_size = [], 0

    def _is_box(self, tag: str, attributes: dict[str, str]) -> bool:
        if (
            tag not in _INLINE_CONTAINER_TAGS
            or (hint := infer_hint(tag, attributes)) not in _INLINE_CONTAINER_HINTS
        ):
            return False
        in_running_text = self._open[-1][0] in ("p", "pre", *HEADINGS) or any(
            map(str.strip, self._run[-2:])
        )
        return hint == "advert" or not in_running_text

    def _enter(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._n_open[tag] += 1

    def _close_innermost(self) -> str:
        if self._open[-1][1] not in (None, self._open[-2][1]):
            self.end_block()
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag
