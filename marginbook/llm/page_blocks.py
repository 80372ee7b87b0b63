"""Parse HTML into text blocks and an element tree, handling missing and unmatched end tags as a browser would."""

import re
from collections import Counter
from dataclasses import dataclass

from marginbook.llm.markup import BLOCK_TAGS, attributes, block_text, iter_tags

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Void elements, and elements whose content is not body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADINGS, HEADINGS),
}
_MAY_HIDE = re.compile(r"hidden|none|\bad|sponsor", re.IGNORECASE)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT_CLASSES = frozenset("ad ads adsbygoogle advert advertisement sponsored".split())


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    mute: bool = False


@dataclass
class Block:
    """The text between two block-level tags, with its containing ``element`` and link character count."""

    element: Element
    text: str
    link_chars: int


def _is_hidden(raw_attrs: str) -> bool:
    if not _MAY_HIDE.search(raw_attrs):
        return False
    attrs = attributes(raw_attrs)
    is_advert = not _ADVERT_CLASSES.isdisjoint(attrs.get("class", "").lower().split())
    return (
        is_advert
        or "hidden" in attrs
        or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    )


def _is_link(raw_attrs: str, parent: Element) -> bool:
    """Return whether an ``a`` tag is a hyperlink. Same-page anchors in headings are permalinks and do not count."""
    if parent.tag in HEADINGS:
        return not attributes(raw_attrs).get("href", "#").startswith("#")
    return "href" in raw_attrs.lower()


class Page:
    """A parsed page: its block-level ``elements``, parents first, and its visible ``blocks`` in document order."""

    def __init__(self, html: str):
        self._current = Element("html", {}, None)
        self.elements, self.blocks = [self._current], []
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._link_in = None
        for text, name, is_end_tag, raw_attrs in iter_tags(html):
            if text and not self._current.mute:
                self._parts.append(text)
                self._link_chars += len(text.strip()) if self._link_in else 0
            if name == "a":
                self._link_in = (
                    self._current
                    if not is_end_tag and _is_link(raw_attrs, self._current)
                    else None
                )
            if is_end_tag:
                self._end_tag(name)
            else:
                self._start_tag(name, raw_attrs)
        while self._current.mute:
            self._close()
        self._end_block()

    def _start_tag(self, name: str, raw_attrs: str) -> None:
        is_block = name in BLOCK_TAGS
        if is_block and name != "br":
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(name, ())
            ):
                self._close()
        if is_block and not self._current.mute:
            self._end_block()
        if name in _VOID_TAGS or not is_block and raw_attrs.endswith("/"):
            return
        is_ignored = (
            self._current.mute
            or name in _IGNORED_TAGS
            or name not in ("html", "body")
            and _is_hidden(raw_attrs)
        )
        if is_block or is_ignored:
            self._current = Element(
                name,
                attributes(raw_attrs) if raw_attrs else {},
                self._current,
                is_ignored,
            )
            self._open[name] += 1
            if not is_ignored:
                self.elements.append(self._current)

    def _end_tag(self, name: str) -> None:
        if name in HEADINGS and self._current.tag in HEADINGS:
            self._close()
        elif self._open[name]:
            while self._close() != name:
                pass
        elif name in ("p", "br") and not self._current.mute:
            self._end_block()

    def _close(self) -> str:
        element = self._current
        if not element.mute:
            self._end_block()
        if element is self._link_in:
            self._link_in = None
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag

    def _end_block(self) -> None:
        if self._parts:
            if text := block_text(self._parts):
                self.blocks.append(
                    Block(self._current, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0
