"""Main content extraction from web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (CIKM 2013). An article's text blocks share a few
root-to-leaf tag paths, which have a high amount of text and punctuation per parent element.

1. Compute two *ratios* per path: total text length and punctuation count, each divided by the number of parent
   elements. Link text and text inside boilerplate elements (menus, adverts, etc.) are excluded.
2. *Smooth* each ratio over the path tree. Ratios propagate unchanged across headings, paragraphs and lists, and decay
   at layout container boundaries, so an article's short blocks inherit the scores of its long ones.
3. *Fuse* the smoothed ratios into a single score by multiplying them.
4. Select the paths that score at least a given fraction of the maximum and are not mostly links.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from marginbook.llm.arrays import batch_udf
from marginbook.llm.documents import sanitize_text
from marginbook.llm.page_blocks import HEADINGS, Element, Page

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog foot footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's content or state, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
# State classes such as "comments-open" or "ad-free" count as modifiers only on elements that contain a headline.
_STATE_CLASS = re.compile(r"(?<!\S)\S+[-_](?:open|closed|enabled|disabled|free)(?!\S)")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_PUNCTUATION = re.compile("[.,;:!?…、。！，？،؟।]")

# Ratio multipliers: the decay at a container boundary, and the boost inside an article or near a headline.
_DECAY_FACTOR = 0.45
_LANDMARK_GAIN = 4


@dataclass(eq=False)
class _Path:
    tag: str
    parent: "_Path | None"
    is_box: bool = False
    in_frame: bool = False
    in_article: bool = False
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    holders: set = field(default_factory=set)

    def ratio(self, total: int) -> float:
        if self.in_frame or not self.holders:
            return 0
        lineage = [self, self.parent, self.parent and self.parent.parent]
        near_headline = any(
            path and path.has_headline and path.tag not in ("html", "body")
            for path in lineage
        )
        return (
            total
            / len(self.holders)
            * _LANDMARK_GAIN ** (self.in_article + near_headline)
        )

    def outward(self) -> float:
        """Return the propagation weight from this path to its parent."""
        within_article = self.tag != "article" and (
            self.in_article or self.parent.has_headline and not self.has_headline
        )
        return 1 if not self.is_box or within_article else _DECAY_FACTOR

    def inward(self) -> float:
        """Return the propagation weight from the parent to this path. Wrappers inside an article cause no decay."""
        is_article_wrapper = (
            self.tag != "article" and self.in_article and not self.chars
        )
        return 1 if not self.is_box or is_article_wrapper else _DECAY_FACTOR


class _Contents:
    """Block counts, character counts and landmark tags, aggregated over each element's subtree."""

    def __init__(self, page: Page):
        self.blocks, self.chars = Counter(), Counter()
        self.landmarks = {
            element: {element.tag} & {"h1", "article", "main"}
            for element in page.elements
        }
        for block in page.blocks:
            self.blocks[block.element] += 1
            self.chars[block.element] += len(block.text)
        for element in page.elements[:0:-1]:
            self.blocks[element.parent] += self.blocks[element]
            self.chars[element.parent] += self.chars[element]
            self.landmarks[element.parent] |= self.landmarks[element]
        self.total = self.chars[page.elements[0]]


def _name_words(element: Element, contents: _Contents) -> set[str]:
    """Extract keywords from an element's class, id and role. Most heading ids just repeat the text and are ignored."""
    if not element.attributes:
        return set()
    classes, element_id, role = (
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    if "h1" in contents.landmarks[element]:
        classes = _STATE_CLASS.sub("", classes)
    if element.tag in HEADINGS and not element_id.startswith("comments"):
        element_id = ""
    return {
        word.lower()
        for word in _NAME_WORD.findall(
            _MODIFIER_CLASS.sub("", f"{classes} {element_id} {role}")
        )
    }


def _is_boilerplate(
    element: Element, keywords: set[str], is_header: bool, contents: _Contents
) -> bool:
    """Return whether an element is marked as boilerplate and is not actually a wrapper around the whole page."""
    landmarks = contents.landmarks[element]
    if element.tag in ("html", "body") or "main" in landmarks:
        return False
    has_most_text = 2 * contents.chars[element] > contents.total
    if keywords & _COMMENT_WORDS:
        return not (has_most_text and "h1" in landmarks)
    if is_header:
        return not (has_most_text and "article" in landmarks)
    return bool(
        element.tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS
    ) and not (has_most_text and landmarks)


def _build_tag_paths(page: Page) -> dict[Element, _Path]:
    """Map elements to paths of (tag, class) segments. Each unnamed container with multiple blocks gets its own path."""
    contents, path_cache = _Contents(page), {}
    path_by_element = {page.elements[0]: _Path("html", None)}
    for element in page.elements[1:]:
        if not contents.blocks[element]:
            continue
        tag = element.tag
        parent = path_by_element[element.parent]
        keywords = _name_words(element, contents)
        name = element.attributes.get("class") or re.sub(
            r"\d+", "", element.attributes.get("id", "")
        )
        needs_own_path = (
            not name and tag in ("div", "td") and contents.blocks[element] > 1
        )
        is_header = tag == "header" or "header" in keywords
        is_article_header = is_header and (
            parent.in_article or parent.tag == "main" or bool(keywords & _ARTICLE_WORDS)
        )
        in_boilerplate = parent.in_frame or _is_boilerplate(
            element, keywords, is_header and not is_article_header, contents
        )
        key = (parent, tag, element if needs_own_path else name, in_boilerplate)
        if key not in path_cache:
            is_container = (
                tag in _CONTAINER_TAGS
                and not is_article_header
                and bool(name or needs_own_path or tag not in ("div", "td"))
            )
            path_cache[key] = _Path(
                tag,
                parent,
                is_container,
                in_boilerplate,
                parent.in_article or tag == "article",
            )
        path_by_element[element] = path_cache[key]
        if not in_boilerplate and (tag == "h1" or is_article_header):
            parent.has_headline = True
    return path_by_element


def _smooth_ratios(ratios: dict[_Path, float]) -> dict[_Path, float]:
    """Return the maximum ratio propagated to each path. ``ratios`` must list parents before their children."""
    smoothed = dict(ratios)
    non_root_paths = list(ratios)[1:]
    for path in reversed(non_root_paths):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * path.outward()
        )
    for path in non_root_paths:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * path.inward())
    return smoothed


def main_text(html: str, threshold: float = 0.3) -> str:
    """Return the main content of a page, one text block per line."""
    page = Page(html)
    path_by_element = _build_tag_paths(page)
    for block in page.blocks:
        path = path_by_element[block.element]
        path.chars += len(block.text) - block.link_chars
        path.link_chars += block.link_chars
        path.marks += (
            len(_PUNCTUATION.findall(block.text))
            if block.link_chars < len(block.text)
            else 0
        )
        path.holders.add(block.element.parent)

    paths = dict.fromkeys(path_by_element.values())
    text_ratios = _smooth_ratios({path: path.ratio(path.chars) for path in paths})
    punctuation_ratios = _smooth_ratios(
        {path: path.ratio(path.marks + 1) for path in paths}
    )
    scores = {
        path: text_ratios[path] * punctuation_ratios[path]
        for path in paths
        if path.holders
        and not path.in_frame
        and (path.chars >= path.link_chars or path.tag == "h1")
    }
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text
        for block in page.blocks
        if scores.get(path_by_element[block.element], 0) >= min_score > 0
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add a ``text`` column with the main content of the full ``html``, stripped of boilerplate and markup.

    A path counts as content if it scores at least ``threshold`` times the page's maximum. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines in document order.

    Null, empty and boilerplate-only pages produce an empty string. Duplicate rows are processed independently. An
    existing ``text`` column is overwritten and other columns are preserved. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, threshold) for html in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", batch_udf(extract_batch, "string")(sanitize_text("html"))
    )
