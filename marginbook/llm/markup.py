"""Linear-time HTML tokenizer that tolerates malformed markup."""

import re
from collections.abc import Iterator
from html import unescape

# HTML elements that delimit a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:(?<=--)>|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>(.*?)(?:</\1\s*>|\Z)|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def iter_tags(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, name, is_end_tag, raw_attrs)`` for each tag.

    Comments, declarations and the end of the input have an empty name. A raw text element, such as a script or the
    title, is yielded as a single end tag with its content in place of the attributes.
    """
    parts = iter([*_MARKUP.split(html), *[None] * _MARKUP.groups])
    for text, raw_text_tag, content, slash, name, raw_attrs in zip(
        *[parts] * (_MARKUP.groups + 1)
    ):
        if name:
            yield text, name.lower(), slash == "/", raw_attrs
        else:
            yield text, (raw_text_tag or "").lower(), True, content or ""


def attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first value for duplicate names."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def block_text(parts: list[str]) -> str:
    """Join text fragments into one trimmed line, decoding character references and collapsing whitespace."""
    return " ".join("".join(map(decoded, parts)).split())


def decoded(text: str) -> str:
    """Decode the character references in ``text``, including those that exceed Python's integer digit limit."""
    if "&" not in text:
        return text
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )
