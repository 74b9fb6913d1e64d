"""Extract the visible text, title, declared language, meta tags and links from an HTML page."""

import re
from html import unescape
from typing import NamedTuple

# Unclosed comments, scripts and tags match to the end of the page, keeping matching linear-time.
_COMMENT = r"!--.*?(?:-->|\Z)"
_HIDDEN = r"(?i:(script|style)(?![^\s/>]|[^>]*/>).*?(?:</\1(?![^\s/>])[^>]*>?|\Z))"
_TAG = r"""(/?[a-zA-Z][^\s/>]*|[!?])((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
_MARKUP = re.compile(f"<(?:{_COMMENT}|{_HIDDEN}|{_TAG})", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")

# Inline elements, which do not cause a line break.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo cite code del em font i img ins kbd mark q s small span strong sub sup time "
    "u var wbr".split()
)
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


class Page(NamedTuple):
    """A parsed HTML page. `text` has one line per block, and link URLs are left unresolved."""

    text: str
    title: str | None
    language: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def _unescape(source: str) -> str:
    try:
        return unescape(source)
    except ValueError:
        # Character references with thousands of digits exceed Python's int conversion limit.
        return unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", source))


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _unescape("".join(value_groups))
        for name, *value_groups in matches
    }


def _normalise_text(source: str) -> str:
    return " ".join(_unescape(source).split())


def parse_page(html: str) -> Page:
    """Parse a possibly malformed HTML page, skipping comments, scripts and styles."""
    leading_text, *parts = _MARKUP.split(html)
    lines = []
    line = [leading_text]
    metas = []
    raw_links = []
    title = language = anchor_text = None
    for tag, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4]):
        tag = tag and tag.lower()
        if tag in ("a", "/a"):
            anchor_text = [] if tag == "a" else None
        if tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                raw_links.append((tag, url, anchor_text if tag == "a" else []))
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = _normalise_text(text)
        elif tag == "html" and language is None:
            html_attributes = _parse_attributes(attributes)
            language = html_attributes.get("lang") or html_attributes.get("xml:lang")

        if line and tag and tag.lstrip("/") not in _INLINE_TAGS:
            lines.append("".join(line))
            line = []
        if text:
            line.append(text)
            if anchor_text is not None:
                anchor_text.append(text)

    for meta in metas:
        if not language and meta.get("http-equiv", "").lower() == "content-language":
            language = meta.get("content")
    text = "\n".join(filter(None, map(_normalise_text, [*lines, "".join(line)])))
    links = [
        {"element": tag, "url": url, "text": _normalise_text("".join(anchor_text))}
        for tag, url, anchor_text in raw_links
    ]
    return Page(text, title, language or None, metas, links)
