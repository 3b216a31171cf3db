"""Lenient HTML parser that builds an element tree with a hash for each subtree."""

import re
from html import unescape

from xxhash import xxh64_intdigest

# Inline elements; all other tags are treated as block-level.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements, whose content is neither markup nor page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}
_TAGS_ALLOWED_IN_PARAGRAPH = frozenset("button option path select svg".split())
_HEAD_TAGS = frozenset("base link meta template".split())
# Very long numbers can exceed Python's int conversion limit and are not valid code points anyway.
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{100,}")
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)


class Element:
    """An HTML element. Its descendants are the next `size - 1` elements in document order."""

    __slots__ = ("attributes", "content", "digest", "number", "parent", "size", "tag")

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", number: int
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.number = number
        self.content: list[Element | str] = []
        self.size, self.digest = 1, 0


def parse_html(html: str) -> list[Element]:
    """Parse HTML into a list of elements in document order, starting with a synthetic root.

    Character references in text are decoded. Each digest hashes a subtree's tags and text but not
    its attributes, and is 0 if the subtree has no text.
    """
    elements = [current := Element("", "", None, 0)]
    open_by_tag: dict[str, list[Element]] = {}

    def close_element(target: Element) -> Element:
        element = current
        while element is not target.parent:
            element = open_by_tag[element.tag].pop().parent
        return element

    html, pos = _OVERSIZED_CHAR_REFERENCE.sub("&#xFFFD", html), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            current.content.append(unescape(html[pos : markup.start()]))
        pos = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing and open_by_tag.get(tag):
            current = close_element(open_by_tag[tag][-1])
        elif closing:
            current.content.append("" if tag in INLINE_TAGS else " ")
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            pos = (
                end_tag.end()
                if end_tag
                else pos if attributes.endswith("/") else len(html)
            )
        else:
            while to_close := _find_implicitly_closed(tag, current, open_by_tag):
                current = close_element(to_close)
            elements.append(element := Element(tag, attributes, current, len(elements)))
            current.content.append(element)
            if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
                open_by_tag.setdefault(tag, []).append(current := element)
    current.content.append(unescape(html[pos:]))
    for element in reversed(elements):
        _set_digest(element)
    return elements


def _find_implicitly_closed(
    tag: str, current: Element, open_by_tag: dict[str, list[Element]]
) -> Element | None:
    """Return the open element implicitly closed by the start tag `tag`, if any."""
    if open_by_tag.get("head") and tag not in _HEAD_TAGS:
        return open_by_tag["head"][-1]
    if tag in INLINE_TAGS or tag in _VOID_TAGS:
        return None
    if open_by_tag.get("p") and tag not in _TAGS_ALLOWED_IN_PARAGRAPH:
        return open_by_tag["p"][-1]
    return current if current.tag in _IMPLIED_END_TAGS.get(tag, ()) else None


def _set_digest(element: Element) -> None:
    parts = []
    for child in element.content:
        if isinstance(child, str):
            parts.append(child.strip())
        else:
            element.size += child.size
            parts.append(f"<{child.digest}>" if child.digest else "")
    if any(parts):
        serialized = f"{element.tag} {''.join(parts)}".encode(errors="replace")
        element.digest = xxh64_intdigest(serialized) >> 1
