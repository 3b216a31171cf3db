"""Extract a page's main text, using subtrees repeated across its site to detect boilerplate."""

import re
from collections.abc import Callable, Container
from functools import cached_property

from tierlake.llm.html_tree import INLINE_TAGS, Element

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BODY_TEXT_TAGS = (
    frozenset("p li dt dd td th tr pre blockquote".split()) | _HEADINGS | INLINE_TAGS
)
_BOILERPLATE_TAGS = frozenset(
    "head nav aside footer button select dialog menu template svg object canvas".split()
)
# Keywords in class, id and role attributes that indicate non-article content.
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs"
    " complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr login"
    " masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo"
    " recommended related share sharing side sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE
)
_MAIN_ROLE = re.compile(r"""role\s*=\s*["']?main\b""", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|responses)[\W\d]*", re.I
)
_MENU_LINK_DENSITY = 0.7


class Page:
    """A parsed page, split into visible content and boilerplate based on its own markup."""

    def __init__(self, elements: list[Element]) -> None:
        self.elements = elements
        self.all_letters = self._totals(_count_direct_text_chars)
        self.titles = self._totals(lambda e: e.tag == "h1")
        self.landmarks = self._totals(lambda e: e.tag in ("article", "main"))
        self.furniture: set[Element] = set()
        self.visible: list[Element] = []
        index = article_end = 0
        while index < len(elements):
            element = elements[index]
            if element.digest and self._is_furniture(
                element, in_article=index < article_end
            ):
                self.furniture.add(element)
                index += element.size
                continue
            if element.tag in ("article", "main"):
                article_end = max(article_end, index + element.size)
            self.visible.append(element)
            index += 1

    def article(
        self, common_digests: Container[int] = (), template_digests: Container[int] = ()
    ) -> str:
        """Return the article text with whitespace collapsed.

        Blocks in `template_digests` are removed wherever they appear. Blocks in `common_digests`
        are removed unless they are body text or make up most of the article, since articles can
        legitimately share passages.
        """
        root = self._article_root(common_digests)
        parts: list[str] = []
        stack: list[Element | str] = root.content[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag in INLINE_TAGS:
                stack += [] if node in self.furniture else node.content[::-1]
            else:
                is_boilerplate = (
                    node in self.furniture or node.digest in template_digests
                )
                content = (
                    []
                    if is_boilerplate or self._is_insert(node, root, common_digests)
                    else node.content
                )
                stack += [" ", *content[::-1], " "]
        return " ".join("".join(parts).split())

    def _article_root(self, common_digests: Container[int]) -> Element:
        """Find the article or main element, or else the title's nearest ancestor with enough text."""
        char_counts = self._totals(
            _count_direct_text_chars,
            lambda e: e in self.furniture or e.digest in common_digests,
        )
        articles = [e for e in self.visible if e.tag == "article"]
        mains = [
            e
            for e in self.visible
            if e.tag == "main" or _MAIN_ROLE.search(e.attributes)
        ]
        for candidates in filter(None, (articles, mains)):
            best = max(
                candidates,
                key=lambda e: (self.titles[e.number] > 0, char_counts[e.number]),
            )
            has_most_text = 2 * char_counts[best.number] > char_counts[0]
            if len(candidates) == 1 or self.titles[best.number] or has_most_text:
                return best
        titles = [
            e for e in self.visible if e.tag == "h1" and e.digest not in common_digests
        ]
        if len(titles) != 1:
            return self.elements[0]
        root = titles[0].parent
        title_chars = char_counts[titles[0].number]
        while (
            root.parent
            and 3 * (char_counts[root.number] - title_chars)
            <= char_counts[0] - title_chars
        ):
            root = root.parent
        return root

    def _is_furniture(self, element: Element, in_article: bool) -> bool:
        tag, index = element.tag, element.number
        if tag in ("", "html", "body", "main"):
            return False
        if (
            tag in _BOILERPLATE_TAGS
            or _is_hidden(element)
            or _starts_comment_section(element)
        ):
            return True
        words = set() if tag in _HEADINGS else _extract_attribute_words(element)
        is_header = (tag == "header" or "header" in words) and not in_article
        if not (is_header or tag == "form" or words & _BOILERPLATE_WORDS):
            return False
        return not self._wraps_article(index, may_lack_title=not words & _COMMENT_WORDS)

    def _wraps_article(self, index: int, may_lack_title: bool) -> bool:
        """Detect article wrappers that resemble boilerplate, e.g. a form or a "has-sidebar" div."""
        text_fraction = self.all_letters[index] / self.all_letters[0]
        if self.titles[index]:
            return self.landmarks[index] > 0 or text_fraction > 0.5
        threshold = 0.5 if self.landmarks[index] else 0.9
        return may_lack_title and not self.titles[0] and text_fraction > threshold

    def _is_insert(
        self, block: Element, root: Element, common_digests: Container[int]
    ) -> bool:
        """Return whether a block inside the article is repeated boilerplate or a list of links."""
        index = block.number
        n_chars = self.all_letters[block.number]
        if block.tag in _BODY_TEXT_TAGS:
            # Outside an <article>, a table cell or paragraph can also be a menu.
            return (
                root.tag != "article"
                and self._links[index] > 2
                and self._is_menu(index)
            )
        if (
            block.digest in common_digests
            and 2 * n_chars < self.all_letters[root.number]
        ):
            return True
        return not self.titles[index] and self._is_menu(index)

    def _is_menu(self, index: int) -> bool:
        is_link_dense = (
            self._linked_letters[index] > _MENU_LINK_DENSITY * self.all_letters[index]
        )
        return is_link_dense and not self._paragraphs[index]

    @cached_property
    def _links(self) -> list[int]:
        return self._totals(lambda e: e.tag == "a")

    @cached_property
    def _linked_letters(self) -> list[int]:
        return self._totals(lambda e: self.all_letters[e.number] if e.tag == "a" else 0)

    @cached_property
    def _paragraphs(self) -> list[int]:
        """The number of non-heading blocks in each subtree that are mostly plain text."""

        def is_text_block(element: Element) -> bool:
            is_block = element.tag not in INLINE_TAGS and element.tag not in _HEADINGS
            return (
                is_block
                and 2 * _count_direct_text_chars(element)
                >= self.all_letters[element.number]
                > 0
            )

        return self._totals(is_text_block)

    def _totals(
        self,
        value_fn: Callable[[Element], int],
        should_skip: Callable[[Element], bool] | None = None,
    ) -> list[int]:
        """Sum `value_fn` over each element's subtree, excluding subtrees matching `should_skip`."""
        totals = list(map(value_fn, self.elements))
        for element in self.elements[:0:-1]:
            if not (should_skip and should_skip(element)):
                totals[element.parent.number] += totals[element.number]
        return totals


def _count_direct_text_chars(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.content if isinstance(child, str)
    )


def _extract_attribute_words(element: Element) -> set[str]:
    names = _GENERATED_NAME.sub(
        "", " ".join(_NAME_ATTRIBUTES.findall(element.attributes))
    )
    return {word.lower() for word in _NAME_WORDS.findall(names)}


def _is_hidden(element: Element) -> bool:
    attrs = element.attributes
    return bool(attrs) and (
        bool(_HIDDEN.search(attrs)) or "hidden" in _QUOTED.sub("", attrs).split()
    )


def _starts_comment_section(element: Element) -> bool:
    first_child = next(
        (c for c in element.content if not isinstance(c, str) or c.strip()), None
    )
    if (
        not isinstance(first_child, Element)
        or first_child.tag not in _HEADINGS
        or first_child.tag == "h1"
    ):
        return False
    heading = "".join(node for node in first_child.content if isinstance(node, str))
    return bool(_COMMENTS_HEADING.fullmatch(heading.strip()))
