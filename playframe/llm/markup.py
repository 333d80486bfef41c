"""Tokenize HTML into a flat sequence of tag and text tokens, each annotated with its type and context."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import compress, takewhile
from typing import NamedTuple

# Token zones: inside an article element, outside the content region, or undetermined.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Content marker strength: none, a content keyword or ``main`` element, or an ``article`` element.
_NO_MARK, _LOOSE_MARK, _ARTICLE_MARK = range(3)

# A content marker is trusted if it covers more than this fraction of the page's body text.
_MIN_MARKED_RATIO = 0.2

_LINK_PREFIX = "link in "

# A plain div carries no semantics, so div text with at least this many words gets its own token type.
_PASSAGE_WORDS = 25

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*+>?
      | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")

# HTML element categories.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_ELEMENTS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong
    sub sup time tt u var wbr""".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_TAG_ALIASES = {
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], "heading"),
    **dict.fromkeys(["article", "main", "section"], "div"),
    **dict.fromkeys(["blockquote", "pre"], "p"),
    **dict.fromkeys(["ul", "ol", "dl", "li", "dt", "dd"], "list"),
    **dict.fromkeys(["thead", "tbody", "tfoot", "tr", "td", "th", "caption"], "table"),
    **dict.fromkeys(_INLINE_ELEMENTS - {"a"}, "inline"),
}

# Elements and common class, id and role keywords that indicate boilerplate or article content.
_BOILERPLATE_ELEMENTS = frozenset(
    "nav aside footer form menu dialog button select template svg object".split()
)
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar toolbar footer contentinfo
    sidebar aside complementary widget related recommended share sharing social ad ads advert adverts advertisement
    sponsor sponsored promo banner cookie cookies consent notice alert modal popup dialog newsletter subscribe signup
    login search comment comments reply replies discussion""".split()
)
_ARTICLE_WORDS = frozenset("article main content post entry story".split())
_QUALIFIERS = frozenset("has with no without category tag".split())


class Token(NamedTuple):
    """A tag or text node at ``position``. ``text`` is its output text and ``count`` is its score multiplier."""

    position: int
    is_text: bool
    sort: str
    mark: int
    depth: int
    count: int
    text: str


class _Element(NamedTuple):
    name: str = ""
    block: str = "body"
    in_link: bool = False
    mark: int = _NO_MARK
    depth: int = 0
    in_furniture: bool = False
    free_wrappers: int = 0


class _OpenElements:
    """The stack of open elements at the current position. Handles HTML's optional end tags."""

    def __init__(self, free_wrappers: int = 0):
        self._stack = [_Element(free_wrappers=free_wrappers)]
        self._depths = Counter()

    @property
    def top(self) -> _Element:
        return self._stack[-1]

    def count(self, name: str) -> int:
        return self._depths[name]

    def open(self, name: str, attributes: str, has_title: bool) -> _Element:
        if name not in _INLINE_ELEMENTS and name != "br":
            self.close("p")
            if self.top.name in _CLOSED_BY_SIBLING.get(name, ()):
                self.close(self.top.name)
        element = _make_child_element(self.top, name, attributes, has_title)
        if (
            name not in _VOID_ELEMENTS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._stack.append(element)
            self._depths[name] += 1
        return element

    def close(self, name: str) -> _Element:
        element, depth = self.top, self._depths[name]
        while depth and self._depths[name] == depth:
            element = self._stack.pop()
            self._depths[element.name] -= 1
        return element


def extract_readable_tokens(html: str) -> list[Token]:
    """Tokenize a page. If boilerplate removal leaves no body text, exempt the fewest wrappers that recover some."""
    tokens = list(tokenize_html(html))
    if _has_body_text(tokens) or not _has_body_text(
        tokenize_html(html, max_depth := html.count("<"))
    ):
        return tokens
    return list(
        tokenize_html(
            html,
            bisect_left(
                range(max_depth),
                True,
                key=lambda n: _has_body_text(tokenize_html(html, n)),
            ),
        )
    )


def tokenize_html(html: str, free_wrappers: int = 0) -> Iterator[Token]:
    """Yield a page's tokens in document order, tolerating malformed markup.

    Scripts, styles and comments are skipped. Boilerplate, such as a menu or an advert, is reduced to its outer tag.
    The outermost ``free_wrappers`` levels of forms and sidebar containers are not treated as boilerplate.
    """
    elements = _OpenElements(free_wrappers)
    position = 0
    titled_articles = None
    for match in _MARKUP.finditer(html):
        if position < match.start() and not elements.top.in_furniture:
            yield _make_text_token(
                html[position : match.start()], position, elements.top
            )
        position = match.end()
        if name := (match["name"] or "").lower():
            previous_top = elements.top
            if (
                name == "article"
                and previous_top.in_furniture
                and titled_articles is None
            ):
                titled_articles = _find_titled_articles(html)
            has_title = name == "article" and match.start() in (titled_articles or ())
            element = (
                elements.close(name)
                if match["closes"]
                else elements.open(name, match["attributes"], has_title)
            )
            if not (previous_top.in_furniture and elements.top.in_furniture):
                token_type = (
                    f"{_LINK_PREFIX}{element.block}"
                    if name == "a"
                    else _TAG_ALIASES.get(name, name)
                )
                context = min(previous_top.mark, elements.top.mark), min(
                    previous_top.depth, elements.top.depth
                )
                space = "" if name in _INLINE_ELEMENTS else " "
                yield Token(
                    match.start(),
                    False,
                    "furniture" if element.in_furniture else token_type,
                    *context,
                    1,
                    space,
                )
    if position < len(html) and not elements.top.in_furniture:
        yield _make_text_token(html[position:], position, elements.top)


def assign_zones(tokens: list[Token]) -> list[str]:
    """Return the zone of each token.

    An article element is trusted if it contains the title or enough of the body text. Otherwise, the content region
    is narrowed to elements with content markers and to the smallest element containing the title and enough text.
    """
    word_counts = [
        token.count if token.is_text and not token.sort.startswith(_LINK_PREFIX) else 0
        for token in tokens
    ]
    threshold = _MIN_MARKED_RATIO * sum(word_counts)
    title_indices = [
        i for i, token in enumerate(tokens) if token.sort == "h1" and word_counts[i]
    ]
    in_article, in_content = (
        [token.mark >= mark for token in tokens]
        for mark in (_ARTICLE_MARK, _LOOSE_MARK)
    )
    if (
        any(in_article[i] for i in title_indices)
        or sum(compress(word_counts, in_article)) > threshold
    ):
        return [INSIDE if inside else OUTSIDE for inside in in_article]
    if title_indices:
        enclosing_range = _find_enclosing_range(
            tokens, title_indices, word_counts, threshold
        )
        candidates = [i in enclosing_range for i in range(len(tokens))]
    else:
        candidates = [True] * len(tokens)
    for mask in ([a and b for a, b in zip(candidates, in_content)], in_content):
        if sum(compress(word_counts, mask)) > threshold:
            candidates = mask
            break
    return [UNMARKED if candidate else OUTSIDE for candidate in candidates]


def _has_body_text(tokens: Iterable[Token]) -> bool:
    return any(
        token.is_text and token.count and not token.sort.startswith(_LINK_PREFIX)
        for token in tokens
    )


def _find_titled_articles(html: str) -> set[int]:
    """Return the start offsets of article elements that contain an ``h1`` at any depth."""
    elements = _OpenElements()
    open_articles = []
    titled_articles = set()
    for match in _MARKUP.finditer(html):
        name = (match["name"] or "").lower()
        if match["closes"]:
            elements.close(name)
        elif name:
            elements.open(name, match["attributes"], False)
        del open_articles[elements.count("article") :]
        if len(open_articles) < elements.count("article"):
            open_articles.append(match.start())
        if name == "h1" and not match["closes"]:
            titled_articles.update(
                takewhile(
                    lambda start: start not in titled_articles, reversed(open_articles)
                )
            )
    return titled_articles


def _find_enclosing_range(
    tokens: list[Token],
    title_indices: list[int],
    word_counts: list[int],
    threshold: float,
) -> range:
    """Return the token range of the smallest element containing all titles and over ``threshold`` other words."""
    start, end = title_indices[0], title_indices[-1] + 1
    total = sum(word_counts[start:end]) - sum(word_counts[i] for i in title_indices)
    for depth in range(min(token.depth for token in tokens[start:end]), -1, -1):
        while start > 0 and tokens[start - 1].depth >= depth:
            start -= 1
            total += word_counts[start]
        while end < len(tokens) and tokens[end].depth >= depth:
            total += word_counts[end]
            end += 1
        if total > threshold:
            break
    return range(start, end)


def _make_text_token(raw: str, position: int, element: _Element) -> Token:
    # Truncate numeric references: Python rejects very long integers, and eight digits already exceed the Unicode range.
    text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
    # Estimate the word count from text length for languages written without spaces.
    word_count = max(
        len(text.split()), 0 if text.isascii() else len(text.strip()) // 10
    )
    token_type = f"{_LINK_PREFIX}{element.block}" if element.in_link else element.block
    if token_type == "div" and word_count >= _PASSAGE_WORDS:
        token_type = "passage in div"
    return Token(
        position, True, token_type, element.mark, element.depth, word_count, text
    )


def _make_child_element(
    parent: _Element, name: str, attributes: str, has_title: bool
) -> _Element:
    keywords = (
        _extract_attribute_keywords(attributes)
        if attributes and name not in ("html", "body")
        else frozenset()
    )
    is_boilerplate = (
        name in _BOILERPLATE_ELEMENTS
        or "hidden" in keywords
        or not keywords.isdisjoint(_BOILERPLATE_WORDS)
    )
    # Keep an article's own header, since it contains the title.
    if name == "header" or "header" in keywords:
        is_boilerplate |= not parent.mark and keywords.isdisjoint(
            _ARTICLE_WORDS - {"main"}
        )
    is_exempt = (
        is_boilerplate and parent.free_wrappers > 0 and _may_wrap_page(name, keywords)
    )
    is_boilerplate &= not is_exempt
    has_content_marker = (
        name == "main"
        or name not in _INLINE_ELEMENTS
        and not keywords.isdisjoint(_ARTICLE_WORDS)
    )
    mark = (
        _ARTICLE_MARK
        if name == "article"
        else _LOOSE_MARK if has_content_marker else _NO_MARK
    )
    # Some pages wrap all their content in a form or sidebar container, or leave a menu unclosed.
    resets_boilerplate = (
        has_title or name == "main" or (name, parent.name) == ("article", "form")
    )
    return _Element(
        name,
        parent.block if name in _INLINE_ELEMENTS else _TAG_ALIASES.get(name, name),
        name == "a" or parent.in_link,
        parent.mark if is_boilerplate else max(parent.mark, mark),
        parent.depth + 1,
        is_boilerplate or parent.in_furniture and not resets_boilerplate,
        parent.free_wrappers - is_exempt,
    )


def _may_wrap_page(name: str, keywords: set[str]) -> bool:
    if "hidden" in keywords or not (keywords - {"sidebar"}).isdisjoint(
        _BOILERPLATE_WORDS
    ):
        return False
    return name == "form" or "sidebar" in keywords and name not in _BOILERPLATE_ELEMENTS


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Extract class, id and role keywords, skipping names like ``has-sidebar``. Add ``hidden`` for hidden elements."""
    keywords = set()
    for key, *value_groups in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key in ("class", "id", "role"):
            name_parts = (
                {part.lower() for part in _NAME_PART.findall(name)}
                for name in value.split()
            )
            keywords.update(
                *(parts for parts in name_parts if parts.isdisjoint(_QUALIFIERS))
            )
        elif (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "").lower()
        ):
            keywords.add("hidden")
    return keywords
