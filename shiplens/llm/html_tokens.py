"""Tokenize HTML into tags and text runs, each with the context that determines its weight.

The tokenizer tolerates the unclosed elements and duplicate end tags found in real-world pages, and
runs in time linear in the length of the page.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?:[!?]|/(?![a-z]))[^>]*+>?
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {"p", "blockquote", "pre"}
_LIST_AND_TABLE_TAGS = set(
    "ul ol li dl dt dd table thead tbody tfoot tr td th caption".split()
)
_BLOCK_TAGS = {*_HEADING_TAGS, *_PROSE_TAGS, *_LIST_AND_TABLE_TAGS} | set(
    """address article aside body center details dialog div fieldset figcaption figure footer form
    head header hgroup hr html main menu nav search section summary""".split()
)
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header label menu nav object search select svg
    template video""".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_NAMES = set(
    """ad ads adsense advert adverts advertisement advertising alert alertdialog aside banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion feedback foot footer gdpr header login masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination popup promo rail
    recommended related replies reply respond responses search share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
# Ignore classes such as "has-sidebar" or "tag-cookies", which don't describe the element's role.
_QUALIFIERS = {"has", "with", "without", "no", "tag", "category"}

# Content levels: how explicitly an element is marked as the main content, weakest first.
_BY_NAME, _MAIN, _ARTICLE = 1, 2, 3
_MIN_DECLARED_CONTENT_RATIO = 0.15

INSIDE = "inside"
OUTSIDE = "outside"
UNDECLARED = "undeclared"
BOILERPLATE = "furniture"


class Token(NamedTuple):
    """An HTML tag or text run. ``text`` is None for tags, and ``claim`` is the content level."""

    text: str | None
    words: int
    block: int
    role: str
    claim: int
    start: int
    stop: int


class _Element(NamedTuple):
    name: str
    block: str
    furniture: str | None
    claim: int
    linked: bool


def tokenize(html: str) -> list[Token]:
    """Split a page into tags and visible text, decoding character references."""
    stack = [_Element("", "body", None, 0, False)]
    open_counts = Counter()
    tokens, block_id, line_breaks = [], 0, 0
    word_counts = Counter()
    link_word_counts = Counter()

    def close_element(name: str) -> _Element:
        while True:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for name, attributes, start, stop in _scan_markup(html):
        element, text, num_words = stack[-1], None, 0
        if not name or name == "br":
            text = " " if name else unescape(html[start:stop])
            num_words = len(text.split())
            word_counts[block_id] += num_words
            link_word_counts[block_id] += num_words * element.linked
        elif attributes is None:
            element = close_element(name) if open_counts[name] else element
        else:
            if name in _BLOCK_TAGS and (
                element.block == "p" or element.block == name == "li"
            ):
                close_element(element.block)
            element = _create_element(name, attributes, stack[-1])
            if name not in _VOID_TAGS and (
                name in _BLOCK_TAGS or not attributes.endswith("/")
            ):
                stack.append(element)
                open_counts[name] += 1
        # Older pages use two consecutive <br> tags as a paragraph break.
        line_breaks = 0 if num_words else line_breaks + (name == "br")
        block_id += name in _BLOCK_TAGS or line_breaks > 1
        tokens.append(
            Token(
                text,
                num_words,
                block_id,
                _classify_role(element),
                element.claim,
                start,
                stop,
            )
        )

    return [
        (
            token._replace(role="links")
            if token.role != BOILERPLATE
            and 2 * link_word_counts[token.block] > word_counts[token.block]
            else token
        )
        for token in tokens
    ]


def assign_zones(tokens: list[Token]) -> list[str]:
    """Label tokens INSIDE or OUTSIDE the declared main content, or UNDECLARED if there is none."""
    words_by_level = Counter()
    for token in tokens:
        if token.role not in (BOILERPLATE, "links"):
            words_by_level[token.claim] += token.words
    threshold = _MIN_DECLARED_CONTENT_RATIO * words_by_level.total()
    content_level = max(
        (level for level, count in words_by_level.items() if count > threshold),
        default=0,
    )
    if not content_level:
        return [UNDECLARED] * len(tokens)
    return [INSIDE if token.claim >= content_level else OUTSIDE for token in tokens]


def _scan_markup(html: str) -> Iterator[tuple[str, str | None, int, int]]:
    """Yield each tag's name, attributes (None for end tags) and span. Text has an empty name."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield "", None, position, match.start()
        position = match.end()
        name = (match["name"] or "").lower()
        if name in _RAW_TEXT_TAGS:
            if not match["end"] and not match["attributes"].endswith("/"):
                end_tag = re.compile(rf"</{name}\b", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
        elif name:
            yield name, (
                None if match["end"] else match["attributes"]
            ), match.start(), position
    if position < len(html):
        yield "", None, position, len(html)


def _create_element(name: str, attributes: str, parent: _Element) -> _Element:
    attr_map = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    keywords = set()
    for identifier in " ".join(
        attr_map.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = {part.lower() for part in _NAME_PART_PATTERN.findall(identifier)}
        keywords |= set() if parts & _QUALIFIERS else parts
    if name in ("html", "body"):
        keywords = set()

    if name == "article" or attr_map.get("itemprop") == "articleBody":
        content_level = _ARTICLE
    elif name == "main" or attr_map.get("role") == "main":
        content_level = _MAIN
    else:
        content_level = (
            _BY_NAME if keywords & _CONTENT_NAMES and name in _BLOCK_TAGS else 0
        )

    is_hidden = "hidden" in attr_map or attr_map.get("aria-hidden") == "true"
    boilerplate_kind = parent.furniture
    if content_level == _MAIN or (content_level and boilerplate_kind == "form"):
        # Some frameworks wrap the whole page in a form, or in a layout named after its sidebar.
        boilerplate_kind = None
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")):
        boilerplate_kind = "hidden"
    elif not boilerplate_kind and content_level != _MAIN:
        kinds = keywords & _BOILERPLATE_NAMES | {name} & _BOILERPLATE_TAGS
        boilerplate_kind = " ".join(sorted(kinds)) or None
    if boilerplate_kind == "header" and name in _HEADING_TAGS and parent.claim:
        # A heading in an article's header is its title, not boilerplate.
        boilerplate_kind = None

    block_tag = name if name in _BLOCK_TAGS else parent.block
    in_link = (name == "a" and "href" in attr_map) or parent.linked
    return _Element(
        name, block_tag, boilerplate_kind, max(content_level, parent.claim), in_link
    )


def _classify_role(element: _Element) -> str:
    if element.furniture:
        return BOILERPLATE
    if element.block in _PROSE_TAGS:
        return "prose"
    if element.block in _HEADING_TAGS:
        return "heading"
    return "listing" if element.block in _LIST_AND_TABLE_TAGS else "other"
