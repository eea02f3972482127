"""Tokenize HTML into tags and text runs, each annotated with its structural context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their role in the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = set("blockquote p pre".split())
LIST_TAGS = set(
    "caption dd dl dt figcaption figure li ol table tbody td th thead tr ul".split()
)
NON_TEXT_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select textarea".split()
)
LAYOUT_TAGS = set(
    "address article body br center details div hr html main section summary".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer foot footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = {"article", "entry", "post", "story"}
# Classes such as "has-sidebar" or "tag-cookies" describe the page or topic, not the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_KNOWN_TAGS = (
    INLINE_TAGS | HEADING_TAGS | PROSE_TAGS | LIST_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS
)
_CLOSED_BY_SIBLING = {"a", "dd", "dt", "li", "td", "th", "tr"}
_WITHIN_PARAGRAPH = INLINE_TAGS | {"br", "button", "label", "select", "textarea"}
_KIND_BY_TAG = {
    tag: kind
    for kind, tags in (
        ("heading", HEADING_TAGS),
        ("prose", PROSE_TAGS),
        ("list", LIST_TAGS),
    )
    for tag in tags
}
_LANDMARK_TAGS = ("article", "main")
_WRAPPER_SHARE = 0.9
_CORE_SHARE = 0.25
_MENU_LINKS = 3


class TokenContext(NamedTuple):
    """The features that determine a token's weight.

    ``zone`` is ``inside`` or ``outside`` the page's article element, or ``unmarked`` if there is
    none. ``is_central`` is true if the token shares a container with the headline or, if there is
    no headline, with most of the text. ``name`` is the tag name for tags and the block kind for
    text. ``is_furniture`` flags boilerplate.
    """

    zone: str
    is_central: bool
    is_tag: bool
    name: str
    is_furniture: bool


class Token(NamedTuple):
    """One tag, or a run of ``size`` words. A text run may be blank."""

    context: TokenContext
    size: int
    text: str


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element, numbered in document order. Its subtree spans ``number`` to ``last``."""

    name: str
    parent: "_Element | None"
    number: int = 0
    last: int = 0
    kind: str = "bare"
    landmark: str = ""
    nearest_landmark: str = ""
    is_furniture: bool = False
    is_unseen: bool = False
    has_headline: bool = False
    own_words: int = 0
    words: int = 0
    plain_words: int = 0
    links: int = 0

    def holds(self, other: "_Element") -> bool:
        return self.number <= other.number <= self.last


def read_page(html: str) -> list[Token]:
    """Return a page's visible tokens, decoding character references. Tolerates malformed HTML."""
    parser = _PageParser()
    parser.feed(_normalize_html(html))
    parser.close()
    _mark_boilerplate(parser.elements)
    _count_plain_words(parser.elements)
    core = _find_core_element(parser.elements)
    article = _find_article_element(parser.elements, core)
    tokens = []
    for element, tag, size, text in parser.events:
        zone = (
            "unmarked"
            if not article
            else "inside" if article.holds(element) else "outside"
        )
        name = (tag if tag in _KNOWN_TAGS else "other") if tag else element.kind
        context = TokenContext(
            zone, core.holds(element), bool(tag), name, element.is_furniture
        )
        tokens.append(Token(context, size, text))
    return tokens


def _normalize_html(html: str) -> str:
    """Rewrite markup that ``HTMLParser`` rejects or misparses to match browser behavior.

    Handles marked sections, numeric character references with thousands of digits, and a truncated
    tag at the end of the page.
    """
    head, separator, tail = (
        _LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! [").rpartition(">")
    )
    return (
        head + separator + re.split(r"<[A-Za-z/!?]", tail, maxsplit=1)[0] + "<!-- -->"
    )


class _PageParser(HTMLParser):
    """Collects elements and (element, tag, size, text) events in document order."""

    def __init__(self) -> None:
        super().__init__()
        self.current = _Element("", None)
        self.elements = [self.current]
        self.open: Counter[str] = Counter()
        self.events: list[tuple[_Element, str, int, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CLOSED_BY_SIBLING and self.current.name == tag:
            self.handle_endtag(tag)
        elif self.open["p"] and tag in _KNOWN_TAGS and tag not in _WITHIN_PARAGRAPH:
            self.handle_endtag("p")
        element = _build_element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        element.number = element.last = len(self.elements)
        self.elements.append(element)
        self._note(element, tag, 1, "")
        if tag not in VOID_TAGS:
            self.current = element
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open[tag]:
            closed, self.current = self.current, self.current.parent
            self.open[closed.name] -= 1
            if closed.name == tag:
                self._note(closed, tag, 1, "")
                return

    def handle_data(self, data: str) -> None:
        self._note(self.current, "", len(data.split()), data)

    def _note(self, element: _Element, tag: str, size: int, text: str) -> None:
        if not element.is_unseen:
            self.events.append((element, tag, size, text))
            element.own_words += 0 if tag else size


def _build_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    words = {
        word.lower()
        for word in _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", attribute_text))
    }
    boilerplate_hints = (words | {tag}) & _BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
    landmark = next(
        (name for name in _LANDMARK_TAGS if name in (tag, attributes.get("role"))), ""
    )
    # An article's own header contains its headline. A nested article is treated as a comment.
    if parent.nearest_landmark or words & _CONTENT_WORDS:
        boilerplate_hints.discard("header")
    is_comment = landmark == parent.nearest_landmark == "article"
    is_whole_page = tag in ("html", "body") or landmark == "main"
    hidden = "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", ""))
    is_link = (tag == "a" and "href" in attributes) or parent.kind == "link"
    return _Element(
        tag,
        parent,
        kind=(
            "link"
            if is_link
            else _KIND_BY_TAG.get(tag, parent.kind if tag in INLINE_TAGS else "bare")
        ),
        landmark=landmark,
        nearest_landmark=landmark or parent.nearest_landmark,
        is_furniture=(is_comment or bool(boilerplate_hints)) and not is_whole_page,
        is_unseen=parent.is_unseen or tag in NON_TEXT_TAGS or bool(hidden),
        has_headline=tag == "h1" or landmark == "main",
        links=int(tag == "a"),
    )


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Aggregate subtree statistics, then propagate the boilerplate flag to descendants."""
    root, *descendants = elements
    for element in reversed(elements):
        element.words += element.own_words
        if parent := element.parent:
            parent.words += element.words
            parent.links += element.links
            parent.has_headline |= element.has_headline
            parent.last = max(parent.last, element.last)
    for element in descendants:
        # Some sites wrap the whole page in a form, or in a container named after its sidebar.
        if element.has_headline and element.words >= _WRAPPER_SHARE * root.words:
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture


def _count_plain_words(elements: list[_Element]) -> None:
    """Count words outside links and boilerplate, then flag link-only menus as boilerplate."""
    for element in reversed(elements):
        if not element.is_furniture and element.kind != "link":
            element.plain_words += element.own_words
        if element.parent:
            element.parent.plain_words += element.plain_words
    for element in elements[1:]:
        is_container = element.kind in ("bare", "list")
        is_menu = (
            is_container and element.links >= _MENU_LINKS and not element.plain_words
        )
        element.is_furniture |= is_menu or element.parent.is_furniture


def _find_core_element(elements: list[_Element]) -> _Element:
    """Find the smallest text-heavy container of the headline, falling back to the longest block."""
    candidates = [element for element in elements if element.plain_words] or elements
    headlines = (element for element in candidates if element.name == "h1")
    core = next(headlines, None) or max(
        candidates, key=lambda element: element.own_words
    )
    word_threshold = max(core.plain_words, _CORE_SHARE * elements[0].plain_words)
    while core.parent and core.plain_words <= word_threshold and not core.landmark:
        core = core.parent
    return core


def _find_article_element(elements: list[_Element], core: _Element) -> _Element | None:
    """Find a landmark that is the core or is text-heavy, preferring ``article`` over ``main``."""
    word_threshold = _CORE_SHARE * elements[0].plain_words
    for name in _LANDMARK_TAGS:
        if core.landmark == name:
            return core
        if candidates := [
            e for e in elements if e.landmark == name and e.plain_words > word_threshold
        ]:
            return max(candidates, key=lambda element: element.plain_words)
    return None
