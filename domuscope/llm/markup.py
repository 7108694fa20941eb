"""Parses HTML into one line of text per block element in a single linear-time pass, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])
      (?:[^<>]*/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*", re.IGNORECASE
)
# Prefixes and suffixes to strip from compound names such as "mainmenu" or "adbox" to get the keyword.
_AFFIXES = re.compile(
    r"^(?:bottom|global|left|main|page|right|site|sub|top|user)(?=..)"
    r"|(?<=..)(?:area|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)$"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Container tags divide the page layout, other block tags only end a line, and void tags have no content.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags and name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer disqus foot footer form gdpr login masthead menu modal nav navigation newsletter "
    "notice pager pagination popup recommended related replies reply respond search share sharing side signup social "
    "subscribe toolbar topbar widget".split()
)
# Name keywords that indicate the article, and those that indicate body text in general.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = frozenset("body content text".split())


def _tokenize_element_names(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    """Return the tag and the tokens of its naming attributes. Heading ids are skipped, as they only repeat the text."""
    name_attrs = (
        ("class", "role", "rel", "itemprop")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "rel", "itemprop")
    )
    names = " ".join(attrs[attr] for attr in name_attrs if attr in attrs)
    tokens = [token.lower() for token in _NAME_PART.findall(_MODIFIER.sub("", names))]
    return frozenset([tag, *tokens, *(_AFFIXES.sub("", token) for token in tokens)])


class Element:
    """An HTML element, including the properties it inherits from its ancestors.

    Attributes:
        number: Index in document order. Its descendants have the following indices, up to ``last``.
        box: The nearest layout container, such as a ``div``; may be the element itself.
        article: The outermost enclosing ``article``, if any.
        style: Hash of the tags and names on the container path from the root, used to match similar containers.
        suspect: Whether its name, role or position suggests boilerplate.
        landmark: The kind of main-content marker, if any: ``h1``, ``main``, ``article`` or (by name) ``content``.
        hidden: Whether it or an ancestor is invisible or definitely not article content.
    """

    def __init__(self, tag: str, raw_attrs: str, parent: "Element | None", index: int):
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        self.tag = tag
        self.parent = parent
        self.number = index
        self.last = index
        self.words = _tokenize_element_names(tag, attrs) if attrs else frozenset([tag])
        self.box = self if tag in _CONTAINER_TAGS else parent.box
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.style = (
            hash((parent and parent.style, self.words))
            if tag in _CONTAINER_TAGS
            else parent.style
        )
        self.article = (parent and parent.article) or (
            self if tag == "article" else None
        )
        self.is_link = (tag == "a" and "href" in attrs) or bool(
            parent and parent.is_link
        )
        self.hidden = (
            bool(parent and parent.hidden)
            or tag in _BOILERPLATE_TAGS
            or (tag not in _BLOCK_TAGS and not _ADVERT_WORDS.isdisjoint(self.words))
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or ("style" in attrs and bool(_INVISIBLE.search(attrs["style"])))
        )
        self.suspect = (
            tag in _BLOCK_TAGS
            and tag not in ("html", "body", "main", "h1")
            and self._seems_furniture()
        )
        self.landmark = "main" if attrs.get("role") == "main" else self._landmark()
        self.in_main = self.landmark == "main" or bool(parent and parent.in_main)

    def _seems_furniture(self) -> bool:
        if not _BOILERPLATE_WORDS.isdisjoint(self.words):
            return True
        if "header" in self.words:
            return not (
                self.article
                or self.parent.in_main
                or _ARTICLE_WORDS & (self.words | self.parent.box.words)
            )
        # Treat a nested article as a comment or teaser.
        return self.tag == "article" and self.article is not self

    def _landmark(self) -> str | None:
        if self.tag in ("h1", "main", "article"):
            return self.tag
        if self.suspect or self.box is not self or self.tag in ("html", "body"):
            return None
        if _ARTICLE_WORDS & self.words:
            return "main" if _CONTENT_WORDS & self.words else "content"
        return "content" if "content" in self.words else None

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last

    def outer_boxes(self, limit: int) -> list["Element"]:
        """Return up to ``limit`` containers, from its own outwards, stopping before ``body`` or ``html``."""
        containers, container = [], self.box
        while len(containers) < limit and container.tag not in ("html", "body"):
            containers.append(container)
            container = container.parent.box
        return containers


@dataclass(frozen=True)
class Line:
    """A block's ``text``, with its non-link character count and the number of preceding horizontal ``rules``."""

    text: str
    plain_size: int
    block: Element
    rules: int

    @property
    def prose_size(self) -> int:
        """Number of non-link characters, or 0 if mostly links. Article headlines count in full, as they may be links."""
        if self.block.tag == "h1" and (self.block.article or self.block.box.landmark):
            return len(self.text)
        return self.plain_size if 4 * self.plain_size >= len(self.text) else 0


class _PageBuilder:
    """Incrementally builds a page's elements and lines, inferring missing end tags."""

    def __init__(self):
        self.elements = [Element("html", "", None, 0)]
        self.lines: list[Line] = []
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._plain_size = self._rules = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].hidden:
            text = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._plain_size += 0 if self._open[-1].is_link else len(text.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._plain_size, len(text)),
                    self._open[-1].block,
                    self._rules,
                )
            )
        self._pieces, self._plain_size = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        self._rules += tag == "hr"
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        block_tag = self._open[-1].block.tag
        if tag in _BLOCK_TAGS and block_tag == "p":
            self.end("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block.tag,
        ):
            self.end(tag)
        element = Element(tag, raw_attrs, self._open[-1], len(self.elements))
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            # An unmatched inline end tag must not close the enclosing container.
            if tag not in _BLOCK_TAGS and self._open[-1].tag in _CONTAINER_TAGS:
                return
            self._open_tags[self._open.pop().tag] -= 1


def parse_html(source: str) -> tuple[list[Element], list[Line]]:
    """Return a page's elements (root first) and lines in document order, excluding scripts, styles and hidden text."""
    builder, position = _PageBuilder(), 0
    for match in _MARKUP.finditer(source):
        builder.add_text(source[position : match.start()])
        position = match.end()
        if match["tag"]:
            tag = match["tag"].lower()
            if tag in _BLOCK_TAGS:
                builder.end_line()
            if match["closes"]:
                builder.end(tag)
            else:
                builder.start(tag, match["attributes"])
    builder.add_text(source[position:])
    builder.end_line()
    for element in reversed(builder.elements[1:]):
        element.parent.last = max(element.parent.last, element.last)
    return builder.elements, builder.lines
