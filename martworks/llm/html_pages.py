"""Parse an HTML page into block-level elements, text blocks and a token sequence.

A token represents a start tag, end tag or text block in a given *role*: its DOM path of tags and class
names, scoped to the host. Unclosed tags are handled in roughly the same way as in browsers.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# A token's two lowest bits encode its kind. Bits from ROLE_SHIFT up are shared by all tokens with the same role.
START, END, TEXT = 0, 1, 2
KIND, ROLE_SHIFT = 0b11, 34

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    r"|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(/?[a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Inline tags, void tags, and the open tags that each start tag implicitly closes.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(
        _INLINE_TAGS | {"button", "iframe", "label", "noscript", "select", "svg"}, ()
    ),
}
_IMPLICITLY_CLOSED_BY_ANY = _HEADING_TAGS | {"p", "head"}

# Boilerplate indicators: tag names, and keywords in class names, ids and ARIA roles.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Class names with these prefixes describe an element's context or topic rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")


class Element(NamedTuple):
    """A parsed HTML element.

    ``is_furniture`` flags boilerplate, and ``is_marked`` flags elements that the markup declares as main content.
    ``in_marked`` and ``in_title`` indicate whether the element is within that content and within its header.
    """

    parent: int
    tag: str
    role: int
    is_furniture: bool
    is_marked: bool
    in_marked: bool
    in_title: bool


class Block(NamedTuple):
    """A text block. ``prose`` is the number of non-link characters."""

    element: int
    token: int
    text: str
    prose: int


class _Tag(NamedTuple):
    """A parsed start tag. ``label`` is its role path segment, and ``furniture`` holds its boilerplate indicators."""

    name: str
    label: str
    furniture: frozenset[str]
    is_empty: bool
    is_marked: bool


class Page:
    """A parsed HTML page. Element 0 is the document root, and every element comes after its parent."""

    def __init__(self, markup: str, host: str, tag_cache: dict[tuple[str, str], _Tag]):
        """Parse ``markup``, using ``tag_cache`` to reuse parsed start tags across pages."""
        self.elements = [
            Element(-1, "", _hash_role(host, 0), False, False, False, False)
        ]
        self.blocks: list[Block] = []
        self.tokens: list[int] = []
        self._open = [0]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._text = []
        self._linked = 0
        self._in_link = False

        parts = _MARKUP.split(markup)
        for text, name, attributes in zip(
            parts[::4], [*parts[2::4], None], [*parts[3::4], None]
        ):
            if text:
                self._text.append(text := _unescape_html(text) if "&" in text else text)
                self._linked += self._in_link and len(text)
            if name and name[0] == "/":
                self._end_tag(name[1:].lower())
            elif name:
                if (name, attributes) not in tag_cache:
                    tag_cache[name, attributes] = _parse_tag(name.lower(), attributes)
                self._start_tag(tag_cache[name, attributes])
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _start_tag(self, tag: _Tag) -> None:
        if tag.name in _INLINE_TAGS and (
            tag.is_empty or not (tag.furniture or self._open_tags[tag.name])
        ):
            self._in_link |= tag.name == "a"
            return
        self._end_block()
        if tag.is_empty:
            return
        while self.elements[self._open[-1]].tag in _IMPLICITLY_CLOSED_BY.get(
            tag.name, _IMPLICITLY_CLOSED_BY_ANY
        ):
            self._close()
        element = self._child(self._open[-1], tag)
        self._open.append(len(self.elements))
        self._open_tags[tag.name] += 1
        self.elements.append(element)
        self.tokens.append(element.role | START)

    def _child(self, at: int, tag: _Tag) -> Element:
        parent, label = self.elements[at], tag.label
        if label in ("div", "td"):
            # Anonymous containers can only be distinguished by sibling position.
            self._siblings[at] += 1
            label += str(self._siblings[at])
        # An article's own header is also boilerplate, except for the headings it contains.
        opens_title = (
            parent.in_marked and not parent.is_furniture and bool(tag.furniture)
        )
        in_title = (parent.in_title or opens_title) and tag.furniture <= {"header"}
        is_content = tag.name == "main" or (in_title and tag.name in _HEADING_TAGS)
        is_boilerplate = (parent.is_furniture or bool(tag.furniture)) and not is_content
        in_marked = parent.in_marked or tag.is_marked
        return Element(
            at,
            tag.name,
            _hash_role(label, parent.role),
            is_boilerplate,
            tag.is_marked,
            in_marked,
            in_title,
        )

    def _end_tag(self, name: str) -> None:
        self._in_link &= name != "a"
        if self._open_tags[name]:
            self._end_block()
            while self._close() != name:
                pass
        elif name not in _INLINE_TAGS:
            self._end_block()

    def _close(self) -> str:
        element = self.elements[self._open.pop()]
        self._open_tags[element.tag] -= 1
        self._in_link = False
        self.tokens.append(element.role | END)
        return element.tag

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            role = self.elements[self._open[-1]].role
            token = (
                role >> ROLE_SHIFT << ROLE_SHIFT
                | xxhash.xxh32_intdigest(text.encode()) << 2
                | TEXT
            )
            self.blocks.append(
                Block(self._open[-1], token, text, max(len(text) - self._linked, 0))
            )
            self.tokens.append(token)
        self._text, self._linked = [], 0


def _unescape_html(text: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))


def _hash_role(label: str, parent_role: int) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(), parent_role) >> 3 << 2


def _parse_tag(name: str, raw_attrs: str) -> _Tag:
    if name in ("html", "body"):
        # Classes and ids on these tags describe the individual page rather than a position in the layout.
        return _Tag(name, name, frozenset(), False, False)
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = [
        word.lower()
        for word in re.findall(
            "[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", identifiers)
        )
    ]
    # Skip keyword matching for headings, whose ids are usually generated from their text.
    boilerplate_hints = _BOILERPLATE_TAGS & {name} | _BOILERPLATE_WORDS.intersection(
        () if name in _HEADING_TAGS else words
    )
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        boilerplate_hints |= {"hidden"}
    is_empty = name in _VOID_TAGS or (
        name in ("svg", "math") and raw_attrs.endswith("/")
    )
    is_marked = name in ("article", "main") or attrs.get("role") in ("article", "main")
    return _Tag(
        name,
        name if is_marked else ".".join([name, *words]),
        boilerplate_hints,
        is_empty,
        is_marked,
    )
