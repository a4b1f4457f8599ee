"""Tokenize HTML into a sequence of tags and text runs, tolerating malformed markup.

Elements whose tag or attributes identify them as boilerplate, such as menus, adverts or comments, collapse to a
single tag token, and their text is dropped.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element names, grouped by how they affect text extraction.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

BOILERPLATE = "<furniture>"

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|hidden|id\s*=|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAX_LABEL_CHARS = 60


class Token(NamedTuple):
    """A tag or a text run. ``kind`` is its general feature, ``detail`` a more specific one."""

    kind: str
    detail: str
    text: str = ""
    words: int = 0
    ends_block: bool = False


@dataclass(slots=True)
class _Element:
    name: str
    label: str
    parent: "_Element | None"
    suspect: bool
    landmark: bool
    block: str
    container: str
    words: int = 0
    holds_landmark: bool = False
    hidden: bool = False
    start: int = 0
    stop: int = 0


@dataclass(frozen=True)
class Page:
    """A tokenized page. ``marked`` is the token range of its primary ``article`` or ``main`` element, if any."""

    tokens: list[Token]
    marked: slice | None

    @classmethod
    def parse(cls, html: str) -> "Page":
        tokens: list[Token] = []
        candidates: dict[str, list[_Element]] = {"article": [], "main": []}
        parsed = _ElementEvents(html)
        for element, event in parsed.events:
            if event is _OPEN:
                # Some sites wrap the whole page in a form or leave a menu unclosed; don't treat those as boilerplate.
                wraps_page = (
                    element.holds_landmark and 2 * element.words > parsed.root.words
                )
                element.hidden = element.parent.hidden or (
                    element.suspect and not wraps_page
                )
                if not element.parent.hidden:
                    kind = BOILERPLATE if element.hidden else f"<{element.name}>"
                    tokens.append(_make_tag_token(kind, element))
                    element.start = len(tokens)
            elif element.hidden:
                continue
            elif event is _CLOSE:
                element.stop = len(tokens)
                tokens.append(_make_tag_token(f"</{element.name}>", element))
                candidates.get(element.name, []).append(element)
            else:
                tokens.append(event)
        content = max(
            candidates["article"] or candidates["main"],
            key=lambda element: element.words,
            default=None,
        )
        return cls(tokens, content and slice(content.start, content.stop))


def extract_text_blocks(tokens: list[Token]) -> list[tuple[str, slice]]:
    """Return each non-empty text block, with whitespace collapsed, and its token range."""
    blocks, start, n_line_breaks = [], 0, 0
    for index, token in enumerate([*tokens, Token("", "", ends_block=True)]):
        n_line_breaks = 0 if token.words else n_line_breaks + (token.kind == "<br>")
        if token.ends_block or n_line_breaks > 1:
            if start < index and (
                words := "".join([part.text for part in tokens[start:index]]).split()
            ):
                blocks.append((" ".join(words), slice(start, index)))
            start = index + 1
    return blocks


def _make_tag_token(kind: str, element: _Element) -> Token:
    detail = f"{kind}{element.label} in {element.parent.container}"
    return Token(
        kind,
        detail,
        " " if element.name == "br" else "",
        0,
        element.name not in INLINE_ELEMENTS,
    )


_OPEN, _CLOSE = object(), object()


class _ElementEvents:
    """A page's open, close and text events in document order, with missing end tags inferred."""

    def __init__(self, html: str):
        self.root = self._current = _Element("", "", None, False, False, "body", "body")
        self.events: list[tuple[_Element, object]] = []
        self._open: Counter[str] = Counter()
        self._articles, position = 0, 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, name, attributes = match.groups()
            if closing_slash:
                self._close(name.lower())
            elif name:
                self._begin(name.lower()[:_MAX_LABEL_CHARS], attributes)
        self._add_text(html[position:])
        while self._current is not self.root:
            self._close(self._current.name)

    def _add_text(self, raw_text: str) -> None:
        text, element = unescape(raw_text), self._current
        n_words = len(text.split())
        kind = "link" if self._open["a"] else element.block
        element.words += n_words
        self.events.append(
            (element, Token(kind, f"{kind} in {element.container}", text, n_words))
        )

    def _begin(self, name: str, attributes: str) -> None:
        if name not in INLINE_ELEMENTS and name not in ("button", "select", "svg"):
            self._close("p")
        if name == "a" or (name in CLOSED_BY_SIBLING and self._current.block == name):
            self._close(name)
        label, boilerplate_hints = (
            _parse_attributes(attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else ("", frozenset())
        )
        if name in BOILERPLATE_ELEMENTS:
            boilerplate_hints |= {name}
        if self._open["article"]:
            boilerplate_hints -= {"header"}
        parent = self._current
        self._articles += name == "article"
        is_container = name in ("article", "main") or (
            label and name not in INLINE_ELEMENTS
        )
        element = _Element(
            name,
            label,
            parent,
            suspect=bool(boilerplate_hints) and name not in ("body", "html", "main"),
            landmark=name in ("h1", "main")
            or (name == "article" and self._articles == 1 and not boilerplate_hints),
            block=parent.block if name in INLINE_ELEMENTS else name,
            container=name + label if is_container else parent.container,
        )
        self.events.append((element, _OPEN))
        if name not in VOID_ELEMENTS and not (
            name == "svg" and attributes.endswith("/")
        ):
            self._open[name] += 1
            self._current = element

    def _close(self, name: str) -> None:
        target_depth = self._open[name] - 1
        while 0 <= target_depth < self._open[name]:
            element, self._current = self._current, self._current.parent
            self._open[element.name] -= 1
            self._current.words += element.words
            self._current.holds_landmark |= element.landmark or element.holds_landmark
            self.events.append((element, _CLOSE))


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Return a label built from the class, id and role with digits removed, and any boilerplate hints found."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    tokenized_names = [
        [word.lower() for word in _NAME_WORDS.findall(name)] for name in names
    ]
    hints = {
        word
        for words in tokenized_names
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    } & BOILERPLATE_WORDS
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        hints.add("hidden")
    return "".join(f".{'-'.join(words)}" for words in tokenized_names)[
        :_MAX_LABEL_CHARS
    ], frozenset(hints)
