"""Parse an HTML page into lines: blocks of text, each with its tag count.

Only text that a browser would not display is dropped here. Content is selected later using text-to-tag ratios.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags by their effect on the text. Group elements contain blocks, and their tags count as separate lines.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {
    "article",
    "body",
    "center",
    "div",
    "form",
    "html",
    "main",
    "section",
    "td",
}
_GROUP_TAGS = CONTAINER_TAGS | set(
    "aside dialog fieldset footer header menu nav ol table ul".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | _GROUP_TAGS
    | set(
        """address blockquote br caption dd details dl dt figcaption figure hgroup hr legend li p pre summary tbody tfoot th
    thead tr""".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Truncate numeric character references: eight digits already exceed the Unicode range, and thousands crash the parser.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_CHAR_PATTERN = re.compile(r"\w")


@dataclass(eq=False)
class Element:
    """An HTML element with the state inherited from its ancestors. Spans lines ``first`` to ``end`` (exclusive)."""

    tag: str
    classes: str = ""
    names: str = ""
    role: str | None = None
    parent: Element | None = None
    first: int = 0
    end: int = 0
    container: Element | None = None
    block: Element | None = None
    article: Element | None = None
    is_main: bool = False
    unseen: bool = False
    link: bool = False
    code: bool = False


@dataclass(frozen=True)
class Line:
    """A block's text, its innermost known enclosing element (``holder``) and non-link character count (``n_plain``).

    ``n_tags`` counts the tags since the previous line, of which ``n_edges`` opened or closed a group element.
    """

    holder: Element
    text: str
    n_plain: int
    n_tags: int
    n_edges: int

    @property
    def tag(self) -> str:
        return self.holder.block.tag


@dataclass(frozen=True)
class Page:
    """A page's lines and elements in document order. The first element is the root."""

    lines: list[Line]
    elements: list[Element]


class _LineParser(HTMLParser):
    """HTML parser that starts a new line at every block boundary and implicitly closes tags as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = Element("html")
        self._current.container = self._current.block = self._current
        self.page = Page([], [self._current])
        self._open: Counter[str] = Counter()
        self._runs: list[tuple[Element, str]] = []
        self._n_tags = self._n_edges = 0

    def _end_line(self) -> None:
        if visible_runs := [
            (element, text.strip())
            for element, text in self._runs
            if not text.isspace()
        ]:
            plain_text = "".join(
                text for element, text in visible_runs if not element.link
            )
            # Punctuation that only separates links does not count as plain text.
            n_plain = (
                len(plain_text)
                if _WORD_CHAR_PATTERN.search(plain_text)
                or not any(element.link for element, _ in visible_runs)
                else 0
            )
            enclosing_element = (
                visible_runs[0][0]
                if len(visible_runs) == 1
                else visible_runs[0][0].block
            )
            text = " ".join("".join(text for _, text in self._runs).split())
            self.page.lines.append(
                Line(
                    enclosing_element,
                    text,
                    min(n_plain, len(text)),
                    self._n_tags,
                    self._n_edges,
                )
            )
            self._n_tags = self._n_edges = 0
        self._runs = []

    def _leave(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.end = len(self.page.lines) + bool(self._runs)
        self._open[closed.tag] -= 1
        self._n_edges += closed.tag in _GROUP_TAGS
        return closed.tag

    def _close(self, tag: str) -> None:
        while self._open[tag] and self._leave() != tag:
            pass

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        role = attributes.get("role")
        classes = attributes.get("class") or ""
        # Ignore heading ids, which are slugs of the heading text, and names inside code, which are for syntax highlighting.
        element_id = "" if tag in HEADING_TAGS else attributes.get("id") or ""
        names = "" if parent.code else f"{classes} {element_id}".strip()
        element = Element(tag, classes, names, role, parent, len(self.page.lines))
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        element.is_main = (
            tag == "main"
            or role == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = (
            element if element.is_main or tag == "article" else parent.article
        )
        element.unseen = parent.unseen or tag in _NON_TEXT_TAGS or is_hidden
        element.link = parent.link or (tag == "a" and "href" in attributes)
        element.code = parent.code or tag in ("pre", "code")
        self.page.elements.append(element)
        self._current = element
        self._open[tag] += 1
        self._n_edges += tag in _GROUP_TAGS

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self._end_line()
        if (
            tag in _BLOCK_TAGS
            and tag != "br"
            and self._current.block.tag in {"p", *_CLOSED_BY_SIBLING.get(tag, ())}
        ):
            self._close(self._current.block.tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._n_tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if data and not self._current.unseen:
            self._runs.append((self._current, data))

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._current:
            self._leave()


def parse_page(html: str) -> Page:
    """Parse HTML into lines and elements, decoding character references and collapsing whitespace."""
    parser = _LineParser()
    # Browsers treat marked sections as comments, whereas some versions of HTMLParser reject unknown ones.
    parser.feed(
        _LONG_CHAR_REF_PATTERN.sub(
            r"&#\1", html.removeprefix("﻿").replace("<![", "<!-[")
        )
    )
    parser.close()
    return parser.page
