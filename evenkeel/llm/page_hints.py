"""Markup heuristics that give each line of a page a content weight of at most 1. Hints never remove a line."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

from evenkeel.llm.page_lines import HEADING_TAGS, Element, Page

# Weights inside an element identified as boilerplate by its tag or role, by its class or id, or by a partial match
# on its class or id. A div whose lines are mostly links is weighted like a partial match.
MARKED, NAMED, MENTIONED = 0.001, 0.01, 0.25
# Weights inside a user comment, outside a declared article element, and outside an inferred one.
REMARK = 0.0001
OUTSIDE_DECLARED = 0.01
OUTSIDE_GUESSED = 0.1

# Tags, ARIA roles, and class or id words that indicate boilerplate around an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies copyright
    disclaimer foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_COMMENT_WORDS = {"comment", "comments", "replies", "reply"}
# Words that only describe position or layout, and are ignored when classifying a class or id.
_LAYOUT_WORDS = set(
    """area articles bar block body bottom box buttons container form global icons inline inner item left links list
    main page panel posts right section site slot stories text top unit wrap wrapper""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Patterns for comment bylines (excluding full sentences) and comment thread headings.
_BYLINE_PATTERN = re.compile(
    r"(?i).{0,60}\b(?:(?:reply|commented|ago)\b[^.?!]{0,40}|(?:says|wrote):?)"
)
_THREAD_HEADING_PATTERN = re.compile(
    r"(?i)(?:\w+'? )?comments(?: \(\d+\))?|(?:\d+|one) (?:comment|repl(?:y|ies)|responses?)|leave a (?:reply|comment)"
)


@dataclass(frozen=True)
class PageHints:
    """Per-line ``weights``, the likely article container (``frame``), and the index of the ``title`` line."""

    weights: np.ndarray
    frame: Element
    title: int | None


def _name_weight(name: str) -> float:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} - _LAYOUT_WORDS
    other_words = words - _BOILERPLATE_WORDS - _COMMENT_WORDS
    return (
        1.0
        if other_words == words
        else MENTIONED if other_words else REMARK if words & _COMMENT_WORDS else NAMED
    )


def _element_weight(element: Element) -> float:
    if element.tag in _BOILERPLATE_TAGS or element.role in _BOILERPLATE_ROLES:
        return MARKED
    return (
        1.0
        if element.tag in ("html", "body")
        else min(map(_name_weight, element.names.split()), default=1.0)
    )


def _with_ancestors(elements: list[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


class ElementSums:
    """Sums a per-line value over an element's lines, using prefix sums."""

    def __init__(self, line_values: np.ndarray):
        self._before = np.cumsum([0, *line_values, 0])
        self.whole = self._before[-1]

    def __call__(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.first]


def _compute_inherited_weights(
    page: Page, plain_chars: ElementSums
) -> dict[Element, float]:
    """Multiply each element's weight by those of its ancestors. Wrappers of the whole article are never boilerplate."""
    titles = [element for element in page.elements if element.tag == "h1"]
    article_ancestors = _with_ancestors(
        [element for element in page.elements if element.article is element]
    )
    title_ancestors = _with_ancestors(titles)
    wrappers = _with_ancestors(
        [
            *(title.article for title in titles),
            *(element for element in page.elements if element.is_main),
        ]
    )
    weights = {None: 1.0}
    link_lines = ElementSums(np.array([not line.n_plain for line in page.lines]))
    for element in page.elements:
        is_link_heavy = element.tag == "div" and 3 * link_lines(element) > 2 * (
            element.end - element.first
        )
        weight = min(
            _element_weight(element),
            MENTIONED if is_link_heavy and element not in title_ancestors else 1.0,
        )
        if weight < 1:
            has_neutral_tag = element.tag not in _BOILERPLATE_TAGS
            may_be_wrapper = (
                element.tag == "form"
                or weight == MENTIONED
                or (has_neutral_tag and element in title_ancestors)
            )
            has_most_text = 2 * plain_chars(element) > plain_chars.whole and (
                element in article_ancestors or not article_ancestors
            )
            weight = (
                1.0
                if element in wrappers or (may_be_wrapper and has_most_text)
                else weight
            )
        weights[element] = weight * weights[element.parent]
    return weights


def _find_comment_lines(page: Page, plain_chars: ElementSums) -> np.ndarray:
    """Return a mask of user comment lines: those in untitled blocks with a byline, or after a thread heading."""
    is_comment = np.zeros(len(page.lines), bool)
    heading_count = ElementSums(
        np.array([line.tag in ("h1", "h2", "h3") for line in page.lines])
    )
    scopes = [
        (line.tag, line.holder.article or line.holder.container) for line in page.lines
    ]
    last_in_scope = {scope: i for i, scope in enumerate(scopes)}
    for i, line in enumerate(page.lines):
        element = line.holder.block
        if (
            line.tag in HEADING_TAGS - {"h1"}
            and last_in_scope[scopes[i]] == i
            and _THREAD_HEADING_PATTERN.fullmatch(line.text)
        ):
            is_comment[i : element.container.end] = True
        elif _BYLINE_PATTERN.fullmatch(line.text):
            while element.parent and plain_chars(element) <= line.n_plain:
                element = element.parent
            has_byline = element.tag in ("div", "article", "li") and i in (
                element.first,
                element.end - 1,
            )
            if (
                has_byline
                and not heading_count(element)
                and 2 * plain_chars(element) < plain_chars.whole
            ):
                is_comment[element.first : element.end] = True
    return is_comment


def _find_article_container(
    page: Page, weighted_chars: np.ndarray, title_idx: int | None
) -> Element:
    """Return the declared article, or else the ancestor of the title or main text with at least a third of all text."""
    scores = Counter()
    text_size = ElementSums(weighted_chars)
    for line, n_chars in zip(page.lines, weighted_chars):
        scores[line.holder.article or line.holder.container] += n_chars * (
            1 if line.holder.article else OUTSIDE_GUESSED
        )
    top_candidate = max(scores, key=scores.get)
    container = (
        top_candidate if title_idx is None else page.lines[title_idx].holder.container
    )
    if declared_article := container.article or top_candidate.article:
        return declared_article
    while 3 * text_size(container) < text_size.whole:
        container = container.parent
    # An article may continue in siblings with the same tag and classes. Unnamed ones count only if similar in size.
    sibling_key = (container.parent, container.tag, container.classes)
    is_named = container.classes or container.tag == "section"
    sibling_sizes = [
        text_size(other)
        for other in page.elements
        if (other.parent, other.tag, other.classes) == sibling_key
    ]
    has_siblings = (
        sum(
            size > text_size(container) * (NAMED if is_named else 1 / 3)
            for size in sibling_sizes
        )
        > 1
    )
    return (
        container.parent
        if has_siblings
        and (is_named or container.parent.tag not in ("body", "html", "tr"))
        else container
    )


def compute_page_hints(page: Page) -> PageHints:
    """Compute the line weights, article container and title of a page, which must have at least one line."""
    n_plain = np.array([line.n_plain for line in page.lines])
    element_weights = _compute_inherited_weights(page, ElementSums(n_plain))
    weights = np.array([element_weights[line.holder] for line in page.lines])
    weights[_find_comment_lines(page, ElementSums(n_plain))] *= REMARK
    text_size = ElementSums(n_plain * weights)

    def score_title(line_idx: int) -> tuple:
        element = page.lines[line_idx].holder
        return (
            element_weights[element.article or element],
            bool(element.article),
            text_size(element.article or element.container),
        )

    title_candidates = [
        i
        for i, line in enumerate(page.lines)
        if line.tag == "h1" and score_title(i)[0] >= MENTIONED
    ]
    title_idx = max(title_candidates, key=score_title, default=None)
    container = _find_article_container(page, n_plain * weights, title_idx)
    for outside_weights in weights[: container.first], weights[container.end :]:
        outside_weights *= OUTSIDE_DECLARED if container.article else OUTSIDE_GUESSED
    if title_idx is not None and (
        container.first <= title_idx < container.end or title_idx == container.first - 1
    ):
        weights[title_idx] = 1.0
        return PageHints(weights, container, title_idx)
    return PageHints(weights, container, None)
