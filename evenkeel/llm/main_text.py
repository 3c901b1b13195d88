"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Prose has a high text-to-tag ratio over consecutive lines, menus and forms have a low one, and notices are isolated
lines surrounded by markup. Each line's ratio is weighted by markup hints, smoothed across the page, and thresholded
into a dense and a sparse cluster. Each sequence of dense lines forms a content region, which is then expanded to
include related short lines such as headings, list items and one-word paragraphs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from evenkeel.llm.page_hints import PageHints, ElementSums, compute_page_hints
from evenkeel.llm.page_lines import CONTAINER_TAGS, HEADING_TAGS, Line, parse_page
from evenkeel.llm.tasks import map_values
from evenkeel.llm.texts import as_bytes

# Ratios in characters per tag: the baseline for no text, the minimum threshold, and the cap for plain prose.
NO_TEXT, SPARSE, PROSE = 0.1, 0.7, 60.0
# Within a region, a line whose ratio reaches this value after hint penalties is dense regardless of its neighbours.
_STANDALONE_DENSITY_THRESHOLD = 2.0
# Number of tag-only lines that is enough to separate two text lines.
_MAX_GAP = 2


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, truncating and renormalizing the kernel at both boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (
        np.convolve(values, kernel)[radius:-radius]
        / np.convolve(np.ones(len(values)), kernel)[radius:-radius]
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the two-way split that minimizes within-cluster variance."""
    if len(values) < 2:
        return values[0]
    sorted_values = np.sort(values)
    n_lower = np.arange(1, len(values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_lower * n_lower[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def threshold_of(log_densities: np.ndarray, max_unpenalized: float) -> float:
    """Return the dense-cluster threshold, floored at ``log(SPARSE)`` and then capped at ``max_unpenalized``."""
    return min(max(two_means_threshold(log_densities), np.log(SPARSE)), max_unpenalized)


def text_to_tag_ratios(lines: Sequence[Line]) -> np.ndarray:
    return np.array([line.n_plain / max(line.n_tags, 1) for line in lines])


def find_dense_lines(
    lines: Sequence[Line], weights: np.ndarray, sigma: float
) -> np.ndarray:
    """Return a boolean mask of the lines in the dense cluster.

    Clustering uses a log scale so that long paragraphs do not push ordinary ones into the sparse cluster.
    """
    positions = np.cumsum([1 + min(line.n_edges, _MAX_GAP) for line in lines]) - 1
    ratios = np.zeros(positions[-1] + 1 + _MAX_GAP)
    raw_ratios = text_to_tag_ratios(lines)
    ratios[positions] = np.minimum(raw_ratios, PROSE) * weights
    log_densities = gaussian_smooth(np.log(NO_TEXT + ratios), sigma)
    unpenalized = log_densities[positions][(weights >= 1) & (raw_ratios > 0)]
    return log_densities[positions] >= threshold_of(
        log_densities, unpenalized.max() if len(unpenalized) else np.inf
    )


def _is_menu(line: Line, plain_char_counts: ElementSums) -> bool:
    """Return whether the line is in a list or container that has only links."""
    block = line.holder.block
    return line.tag in {"li", *CONTAINER_TAGS} - {"td"} and not plain_char_counts(
        block.parent if line.tag == "li" else block
    )


def _select_content_lines(
    lines: Sequence[Line], hints: PageHints, is_dense: np.ndarray
) -> list[Line]:
    """Select the dense lines, plus short lines that share their container or lie between or around them in the article."""
    indices = np.arange(len(lines))
    frame = hints.frame
    plain_char_counts = ElementSums(np.array([line.n_plain for line in lines]))
    in_region = (frame.first <= indices) & (indices < frame.end)
    if in_region.all() and not frame.article:
        in_region = (indices[is_dense].min() <= indices) & (
            indices <= indices[is_dense].max()
        )
    # Smoothing boosts lines with dense neighbours, so a penalized line in the region must be dense on its own.
    is_standalone_dense = (
        text_to_tag_ratios(lines) * hints.weights >= _STANDALONE_DENSITY_THRESHOLD
    )
    is_dense = np.where(in_region & (hints.weights < 1), is_standalone_dense, is_dense)
    container_keys = [
        (line.holder.container, weight) for line, weight in zip(lines, hints.weights)
    ]
    dense_keys = set(compress(container_keys, is_dense))
    is_content = (
        np.array([key in dense_keys for key in container_keys])
        | (in_region & (hints.weights >= 1))
        | (indices == hints.title)
    )
    selected = [
        line
        for line in compress(lines, is_content)
        if not _is_menu(line, plain_char_counts)
    ]
    # Drop trailing subheadings, which belong to excluded sections.
    while (
        len(selected) > 1
        and selected[-1].tag in HEADING_TAGS
        and selected[-1].holder.container is not selected[-2].holder.container
    ):
        selected.pop()
    return selected


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return the text blocks of the page's content regions joined by line feeds, or an empty string if there are none."""
    page = parse_page(html)
    if not page.lines:
        return ""
    hints = compute_page_hints(page)
    is_dense = find_dense_lines(page.lines, hints.weights, sigma)
    return (
        "\n".join(
            line.text for line in _select_content_lines(page.lines, hints, is_dense)
        )
        if is_dense.any()
        else ""
    )


def main_text(html: str | Column = "html", sigma: float = 1.0) -> Column:
    """Extract each page's main text, removing menus, headers, footers, sidebars, ads, forms and comments.

    ``sigma`` is the smoothing width in lines. Pages are never truncated, and malformed markup is parsed on a
    best-effort basis. A null, empty or boilerplate-only page yields an empty string. Rows are processed
    independently, so duplicate rows each get a result, and no other column is read.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        decoded = (page.as_py().decode(errors="replace") for page in as_bytes(pages))
        return pa.array(
            [extract_main_text(page, sigma) for page in decoded], pa.string()
        )

    return map_values(html, extract_batch, "string")
