"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

An article is a sequence of lines with a high text-to-tag ratio. The per-line ratios are smoothed
with a Gaussian kernel and split into a high and a low cluster. Lines in the high cluster identify
the page's content regions. The article starts at the first substantial region after the headline
and continues through the following sections. These are extracted in full, so that headings and
short paragraphs are preserved.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm.arrays import lengths_to_offsets
from askledger.llm.frames import (
    wrap_passthrough,
    unwrap_passthrough,
    passthrough_schema,
)
from askledger.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    read_lines,
)
from askledger.llm.texts import Texts, iter_blocks

# A region is substantial if it has at least this fraction of the top region's dense text.
_SUBSTANTIAL_TEXT_RATIO = 0.25
# Minimum number of links, separated only by headings, that counts as a menu.
_MENU_LINKS = 3
# Common comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace the `html` column with the page's main `text` and its length, `n_chars`.

    `sigma` is the smoothing width in lines. Pages are parsed in full, however long or malformed,
    row by row and without a shuffle. Null or empty HTML and pages without an article produce an
    empty string. Other columns pass through unless an output column has the same name.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    df = wrap_passthrough(pages, "html", html=F.col("html").cast("binary"))
    extracted_df = df.mapInArrow(
        partial(_extract_text_batches, sigma), passthrough_schema(df, "text string")
    )
    return unwrap_passthrough(
        extracted_df.withColumn("n_chars", F.length("text").cast("long")),
        "text",
        "n_chars",
    )


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the text blocks of a page's article in document order, separated by blank lines."""
    lines, elements = read_lines(html)
    if not lines:
        return ""
    text_lengths = np.array([len(line.text) - line.linked for line in lines])
    is_headline = _line_mask([e for e in elements if e.tag == "h1"], len(lines))
    is_eligible = ~_boilerplate_mask(lines, elements, text_lengths, is_headline)
    text_lengths *= is_eligible
    ratios = text_lengths / np.array([max(line.tags, 1) for line in lines])
    smoothed = smooth(ratios, sigma)
    in_high_cluster = high_cluster_mask(np.sqrt(smoothed))
    is_dense = in_high_cluster & (text_lengths > 0)
    if not is_dense.any():
        return ""
    # Smoothing inflates the line after an article; check the raw ratio to avoid extending into it.
    is_strong_content = is_dense & (ratios > smoothed[~in_high_cluster].max(initial=0))
    article_mask = _select_article_lines(
        lines,
        elements,
        text_lengths * is_dense,
        is_headline & is_eligible,
        is_strong_content,
        is_eligible,
    )
    article_mask &= is_eligible
    return "\n\n".join(
        [
            line.text
            for line, in_article in zip(lines, article_mask.tolist())
            if in_article
        ]
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve the values with a Gaussian kernel, zero-padding both ends."""
    radius = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def high_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values in the upper cluster of the optimal two-means clustering."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return np.ones(len(values), bool)
    prefix_sums = sorted_values.cumsum()
    num_below = np.arange(1, len(values))
    num_above = len(values) - num_below
    mean_diff = (prefix_sums[-1] - prefix_sums[:-1]) / num_above - prefix_sums[
        :-1
    ] / num_below
    return values >= sorted_values[1 + np.argmax(num_below * num_above * mean_diff**2)]


def _line_mask(elements: list[Element], num_lines: int) -> np.ndarray:
    """Return a mask of the lines covered by any of the elements."""
    mask = np.zeros(num_lines, bool)
    for element in elements:
        mask[element.lines] = True
    return mask


def _find_article_element(
    elements: list[Element], is_headline: np.ndarray
) -> Element | None:
    """Return the multi-line article element containing the page's only headline, if any."""
    if is_headline.sum() != 1:
        return None
    headline_idx = is_headline.argmax()
    candidates = (
        e
        for e in elements
        if e.is_article and e.first <= headline_idx < e.end and e.size > 1
    )
    return next(candidates, None)


def _boilerplate_mask(
    lines: list[Line],
    elements: list[Element],
    text_lengths: np.ndarray,
    is_headline: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines marked up as boilerplate, whose text is ignored.

    Menus and comment sections are also detected by their structure. The article's own headline is
    exempt, as is a container that wraps the article, such as a form around the whole page.
    """
    num_lines = len(text_lengths)
    text_offsets = lengths_to_offsets(text_lengths)
    article = _find_article_element(elements, is_headline)
    link_cumsum = lengths_to_offsets([line.is_link for line in lines])
    body_cumsum = lengths_to_offsets(
        [not line.is_link and line.block not in HEADING_TAGS for line in lines]
    )
    has_heading = any(line.block in HEADING_TAGS for line in lines)

    def is_wrapper(e: Element) -> bool:
        if article and e.first <= article.first and article.end <= e.end:
            return True
        if e.size == num_lines and has_heading:
            return True
        return (
            2 * (text_offsets[e.end] - text_offsets[e.first]) > text_offsets[-1]
            and is_headline[e.lines].any()
        )

    def is_boilerplate(e: Element) -> bool:
        if e.tag not in CONTAINER_TAGS:
            return e.is_furniture
        first_line = lines[e.first]
        is_menu = (
            link_cumsum[e.end] - link_cumsum[e.first] >= _MENU_LINKS
            and body_cumsum[e.end] == body_cumsum[e.first]
        )
        is_comment_section = (
            first_line.block in HEADING_TAGS
            and _COMMENTS_HEADING.fullmatch(first_line.text)
        )
        return is_menu or (
            bool(e.is_furniture or is_comment_section) and not is_wrapper(e)
        )

    content_elements = [
        e for e in elements if e.is_content or (e.is_article and not is_boilerplate(e))
    ]
    is_article_headline = is_headline & _line_mask(content_elements, num_lines)
    is_article_headline &= is_article_headline.cumsum() == 1
    return (
        _line_mask([e for e in elements if is_boilerplate(e)], num_lines)
        & ~is_article_headline
    )


@dataclass
class _Region:
    """The line range `[first, end)`, its parent container and the length of its own dense text."""

    first: int
    end: int
    parent: Element
    dense_text: float = 0


def _find_regions(elements: list[Element], dense_lengths: np.ndarray) -> list[_Region]:
    """Return multi-line containers as regions in document order, merging same-class siblings.

    A line counts only towards its innermost container, or outer wrappers would always rank highest.
    """
    containers = [Element("html", 0, len(dense_lengths))]
    parents = [0]
    innermost = np.zeros(len(dense_lengths), int)
    for e in reversed(elements):
        parent_idx = innermost[e.first]
        if e.tag in CONTAINER_TAGS and 1 < e.size < containers[parent_idx].size:
            innermost[e.lines] = len(containers)
            containers.append(e)
            parents.append(parent_idx)
    regions = {}
    container_lengths = np.bincount(innermost, dense_lengths, len(containers))
    for e, parent_idx, dense_length in zip(containers, parents, container_lengths):
        key = (
            (parent_idx, e.tag, e.classes)
            if e.classes or e.tag == "section"
            else (e.first, e.end)
        )
        region = regions.setdefault(
            key, _Region(e.first, e.end, containers[parent_idx])
        )
        region.first = e.first
        region.dense_text += dense_length
    return sorted(regions.values(), key=lambda region: region.first)


def _select_article_lines(
    lines: list[Line],
    elements: list[Element],
    dense_lengths: np.ndarray,
    is_headline: np.ndarray,
    is_strong_content: np.ndarray,
    is_eligible: np.ndarray,
) -> np.ndarray:
    """Return the article's line mask, excluding pre-headline notices and trailing comments."""
    regions = _find_regions(elements, dense_lengths)
    headline_idx = is_headline.argmax()
    max_dense_length = max(region.dense_text for region in regions)
    candidates = [
        region
        for region in regions
        if region.dense_text >= _SUBSTANTIAL_TEXT_RATIO * max_dense_length
    ]
    region = next(
        (candidate for candidate in candidates if candidate.end > headline_idx),
        candidates[0],
    )
    for e in elements:
        if e.is_article and e.first <= region.first and region.end <= e.end:
            return _line_mask([e], len(lines))
    # Prefer a short article element to the comments below it, however long they are.
    if (
        article := _find_article_element(elements, is_headline)
    ) and article.end <= region.first:
        return _line_mask([article], len(lines))
    start, container = region.first, region.parent
    if is_headline.any() and headline_idx < start:
        # A section may wrap the paragraphs under its heading, so look for siblings in an ancestor.
        if (
            headline_idx < container.first < start
            and lines[container.first].block in HEADING_TAGS
        ):
            ancestors = (
                e
                for e in elements
                if e.first <= headline_idx and container.end <= e.end
            )
            container = next(ancestors, Element("html", 0, len(lines)))
        if container.first <= headline_idx:
            start = headline_idx
    end, is_comment = _find_body_continuation(
        lines, elements, region.end, container.end, is_strong_content, is_eligible
    )
    # Without article markup, keep link lines only if they fall between dense lines.
    article_mask = np.array([not line.is_link for line in lines])
    dense_idx = region.first + np.flatnonzero(dense_lengths[region.first : end])
    article_mask[dense_idx[0] : dense_idx[-1]] = True
    article_mask[:start] = article_mask[end:] = False
    return article_mask & ~is_comment


def _find_body_continuation(
    lines: list[Line],
    elements: list[Element],
    start: int,
    limit: int,
    is_strong_content: np.ndarray,
    is_eligible: np.ndarray,
) -> tuple[int, np.ndarray]:
    """Return the end of the last strong-content section in `[start, limit)`, and a comment mask.

    Sections start with a paragraph, heading, list or similar element. An unmarked comment starts
    with its author's name, as bare text that is too short to count as strong content.
    """
    siblings, next_start = [], limit
    for e in reversed(elements):
        if start <= e.first and e.end <= next_start:
            siblings.append(e)
            next_start = e.first
    end = start
    is_comment = np.zeros(len(lines), bool)
    for e in reversed(siblings):
        if e.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(lines[e.first].text):
            break
        first_eligible_idx = e.first + is_eligible[e.lines].argmax()
        if (
            e.size > 1
            and lines[first_eligible_idx].block in CONTAINER_TAGS
            and not is_strong_content[first_eligible_idx]
        ):
            is_comment[e.lines] = True
        elif is_strong_content[e.lines].any():
            end = e.end
    return end, is_comment


def _extract_text_batches(
    sigma: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, column="html"):
        texts = [main_text(html, sigma) for html in Texts.of(block["html"]).decoded()]
        yield pa.record_batch(
            {"carried": block["carried"], "text": pa.array(texts, pa.string())}
        )
