"""Extract the main text of web pages using their line-block distribution.

`extract_page_lines` strips the markup and returns a sequence of lines, which are long and dense in the
article and short or sparse elsewhere. Text density is the sum of line lengths over a sliding window. The
main text starts where the density rises sharply and ends where it drops to zero.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.llm.arrays import runs
from daybook.llm.frames import map_text_chunks
from daybook.llm.page_lines import UNMARKED, Line, extract_page_lines

# A region with no title and less than this share of the text is treated as a teaser, regardless of its markup.
MIN_ARTICLE_SHARE = 0.15
# This many consecutive links with no text between them are treated as a menu, even inside an article.
MENU_LINK_THRESHOLD = 3


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output: str = "text",
    window_lines: int = 3,
    min_density_ratio: float = 0.3,
) -> DataFrame:
    """Add a column with the article text of each full HTML page, one block per line, without a shuffle.

    HTML entities are decoded and whitespace within a block is collapsed. The density threshold is
    `min_density_ratio` times the page's peak density, so articles may be any length. Null pages and pages
    with only boilerplate and links produce an empty string. Malformed markup never raises an error.
    """

    def extract_batch(html_pages: list[str]) -> list[str]:
        return [
            extract_page_text(page, window_lines, min_density_ratio)
            for page in html_pages
        ]

    return pages.withColumn(
        output, map_text_chunks(extract_batch, col(html_col), "string")
    )


def extract_page_text(
    page: str, window_lines: int = 3, min_density_ratio: float = 0.3
) -> str:
    lines = extract_page_lines(page)
    if not any(line.unlinked for line in lines):
        return ""
    lengths = _compute_content_lengths(lines)
    positions = _compute_line_positions(lines, window_lines)
    # Window i covers lines i - window_lines + 1 through i.
    density = np.convolve(np.bincount(positions, lengths), np.ones(window_lines))

    content_mask, threshold = (
        np.zeros(len(lines), bool),
        min_density_ratio * density.max(),
    )
    for run_start, run_end in zip(*runs(density > 0)):
        if density[run_start:run_end].max() >= threshold:
            first, stop = np.searchsorted(
                positions, [run_start, run_end - window_lines + 1]
            )
            content_mask[first:stop] = True

    # Also include short text between two dense runs or in a marked region that contains one,
    # and a separate title immediately before the article.
    marked_regions = {
        line.region
        for line, keep in zip(lines, content_mask)
        if keep and line.region.claim != UNMARKED
    }
    content_mask |= np.array([line.region in marked_regions for line in lines]) & (
        lengths > 0
    )
    first, last = np.flatnonzero(content_mask)[[0, -1]]
    content_mask[first:last] |= lengths[first:last] > 0
    content_mask[first - 1] |= (
        first > 0 and lines[first - 1].is_title and not lines[first].is_title
    )
    return "\n".join(line.text for line, keep in zip(lines, content_mask) if keep)


def _compute_content_lengths(lines: list[Line]) -> np.ndarray:
    """Return each line's contribution to the density: its non-link text length, or zero outside a marked article."""
    lengths, priorities, is_title = np.array(
        [(line.unlinked, line.region.claim, line.is_title) for line in lines]
    ).T
    for start, end in zip(*runs((lengths == 0) & (priorities > UNMARKED))):
        lengths[start:end] = (
            sum(line.links for line in lines[start:end]) < MENU_LINK_THRESHOLD
        )
    for priority in sorted(set(priorities) - {UNMARKED}, reverse=True):
        region_lengths = lengths * (priorities >= priority)
        if (
            region_lengths * is_title
        ).any() or region_lengths.sum() >= MIN_ARTICLE_SHARE * lengths.sum():
            return region_lengths
    return lengths


def _compute_line_positions(lines: list[Line], window_lines: int) -> np.ndarray:
    """Return line positions, with a one-window gap at container boundaries except inside a marked region."""
    gap_flags = [
        line.region != previous.region
        or (line.is_set_apart and line.region.claim == UNMARKED)
        for previous, line in pairwise(lines)
    ]
    return np.cumsum([0, *(1 + window_lines * has_gap for has_gap in gap_flags)])
