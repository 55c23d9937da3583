"""Main text extraction from web pages using the line-block distribution (Xin Chen, 2010).

The page is stripped of markup and its line lengths are summed over a sliding window. The sum rises sharply
where body text begins and drops to zero where it ends, while menus and captions stay below the threshold.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from flowguard.llm.execution import with_text_metrics
from flowguard.llm.markup import IN_ARTICLE, Line, extract_text_lines


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for main text extraction.

    A line block is ``window`` consecutive lines. It counts as content if its length reaches both ``surge_chars``
    and ``surge_share`` of the page's longest block; the longest block always counts. A line with more than
    ``link_share`` of its text in links is treated as blank. If a page marks up its main content, lines outside
    it are weighted by at most ``outside_weight``.
    """

    window: int = 3
    surge_chars: int = 120
    surge_share: float = 0.35
    link_share: float = 0.6
    outside_weight: float = 0.1

    def extract(self, page: str) -> str:
        """Return the text of each region that reaches the content threshold, one text block per line."""
        lines = extract_text_lines(page, section_gap=self.window)
        lengths = self._lengths(lines)
        if not lengths.any():
            return ""
        line_numbers = np.cumsum(
            [min(line.blanks_before, self.window) + 1 for line in lines]
        )
        block_sums = np.convolve(
            np.bincount(line_numbers, lengths), np.ones(self.window)
        )
        is_content = block_sums >= min(
            max(self.surge_chars, self.surge_share * block_sums.max()), block_sums.max()
        )
        # Lines belong to the same region unless an empty line block separates them.
        region_ids = np.cumsum(block_sums == 0)[line_numbers]

        # Keep the whole run of consecutive lines behind a content block, including short leading and trailing lines.
        nonblank_indices = np.flatnonzero(lengths)
        passages = np.split(
            nonblank_indices,
            np.flatnonzero(np.diff(line_numbers[nonblank_indices]) > 1) + 1,
        )
        starts, stops = {}, {}
        for first, last in ((passage[0], passage[-1]) for passage in passages):
            if is_content[line_numbers[first] : line_numbers[last] + self.window].any():
                starts.setdefault(
                    region_ids[first], self._with_headings(lines, region_ids, first)
                )
                stops[region_ids[first]] = last + 1
        return "\n".join(
            line.text
            for region_id in starts
            for line in lines[starts[region_id] : stops[region_id]]
        )

    def _lengths(self, lines: list[Line]) -> np.ndarray:
        def get_effective_length(line: Line) -> int:
            is_link = line.link_chars > self.link_share * len(line.text)
            return (
                int(line.is_heading or line.marked == IN_ARTICLE)
                if is_link
                else len(line.text)
            )

        lengths = np.array(list(map(get_effective_length, lines)), float)
        levels = np.array([line.marked for line in lines], int)
        in_content = levels >= levels[lengths > 1].max(initial=0)
        if not in_content.all():
            lengths[~in_content] *= self.outside_weight * min(
                lengths[in_content].sum() / self.surge_chars, 1
            )
        return lengths

    @staticmethod
    def _with_headings(lines: list[Line], region_ids: np.ndarray, start: int) -> int:
        while (
            start
            and lines[start - 1].is_heading
            and region_ids[start - 1] == region_ids[start]
        ):
            start -= 1
        return start


def with_main_text(
    pages: DataFrame,
    html_col: str = "html",
    settings: ExtractionSettings = ExtractionSettings(),
) -> DataFrame:
    """Add a ``text`` column with the main content of the full page. Does not shuffle.

    Menus, adverts, forms, comments and markup are removed. Character references are decoded, whitespace within
    a block is collapsed, and blocks are joined with newlines in page order. Null, empty and boilerplate-only
    pages produce an empty string. Regions that tie for the longest line block are all kept. All rows, including
    duplicates, and other columns are preserved; an existing ``text`` column is replaced.
    """
    return with_text_metrics(
        pages,
        html_col,
        lambda batch: {"text": list(map(settings.extract, batch.to_pylist()))},
        "text string",
    )
