"""Extracts the main text of web pages using the line-block distribution algorithm.

Each page is reduced to one line per block element. Link lines count as blank, and blank lines are inserted between
layout containers, so the result does not depend on line wrapping in the source. Text lengths are summed over a
sliding window of lines. The sum rises sharply where prose begins and drops to zero where it ends. The article spans
from its first rise to its last drop, including link lines. If the page marks its article with an element, that
element defines the bounds instead. Within the bounds, only menus are removed.
"""

from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

from domuscope.llm.execution import make_batched_udf
from domuscope.llm.furniture import is_references_heading, extract_visible_lines
from domuscope.llm.markup import HEADING_TAGS, Element, Line

_SHORTEST_MENU, _LONGEST_MENU_ENTRY = 3, 20


@dataclass(frozen=True)
class _CandidateRegion:
    """Consecutive ``lines`` with nonzero window sums, along with their ``peak`` sum and ``start`` index."""

    lines: list[Line]
    peak: int
    start: int

    def home(self) -> Element:
        return max(self.lines, key=_prose_length).block

    def headline(self) -> Element | None:
        return next((line.block for line in self.lines if line.block.tag == "h1"), None)

    def prominence(self) -> tuple[bool, int]:
        """Rank articles with a headline first, then by prose length, boosted for headlines, landmarks and ``main``."""
        headline, anchor = self.headline(), self.home()
        prose_size = sum(
            line.prose_size for line in self.lines if line.block.tag != "h1"
        )
        weight = (3 if headline or anchor.article or anchor.box.landmark else 1) * (
            5 if anchor.in_main else 1
        )
        return bool(headline and anchor.article), prose_size * weight

    def may_have_siblings(self) -> bool:
        """Return whether the text may continue in similar containers. A region with the headline is complete."""
        container = self.home().box
        return not self.headline() and (
            len(container.words) > 1
            or container.tag == "section"
            or len(self.lines) == 1
        )


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for the line-block distribution algorithm.

    Attributes:
        window: Sliding window size in lines. This many consecutive blank lines end a region.
        surge: Minimum characters in a window to count as a rise, capped at the peak of the main region.
    """

    window: int = 3
    surge: int = 120

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("window must be at least 1")

    def main_text(self, source: str | None) -> str:
        """Return the article text of one page, with its blocks joined by single spaces."""
        page = self._laid_out(extract_visible_lines(source or ""))
        regions = self._stretches(page)
        if not regions:
            return ""
        start, end = self._bounds(page, regions)
        return " ".join(
            line.text
            for line in _drop_menus([line for line in page[start:end] if line])
        )

    def _bounds(
        self, page: list[Line | None], regions: list[_CandidateRegion]
    ) -> tuple[int, int]:
        """Return the line range covering the top-ranked region, its related regions and adjacent link lines."""
        main_region = max(regions, key=_CandidateRegion.prominence)
        anchor = main_region.home()
        min_peak = min(self.surge, main_region.peak)
        allow_siblings = main_region.may_have_siblings()
        headline_containers = [] if main_region.headline() else anchor.outer_boxes(3)
        article_root = _frame(anchor, regions)

        def is_article_region(region: _CandidateRegion) -> bool:
            block, headline = region.home(), region.headline()
            if article_root and article_root.holds(block):
                return True
            container = (
                block.box.parent.box
                if block.box.tag == "td" and block.box is not anchor.box
                else block.box
            )
            return not anchor.article and (
                region is main_region
                or container in anchor.outer_boxes(1)
                or (
                    region.peak >= min_peak
                    and (
                        block.box is anchor.box
                        or (allow_siblings and block.style == anchor.style)
                    )
                )
                or (headline is not None and headline.box in headline_containers)
            )

        article_regions = list(filter(is_article_region, regions))
        first = article_regions[0].start
        last = article_regions[-1].start + len(article_regions[-1].lines) - 1
        return (
            _extend_over_links(page, first, -1, article_root),
            _extend_over_links(page, last, 1, article_root) + 1,
        )

    def _laid_out(self, lines: list[Line]) -> list[Line | None]:
        """Insert ``window`` blank lines (None) at the start and at each container boundary or horizontal rule."""
        page: list[Line | None] = []
        for line in lines:
            if (
                not page
                or page[-1].rules != line.rules
                or not _in_same_container(page[-1].block, line.block)
            ):
                page += [None] * self.window
            page.append(line)
        return page

    def _stretches(self, page: list[Line | None]) -> list[_CandidateRegion]:
        prefix_sums = [0, *accumulate(map(_prose_length, page))]
        window_sums = [
            prefix_sums[min(i + self.window, len(page))] - prefix_sums[i]
            for i in range(len(page))
        ]
        regions, start = [], 0
        for has_text, group in groupby(window_sums, key=bool):
            sums = list(group)
            if has_text:
                # The sum becomes nonzero as soon as the last line of the window has text.
                text_start = start + self.window - 1
                regions.append(
                    _CandidateRegion(
                        page[text_start : start + len(sums)], max(sums), text_start
                    )
                )
            start += len(sums)
        return regions


def _prose_length(line: Line | None) -> int:
    return line.prose_size if line else 0


def _frame(anchor: Element, regions: list[_CandidateRegion]) -> Element | None:
    """Return the ``article`` around ``anchor``, or else its innermost container with a headline, if a landmark.

    Falls back to the anchor's own container when no nearby container has a headline.
    """
    headlines = [headline for region in regions if (headline := region.headline())]
    container = next(
        (box for box in anchor.outer_boxes(3) if any(map(box.holds, headlines))),
        anchor.box,
    )
    return anchor.article or (container if container.landmark else None)


def _extend_over_links(
    page: list[Line | None], boundary: int, step: int, article_root: Element | None
) -> int:
    """Extend ``boundary`` over the leading or trailing link lines of its container, or of ``article_root`` if set."""
    containers = [article_root] if article_root else page[boundary].block.outer_boxes(1)
    for i in range(boundary + step, len(page) if step > 0 else -1, step):
        if line := page[i]:
            crosses_rule = not article_root and line.rules != page[boundary].rules
            if (
                line.prose_size
                or crosses_rule
                or not any(box.holds(line.block) for box in containers)
            ):
                break
            boundary = i
    return boundary


def _drop_menus(lines: list[Line]) -> list[Line]:
    """Remove runs of short, link-only lines unless they follow a subheading, references label or colon."""
    result: list[Line] = []
    for is_link_run, group in groupby(
        lines, lambda line: not line.prose_size and line.block.tag not in HEADING_TAGS
    ):
        run = list(group)
        is_menu_like = is_link_run and all(
            not line.plain_size and len(line.text) <= _LONGEST_MENU_ENTRY
            for line in run
        )
        if (
            not is_menu_like
            or len(run) < _SHORTEST_MENU
            or (result and _is_list_intro(result[-1]))
        ):
            result += run
    return result


def _is_list_intro(line: Line) -> bool:
    return (
        line.block.tag in HEADING_TAGS[1:]
        or line.text.endswith(":")
        or is_references_heading(line)
    )


def _in_same_container(left: Element, right: Element) -> bool:
    """Return whether two blocks share a container, or are similar sibling containers used as paragraphs."""
    are_sibling_containers = (
        left.box is left and right.box is right and left.parent is right.parent
    )
    return left.box is right.box or (
        are_sibling_containers and left.style == right.style and left.tag != "td"
    )


def extract_main_text(
    pages: DataFrame,
    config: LineBlockConfig = LineBlockConfig(),
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Extract each page's main text into ``text_col``, overwriting the column if it exists. Does not shuffle.

    Character references are decoded and whitespace is collapsed to single spaces. Null or empty pages, and pages
    without an article, produce an empty string. Pages are never truncated, and malformed markup is tolerated.
    Rows are processed independently, so duplicate rows and nulls in other columns pass through. Ties between
    candidate regions go to the first one.
    """
    return pages.withColumn(
        text_col,
        make_batched_udf(pages.sparkSession, config.main_text, "string")(html_col),
    )
