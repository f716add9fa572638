"""Extract the main text of web pages using text-to-tag ratios.

Each line is scored by its number of text characters per tag. Link text is excluded, as is boilerplate: anything the
page marks up as a menu, header, footer, sidebar, notice, advert, form or user comment. The ratios are smoothed across
lines with a Gaussian kernel and split into a low and a high cluster. Elements that contain high-ratio (dense) lines
are the content regions, which are extracted in full to preserve titles and short paragraphs.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from regionrisk.functions.sql_text import quoted
from regionrisk.llm.batches import make_text_udf, to_numpy
from regionrisk.llm.frames import as_valid_text
from regionrisk.llm.html_lines import CONTAINERS, HEADINGS, Element, Line, parse_lines

# Outside an <article>, a line that is mostly links is treated as navigation, even within a content region.
MAX_LINK_DENSITY = 0.6
# Score multiplier for regions that contain an <h1>, to distinguish them from unlabelled comment sections.
TITLE_WEIGHT = 4


def extract_main_text(
    pages: DataFrame,
    sigma: float = 1.5,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add each page's main text as ``text_column``, replacing any existing column with that name.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed. ``sigma`` is the
    smoothing width in lines. Null or empty HTML and pages without content produce an empty string. Malformed, very
    long or deeply nested markup is parsed in full. Rows are processed independently, and duplicates are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [extract_page_text(html, sigma) for html in to_numpy(html_batch)]

    other_columns = [
        col(quoted(name))
        for name in pages.columns
        if name.lower() != text_column.lower()
    ]
    return pages.select(
        *other_columns,
        make_text_udf(extract_batch, "string")(as_valid_text(html_column)).alias(
            text_column
        )
    )


def extract_page_text(html: str, sigma: float = 1.5) -> str:
    """Extract the main text of a single page."""
    lines, elements = parse_lines(html)
    context = _InheritedContext(lines, elements)
    char_counts = np.array(
        [
            0 if context.is_furniture(line) else len(line.text) * (1 - line.link_share)
            for line in lines
        ]
    )
    if not char_counts.any():
        return ""
    ratios = char_counts / np.array([max(line.tags, 1) for line in lines])
    # Smoothing boosts short lines between long ones, but must not penalise an isolated paragraph between menus.
    smoothed = np.where(
        char_counts > 0, np.maximum(ratios, gaussian_smooth(ratios, sigma)), 0
    )
    dense_indices = np.flatnonzero(smoothed >= two_means_threshold(smoothed))
    selected = context.regions({int(i): char_counts[i] for i in dense_indices})
    return "\n".join(
        line.text
        for line, is_selected in zip(lines, selected)
        if is_selected and context.is_prose(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalising the kernel at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the high cluster in the optimal 2-means split with the low centroid fixed at zero."""
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[explained_sum_squares.argmax()]


class _InheritedContext:
    """Per-element context propagated through the DOM tree, used to classify lines and select content regions."""

    def __init__(self, lines: list[Line], elements: list[Element]):
        self._lines, self._elements = lines, elements
        char_counts = [0] * len(elements)
        line_counts = [0] * len(elements)
        has_title = [element.tag == "h1" for element in elements]
        has_main = [element.tag == "main" for element in elements]
        self._first = [len(lines)] * len(elements)
        self._last = [-1] * len(elements)
        for line_idx, line in enumerate(lines):
            self._first[line.element], self._last[line.element] = (
                min(self._first[line.element], line_idx),
                line_idx,
            )
            char_counts[line.element] += len(line.text)
            line_counts[line.element] += 1
        for element_idx in range(len(elements) - 1, 0, -1):
            parent = elements[element_idx].parent
            char_counts[parent] += char_counts[element_idx]
            line_counts[parent] += line_counts[element_idx]
            has_title[parent] |= has_title[element_idx]
            has_main[parent] |= has_main[element_idx]
            self._first[parent] = min(self._first[parent], self._first[element_idx])
            self._last[parent] = max(self._last[parent], self._last[element_idx])

        self._in_furniture = [False]
        self._in_header = [False]
        self._article = [0]
        self._region = [0]
        self._in_main = [False]
        for element_idx, element in enumerate(elements[1:], 1):
            parent = element.parent
            # A container holding <main>, or the title and most of the text, is a page wrapper regardless of its name.
            contains_article = has_main[element_idx] or (
                has_title[element_idx] and 2 * char_counts[element_idx] > char_counts[0]
            )
            is_wrapper = element.tag in CONTAINERS and contains_article
            self._in_furniture.append(
                self._in_furniture[parent] or (element.is_furniture and not is_wrapper)
            )
            self._in_header.append(
                self._in_header[parent] or (element.is_header and not is_wrapper)
            )
            self._in_main.append(
                self._in_main[parent] or element.tag in ("main", "article")
            )
            self._article.append(
                self._article[parent]
                or (element_idx if element.tag == "article" else 0)
            )
            is_region = (
                element.tag in CONTAINERS and line_counts[element_idx] > 1
            ) or element.tag == "main"
            self._region.append(
                self._article[element_idx]
                or (element_idx if is_region else self._region[parent])
            )
        title_indices = [
            i
            for i, element in enumerate(elements)
            if element.tag == "h1" and not self._in_furniture[i]
        ]
        self._marks_main = any(self._in_main[i] for i in title_indices)
        self._titled = {self._region[i] for i in title_indices}

    def is_furniture(self, line: Line) -> bool:
        """Check whether the markup identifies the line as boilerplate. Headings in an article's header are exempt."""
        element_idx = line.element
        if self._marks_main and not self._in_main[element_idx]:
            return True
        is_title = (
            self._in_main[element_idx] and self._elements[element_idx].tag in HEADINGS
        )
        return self._in_furniture[element_idx] or (
            self._in_header[element_idx] and not is_title
        )

    def is_prose(self, line: Line) -> bool:
        """Check whether a line within a content region belongs to the main text."""
        tag = self._elements[line.element].tag
        allows_links = tag in HEADINGS or (tag == "p" and self._article[line.element])
        return not self.is_furniture(line) and bool(
            line.link_share <= MAX_LINK_DENSITY or allows_links
        )

    def regions(self, dense_lines: dict[int, float]) -> list[bool]:
        """Return a mask of the lines in content regions. ``dense_lines`` maps line indices to character counts.

        The main region has the most dense text, preferring regions within <main> or <article>. Siblings with the same
        tag and class are included; without a class, they must be sections, or be dense while the main region has no
        title. Adjacent dense regions of any tag or class are also included, unless it is a self-contained <article>.
        """
        scores = Counter()
        for line_idx, char_count in dense_lines.items():
            region = self._region[self._lines[line_idx].element]
            has_title = region in self._titled and self._elements[region].tag not in (
                "html",
                "body",
            )
            scores[region] += char_count * (TITLE_WEIGHT if has_title else 1)
        main_region = max(
            scores, key=lambda region: (self._in_main[region], scores[region])
        )
        main_element = self._elements[main_region]
        if main_element.tag in ("html", "body"):
            return self._stretch_around(min(dense_lines), max(dense_lines))
        in_content = [False]
        for element_idx, element in enumerate(self._elements[1:], 1):
            is_matching_sibling = (element.parent, element.tag, element.css_class) == (
                main_element.parent,
                main_element.tag,
                main_element.css_class,
            )
            extends_untitled = element_idx in scores and main_region not in self._titled
            is_continuation = is_matching_sibling and (
                bool(element.css_class) or element.tag == "section" or extends_untitled
            )
            in_content.append(
                element_idx == main_region
                or in_content[element.parent]
                or is_continuation
            )
        selected = [in_content[line.element] for line in self._lines]
        if not self._article[main_region]:
            for step in (-1, 1):
                for line_idx in self._adjoining(main_region, dense_lines, step):
                    selected[line_idx] = True
        return self._with_title(selected)

    def _adjoining(
        self, main_region: int, dense_lines: dict[int, float], step: int
    ) -> Iterator[int]:
        """Yield the line indices of dense blocks above (``step`` -1) or below (1) the main region.

        Intervening lines that belong to an ancestor region are included. Outside <main>, the content runs from its
        title to the next navigation line. There it also stops at a container without a class if that container has a
        single line or the main region has the title, since this is typical of unlabelled notices and comments.
        """
        first = self._first[main_region]
        last = self._last[main_region]
        in_main = self._in_main[main_region]
        title_indices = [
            i
            for i, line in enumerate(self._lines[: last + 1])
            if self._elements[line.element].tag == "h1"
        ]
        min_line_idx = title_indices[-1] if title_indices and not in_main else 0
        line_idx = first - 1 if step < 0 else last + 1
        pending_lines = []
        while min_line_idx <= line_idx < len(self._lines):
            line = self._lines[line_idx]
            is_navigation = not self.is_furniture(line) and not self.is_prose(line)
            if self._in_main[line.element] != in_main or (
                is_navigation and not in_main
            ):
                return
            region = self._region[line.element]
            is_ancestor_region = (
                self._first[region] <= first and last <= self._last[region]
            )
            block = self._elements[line.element if is_ancestor_region else region]
            if line_idx in dense_lines and block.tag not in HEADINGS:
                is_classless_container = block.tag in CONTAINERS and not block.css_class
                if (
                    is_classless_container
                    and not in_main
                    and (main_region in self._titled or is_ancestor_region)
                ):
                    return
                span = (
                    [line_idx]
                    if is_ancestor_region
                    else range(self._first[region], self._last[region] + 1)[::step]
                )
                yield from (*pending_lines, *span)
                line_idx, pending_lines = span[-1], []
            elif is_ancestor_region and block.tag not in CONTAINERS:
                pending_lines.append(line_idx)
            line_idx += step

    def _stretch_around(self, first: int, last: int) -> list[bool]:
        """Select the dense line range plus adjacent paragraphs and headings, for pages without a content container."""
        is_text = [
            self._elements[line.element].tag not in CONTAINERS and self.is_prose(line)
            for line in self._lines
        ]
        while first > 0 and is_text[first - 1]:
            first -= 1
        while last + 1 < len(is_text) and is_text[last + 1]:
            last += 1
        return [first <= i <= last for i in range(len(is_text))]

    def _with_title(self, selected: list[bool]) -> list[bool]:
        """Add the nearest preceding <h1> if the selection does not contain one."""
        title_indices = [
            i
            for i, line in enumerate(self._lines)
            if self._elements[line.element].tag == "h1"
        ]
        first_selected = selected.index(True)
        preceding_titles = [i for i in title_indices if i < first_selected]
        if preceding_titles and not any(selected[i] for i in title_indices):
            selected[preceding_titles[-1]] = True
        return selected
