"""Extracts the main text of web pages based on text density across lines.

Stripping the markup produces one line per text block, and blank lines where there was only
structure or boilerplate. Line lengths are summed over a sliding window. The article starts where
that sum rises to a threshold and ends where it drops to zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from itertools import accumulate, count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.blocks import with_computed_columns
from tallyhouse.llm.corpus import sanitize_text

# HTML tags, grouped by how they affect splitting a page into lines.
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_LIST_TAGS = frozenset("dl figure hr ol table tbody tfoot thead tr ul".split())
_CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup main "
    "menu nav section summary".split()
)
_LINE_BREAK_TAGS = _TEXT_BLOCK_TAGS | _LIST_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)

# Elements that are implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords in a class, id or role that identify boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)

# Modifier classes such as has-sidebar or comments-open do not make an element boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S*|\bcomments-open|\bad-free"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# How specifically the page's semantic markup identifies an element as content.
_UNMARKED, _IN_MAIN, _IN_ARTICLE = range(3)


class Line(NamedTuple):
    """A block of text extracted from a page.

    ``weight`` is the text length excluding link lists. A label is a short line outside any article,
    paragraph, heading or list. All lines of an article share one ``container``.
    """

    text: str
    weight: int
    mark: int
    is_label: bool
    container: int


class _Element(NamedTuple):
    tag: str = ""
    mark: int = _UNMARKED
    in_furniture: bool = False
    in_form: bool = False
    container: int = 0


_BLANK_LINE = Line("", 0, _UNMARKED, True, -1)
_MAX_LABEL_LENGTH = 40


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 120) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by two newlines. See :func:`find_dense_ranges` for ``window`` and ``surge``.

    A page that is null, empty or has no article produces empty text. Malformed markup is parsed on
    a best-effort basis. Duplicate rows get identical results, empty input produces empty output,
    and existing columns with these names are overwritten.
    """

    def extract_block(block: pa.Array) -> tuple[list, list]:
        texts = [extract_page_text(html, window, surge) for html in block.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_computed_columns(
        pages, sanitize_text("html"), extract_block, "text string, n_chars bigint"
    )


def extract_page_text(html: str, window: int, surge: int) -> str:
    """Extract the article from one page. If the markup identifies it, other text is ignored."""
    lines = _HtmlLineParser().strip(html)
    main_weight, article_weight = (
        sum(line.weight for line in lines if line.mark == mark)
        for mark in (_IN_MAIN, _IN_ARTICLE)
    )
    # Articles that make up only a small part of the main element are teasers for other pages.
    min_mark = (
        _IN_ARTICLE
        if 4 * article_weight > main_weight
        else _IN_MAIN if main_weight else _UNMARKED
    )
    lines = [line if line.mark >= min_mark else _BLANK_LINE for line in lines]
    passages = map(_strip_outer_labels, _select_article_passages(lines, window, surge))
    return "\n\n".join(
        line.text for passage in passages for line in passage if line.text
    )


def find_dense_ranges(
    weights: Sequence[int], window: int, surge: int
) -> Iterator[slice]:
    """Yield the ranges of lines with high text density.

    Weights are summed over a sliding window of ``window`` lines. A run of nonzero sums is dense if
    it reaches the threshold ``surge``, or the page's maximum sum if that is lower.
    """
    padding = [0] * (window - 1)
    prefix_sums = list(accumulate([*padding, *weights, *padding], initial=0))
    window_sums = [
        upper - lower for lower, upper in zip(prefix_sums, prefix_sums[window:])
    ]
    threshold = min(surge, max(window_sums, default=0))
    # window_sums[i] covers the window that ends at line i.
    for has_text, run in groupby(range(len(window_sums)), lambda i: window_sums[i] > 0):
        window_ends = list(run)
        if has_text and max(window_sums[i] for i in window_ends) >= threshold:
            yield slice(window_ends[0], window_ends[-1] - window + 2)


def _select_article_passages(
    lines: list[Line], window: int, surge: int
) -> Iterator[list[Line]]:
    """Select dense ranges with at least half the top weight, plus other ranges in their containers.

    The latter recover the parts of an article that follow an advert or a list of links.
    """

    def get_containers(span: slice) -> set[int]:
        return {
            line.container for line in _strip_outer_labels(lines[span]) if line.weight
        }

    weights = [line.weight for line in lines]
    dense_spans = list(find_dense_ranges(weights, window, surge))
    max_weight = max((sum(weights[span]) for span in dense_spans), default=0)
    article_containers = set().union(
        *(
            get_containers(span)
            for span in dense_spans
            if 2 * sum(weights[span]) >= max_weight
        )
    )
    return (
        lines[span]
        for span in find_dense_ranges(weights, window, 1)
        if article_containers & get_containers(span)
    )


def _strip_outer_labels(lines: list[Line]) -> list[Line]:
    """Trim outer labels, such as a site name or imprint, which the window is too coarse to drop."""
    content_indexes = [i for i, line in enumerate(lines) if not line.is_label]
    return (
        lines[content_indexes[0] : content_indexes[-1] + 1]
        if content_indexes
        else lines
    )


class _HtmlLineParser(HTMLParser):
    """Parses an HTML page into lines of text."""

    def __init__(self) -> None:
        HTMLParser.__init__(self)
        self._lines: list[Line] = []
        self._open = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._containers = count(1)
        self._pieces: list[str] = []
        self._n_linked = 0
        self._after_break = False

    def strip(self, html: str) -> list[Line]:
        """Parse ``html`` into lines, dropping a truncated tag or comment at the end."""
        self.feed(f"{html}\n")
        self._end_line()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self._end_line()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _LINE_BREAK_TAGS:
            self._end_line()
            self._close("p")
            self._leave_gap(tag)
        if tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            starts_container = (
                tag in _CONTAINER_TAGS or tag == "td"
            ) and parent.mark != _IN_ARTICLE
            container = next(self._containers) if starts_container else parent.container
            self._open.append(
                _build_child_element(parent, tag, dict(attrs))._replace(
                    container=container
                )
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _LINE_BREAK_TAGS:
            self._end_line()
        self._close(tag)
        self._leave_gap(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.in_furniture or element.in_form:
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        if self._n_open["a"] and (self._n_open["li"] or element.mark == _UNMARKED):
            self._n_linked += len(data) + 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # The base class raises on an unknown marked section, which browsers treat as a comment.
        return self.parse_bogus_comment(i)

    def _close(self, tag: str) -> None:
        n_remaining = self._n_open[tag] - 1
        while self._n_open[tag] > max(n_remaining, 0):
            self._n_open[self._open.pop().tag] -= 1

    def _leave_gap(self, tag: str) -> None:
        parent = self._open[-1]
        if (
            tag in _CONTAINER_TAGS
            and parent.mark == _UNMARKED
            and not parent.in_furniture
        ):
            self._lines.append(_BLANK_LINE)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            # A line that is mostly links gets no weight: the rest of a menu is only separators.
            weight = (
                len(text) - self._n_linked if 3 * self._n_linked < 2 * len(text) else 0
            )
            mark = self._open[-1].mark
            is_prose = mark != _UNMARKED or any(
                self._n_open[tag] for tag in _TEXT_BLOCK_TAGS
            )
            is_label = not is_prose and len(text) <= _MAX_LABEL_LENGTH
            self._lines.append(
                Line(text, weight, mark, is_label, self._open[-1].container)
            )
        self._pieces, self._n_linked, self._after_break = [], 0, False


def _build_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    """Classify an element based on its parent, tag and attributes."""
    if tag in ("html", "body"):
        return _Element(tag)
    if tag == "main" or attributes.get("role") == "main":
        return _Element(tag, max(parent.mark, _IN_MAIN))

    is_boilerplate = tag in _BOILERPLATE_TAGS or (
        tag == "header" and parent.mark == _UNMARKED
    )
    if attributes and not is_boilerplate:
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        words = [
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _DESCRIPTIVE_CLASS_PATTERN.sub("", names)
            )
        ]
        is_boilerplate = (
            not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            or ("header" in words and parent.mark == _UNMARKED)
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    # Some sites wrap the whole page in one form.
    in_form = (parent.in_form or tag == "form") and not is_article
    in_boilerplate = parent.in_furniture or is_boilerplate
    return _Element(
        tag, _IN_ARTICLE if is_article else parent.mark, in_boilerplate, in_form
    )
