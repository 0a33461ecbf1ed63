"""Main text extraction from web pages, based on line-block text density.

With the markup stripped, an article is a dense run of long lines, while the surrounding boilerplate
is short lines separated by gaps. Text length summed over a sliding window of lines rises sharply
where the article starts and drops to zero where it ends.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.buffers import slice_batches
from kerbside.llm.corpus import sanitise_text
from kerbside.llm.page_lines import Line, strip_markup

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80

_MIN_RUN_SIZE_RATIO = 0.3
_HEADLINE_WEIGHT = 3
_HEADLINE_LOOKBACK = 6  # lines before the start of a dense run


class _Run(NamedTuple):
    start: int
    end: int
    size: int
    has_headline: bool
    longest: Line


def extract_main_text(
    pages: DataFrame,
    *,
    window_lines: int = WINDOW_LINES,
    surge_chars: int = DENSITY_THRESHOLD_CHARS
) -> DataFrame:
    """Extract the main text from each page's full ``html``.

    Returns ``page_id``, ``url``, ``text`` (see `main_text`) and ``n_chars`` for every input row,
    including duplicates and rows with a null id or URL. Null, empty and boilerplate-only pages get
    an empty string. Ties between dense runs go to the first. Other columns are ignored, and empty
    input returns no rows. No shuffle is required.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            html_pages = batch["html"].to_pylist()
            texts = [main_text(html, window_lines, surge_chars) for html in html_pages]
            yield batch.drop_columns("html").append_column("text", pa.array(texts))

    sanitised = pages.select(
        F.col("page_id").cast("bigint"), "url", sanitise_text("html")
    )
    texts = sanitised.mapInArrow(extract, "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(
    html: str,
    window_lines: int = WINDOW_LINES,
    surge_chars: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    """Return the blocks from the article's first dense run to its last, separated by blank lines.

    The article is the dense run with the most text, weighted heavily towards runs with a headline.
    Adverts may interrupt it, so it extends across other runs in the same container, and across runs
    in similar sibling containers that are not much shorter. Character references are decoded, and
    whitespace within a block is collapsed to a single space.
    """
    lines = strip_markup(html)
    spans = find_dense_runs([line.length for line in lines], window_lines, surge_chars)
    runs = [_measure_run(lines, start, end) for start, end in spans]
    if not runs:
        return ""
    best = max(
        runs, key=lambda run: run.size * (_HEADLINE_WEIGHT if run.has_headline else 1)
    )
    sections = [run for run in runs if _is_article_continuation(run, best)]
    return "\n\n".join(
        line.text for line in lines[sections[0].start : sections[-1].end] if line.text
    )


def find_dense_runs(
    lengths: Sequence[int], window_lines: int, surge_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` line indices of each dense run of non-zero window sums.

    A run is dense if a window sum reaches ``surge_chars``, or the maximum sum on a sparse page. It
    starts at its first non-zero window, so that a short headline stays with its article.
    """
    prefix_sums = list(accumulate([0, *lengths, *[0] * window_lines]))
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window_lines:])
    ]
    threshold = min(surge_chars, max(window_sums))
    start, is_dense = 0, False
    for index, window_sum in enumerate(window_sums):
        if window_sum == 0:
            if is_dense:
                yield start, index
            start, is_dense = index + 1, False
        elif window_sum >= threshold:
            is_dense = True


def _measure_run(lines: list[Line], start: int, end: int) -> _Run:
    """Compute a run's statistics, extending it back to a nearby headline if it contains none."""
    search_range = range(max(start - _HEADLINE_LOOKBACK, 0), end)
    headline_indices = [index for index in search_range if lines[index].is_headline]
    extended_start = min([start, *headline_indices[-1:]])
    longest = max(lines[start:end], key=lambda line: line.length)
    size = sum(line.length for line in lines[start:end])
    return _Run(extended_start, end, size, bool(headline_indices), longest)


def _is_article_continuation(run: _Run, article: _Run) -> bool:
    if run.longest.container == article.longest.container:
        return True
    is_same_series = run.longest.series == article.longest.series
    return is_same_series and run.size >= _MIN_RUN_SIZE_RATIO * article.size
