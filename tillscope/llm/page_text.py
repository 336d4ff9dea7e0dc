"""Extract the main text of web pages by removing the lines they share with the nearest page on the same site.

Each host's distinct paths are sorted, and a page's reference page is the neighbour with the longer common prefix. The
two pages' lines are aligned by longest common subsequence, and the aligned lines are treated as the site template.

Pages are paired and compared as *outlines*, which hold one hash per line. Only the line labels are joined back to the
pages, so HTML is never shuffled or stored.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillscope.functions.names import column
from tillscope.llm.alignment import aligned_lines
from tillscope.llm.batches import make_text_udf
from tillscope.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    Line,
    parse_page_lines,
)
from tillscope.llm.tables import stage_with_shuffle_cleanup
from tillscope.operators.joins import Lookup
from tillscope.operators.ranking import with_row_index

_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
# Composite key that identifies a page. The version is a hash of the HTML.
_PAGE_KEYS = ["host", "path", "version"]
_OUTLINE_FIELDS = {
    "hash": pa.int64(),
    "chars": pa.int32(),
    "marking": pa.int8(),
    "headline": pa.bool_(),
    "tie": pa.int32(),
}
_OUTLINE = pa.list_(pa.struct(_OUTLINE_FIELDS))
# Line labels: kept, removed as shared template, or removed based on markup.
_KEPT, _SHARED, _MARKED = range(3)
_LINE_LABELS_SCHEMA = "host string, path string, version bigint, fates array<tinyint>"


class _OutlineLine(NamedTuple):
    """A ``Line`` whose text is replaced by its hash and length."""

    hash: int
    chars: int
    marking: int
    headline: bool
    tie: int


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    use_markup: bool = True,
) -> DataFrame:
    """Return one row per page with its id, URL, main ``text`` (one line per block) and counts of removed lines.

    ``shared_lines`` counts lines removed because they also appear in the reference page. If that page would leave
    almost no text, or under half of what the other neighbour leaves, it is a near-duplicate and the other is used.

    Comparison cannot detect rotating adverts, comments, or the template of a single-page host. With ``use_markup``,
    remaining lines are therefore removed and counted in ``marked_lines`` if they are marked as boilerplate or lie
    outside the element containing the page's own headline and text. Comparison also cannot distinguish a template from
    a paragraph shared by two articles, so with ``use_markup`` a line marked as article text is always kept.

    Null or empty HTML produces empty text, and there is no page size limit. A page whose URL is null or has no host has
    no reference page. Pages with the same path are represented by the one with the lowest hash, so duplicate rows get
    identical results and are never compared with each other. Ties between neighbours go to the earlier path. A host of
    any size is distributed across all tasks. Empty input produces empty output, and other columns are ignored.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    keyed = pages.select(
        column(id_column).alias("id"),
        column(url_column).cast("string").alias("url"),
        column(html_column).cast("string").alias("html"),
    ).withColumns(
        {
            "host": F.lower(F.regexp_extract(url, _URL, 1)),
            "path": F.regexp_extract(url, _URL, 2),
            "version": F.xxhash64("html"),
        }
    )
    outline_udf = make_text_udf(
        partial(_extract_outlines, use_markup=use_markup),
        from_arrow_type(_OUTLINE).simpleString(),
    )
    grouped = keyed.select(*_PAGE_KEYS, outline_udf("html").alias("lines")).groupBy(
        *_PAGE_KEYS
    )
    outlines = stage_with_shuffle_cleanup(
        grouped.agg(F.first("lines").alias("lines"), F.count("*").alias("work")),
        "page_outlines",
    )
    with_neighbours = outlines.join(_neighbours(outlines), ["host", "path"], "left")
    line_labels = stage_with_shuffle_cleanup(
        with_neighbours.mapInArrow(_classify_batches, _LINE_LABELS_SCHEMA), "line_fates"
    )

    def count_lines(label: int) -> Column:
        return F.size(F.filter("fates", lambda x: x == label)).cast("long")

    line_texts_udf = make_text_udf(
        partial(_extract_line_texts, use_markup=use_markup), "array<string>"
    )
    labelled = Lookup.of(line_labels).attach(
        keyed.withColumn("texts", line_texts_udf("html")).drop("html"),
        _PAGE_KEYS,
        work=outlines,
    )
    return labelled.select(
        F.col("id").alias(id_column),
        F.col("url").alias(url_column),
        F.array_join(
            F.filter("texts", lambda _, i: F.col("fates")[i] == _KEPT), "\n"
        ).alias("text"),
        count_lines(_SHARED).alias("shared_lines"),
        count_lines(_MARKED).alias("marked_lines"),
    )


def _neighbours(outlines: DataFrame) -> DataFrame:
    """Collect the path and line hashes of the previous and next ``neighbours`` of each ``host`` and ``path``."""
    representatives = (
        outlines.where("host != ''")
        .groupBy("host", "path")
        .agg(F.min("version").alias("version"))
    )
    paths = with_row_index(representatives, ["host", "path"], "position")
    position = F.col("position")
    shifted = paths.join(outlines, _PAGE_KEYS).withColumn(
        "position", F.explode(F.array(position - 1, position + 1))
    )
    neighbours = F.sort_array(
        F.collect_list(F.struct("path", F.col("lines.hash").alias("hashes")))
    )
    neighbour_lists = shifted.groupBy("host", "position").agg(
        neighbours.alias("neighbours")
    )
    return stage_with_shuffle_cleanup(
        paths.join(neighbour_lists, ["host", "position"]).select(
            "host", "path", "neighbours"
        ),
        "page_neighbours",
    )


def _parse_lines(source: str | None, use_markup: bool) -> list[Line]:
    lines = parse_page_lines(source)
    return (
        lines
        if use_markup
        else [line._replace(marking=UNMARKED, headline=False) for line in lines]
    )


def _extract_outlines(sources: pa.Array, use_markup: bool) -> pa.Array:
    def to_outline_line(line: Line) -> _OutlineLine:
        digest = int.from_bytes(
            blake2b(line.text.encode(), digest_size=8).digest(), signed=True
        )
        return _OutlineLine(
            digest, len(line.text), line.marking, line.headline, line.tie
        )

    return pa.array(
        [
            list(map(to_outline_line, _parse_lines(source, use_markup)))
            for source in sources.to_pylist()
        ],
        _OUTLINE,
    )


def _extract_line_texts(sources: pa.Array, use_markup: bool) -> pa.Array:
    """Return each page's line texts, with null for lines marked as boilerplate since they are always removed."""
    pages = (_parse_lines(source, use_markup) for source in sources.to_pylist())
    texts = [
        [None if line.marking == FURNITURE else line.text for line in lines]
        for lines in pages
    ]
    return pa.array(texts, pa.list_(pa.string()))


def _classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    ):
        labels = [
            _classify_lines(
                [_OutlineLine(**line) for line in page["lines"]],
                page["path"],
                page["neighbours"] or [],
            )
            for page in chunk.to_pylist()
        ]
        yield chunk.select(_PAGE_KEYS).append_column(
            "fates", pa.array(labels, pa.list_(pa.int8()))
        )


def _classify_lines(
    lines: list[_OutlineLine], path: str, neighbours: list[dict]
) -> list[int]:
    nearest_first = sorted(
        neighbours, key=lambda neighbour: -len(commonprefix([path, neighbour["path"]]))
    )
    template = _find_template_lines(
        lines, [neighbour["hashes"] for neighbour in nearest_first]
    )
    candidates = [
        i
        for i, line in enumerate(lines)
        if i not in template and line.marking != FURNITURE
    ]
    content = set(candidates).intersection(_find_article_range(lines, candidates))
    return [
        _KEPT if i in content else _SHARED if i in template else _MARKED
        for i in range(len(lines))
    ]


def _find_template_lines(
    lines: list[_OutlineLine], neighbour_hashes: list[list[int]]
) -> set[int]:
    """Return the indices of lines aligned with the first non-duplicate neighbour, excluding marked article lines."""
    sizes = [line.chars * (line.marking != FURNITURE) for line in lines]
    alignments = [
        aligned_lines([line.hash for line in lines], hashes)
        for hashes in neighbour_hashes
    ]
    remaining_chars = [
        sum(sizes) - sum(sizes[i] for i in shared) for shared in alignments
    ]
    for shared, remaining in zip(alignments, remaining_chars, strict=True):
        # A near-duplicate differs only by a date or a counter, which is short relative to the longest paragraph.
        if 10 * remaining > max(sizes, default=0) and 2 * remaining >= max(
            remaining_chars
        ):
            return {i for i in shared if lines[i].marking != ARTICLE}
    return set()


def _find_article_range(lines: list[_OutlineLine], candidates: list[int]) -> range:
    """Return the line range of the smallest element containing the first headline and the longest other line.

    Both are chosen from ``candidates``. Returns the whole page if either is missing or the article is already marked.
    """
    headline = next((i for i in candidates if lines[i].headline), None)
    body_indices = [i for i in candidates if i != headline]
    if (
        headline is None
        or not body_indices
        or any(line.marking == ARTICLE for line in lines)
    ):
        return range(len(lines))
    first, last = sorted((headline, max(body_indices, key=lambda i: lines[i].chars)))
    depth = min(line.tie for line in lines[first + 1 : last + 1])
    while first > 0 and lines[first].tie >= depth:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1].tie >= depth:
        last += 1
    return range(first, last + 1)
