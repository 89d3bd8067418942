"""Extract the main text of web pages by diffing each page against the page with the nearest URL on the same host.

Pages are parsed map-side, and only their compressed lines are shuffled, once, into range partitions by host and
path. A large host spans many partitions. The first and last page of each partition are replicated to the adjacent
partition (flagged ``is_guest``), so every page can be compared with both neighbours regardless of the partition
boundaries. Each task streams through its partition.
"""

import pickle
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.llm.batches import BATCH_BYTES, get_arrow_schema
from courtside.llm.documents import text_or_empty
from courtside.llm.html_lines import Line, page_lines
from courtside.llm.page_diff import remove_shared_lines
from courtside.llm.urls import url_host, url_path
from courtside.scaling.workers import ship_library

# A page's sort key (position) is its host, path and a tie-breaking hash, joined by a byte that sorts before any other.
_SEPARATOR = "\0"


class _Page(NamedTuple):
    page_id: object
    url: bytes | None
    position: bytes
    is_guest: bool
    lines: list[Line]

    def host(self) -> bytes:
        return self.position.partition(_SEPARATOR.encode())[0]


def _compute_range_bounds(
    keyed_pages: DataFrame, num_partitions: int
) -> list[tuple[bytes, bytes]]:
    """Return the min and max sort key for each of roughly ``num_partitions`` balanced ranges, without reading HTML."""
    partitioned = (
        keyed_pages.select("position")
        .distinct()
        .repartitionByRange(num_partitions, "position")
    )
    bounds = partitioned.groupBy(F.spark_partition_id()).agg(
        F.min("position").alias("a"), F.max("position").alias("b")
    )
    return sorted((bytes(row.a), bytes(row.b)) for row in bounds.collect())


def _assign_ranges(
    sort_key: bytes, ranges: list[tuple[bytes, bytes]]
) -> Iterator[tuple[int, bool]]:
    """Yield ``(range_index, is_replica)`` for each range partition that a page is assigned to."""
    range_index = bisect_right(ranges, sort_key, key=lambda bounds: bounds[0]) - 1
    yield range_index, False
    for bound, adjacent_index in zip(
        ranges[range_index], (range_index - 1, range_index + 1)
    ):
        if sort_key == bound and 0 <= adjacent_index < len(ranges):
            yield adjacent_index, True


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _iter_record_batches(
    sized_rows: Iterable[tuple[int, tuple]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, total_bytes = [], 0
    for size, row in sized_rows:
        rows.append(row)
        total_bytes += size
        if total_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
            rows, total_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _parse_pages(
    rows: Iterable[tuple], ranges: list[tuple[bytes, bytes]]
) -> Iterator[tuple[int, tuple]]:
    for page_id, url, sort_key, html in rows:
        compressed = zstandard.compress(
            pickle.dumps(page_lines(html.decode(errors="replace")))
        )
        for range_index, is_replica in _assign_ranges(sort_key, ranges):
            yield len(compressed), (
                page_id,
                url,
                sort_key,
                is_replica,
                compressed,
                range_index,
            )


def _diff_adjacent_pages(rows: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
    pages = (
        _Page(*fields, pickle.loads(zstandard.decompress(compressed)))
        for *fields, compressed in rows
    )
    prev_page, page = None, next(pages, None)
    for next_page in chain(pages, [None]) if page else ():
        if not page.is_guest:
            neighbours = [
                other
                for other in (prev_page, next_page)
                if other and page.host() and other.host() == page.host()
            ]
            neighbours.sort(
                key=lambda other: -len(commonprefix([page.position, other.position]))
            )
            blocks, n_shared = remove_shared_lines(
                page.lines, [other.lines for other in neighbours]
            )
            yield len(page.position) + sum(map(len, blocks)), (
                page.page_id,
                page.url,
                blocks,
                len(page.lines),
                n_shared,
            )
        prev_page, page = page, next_page


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterable[tuple]], Iterator[tuple[int, tuple]]],
    extra_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields ``(size, row)`` pairs.

    Output rows contain ``page_id``, ``url`` and the columns declared in ``extra_ddl``.
    """
    schema = StructType(
        [*df.select("page_id", "url").schema, *StructType.fromDDL(extra_ddl)]
    )
    arrow_schema = get_arrow_schema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: _iter_record_batches(func(_iter_rows(batches)), arrow_schema),
        schema,
    )


def extract_main_text(pages: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, main text ``blocks`` in page order, ``n_lines`` and ``n_shared`` for each page.

    ``pages`` has ``page_id``, ``url`` and ``html`` columns. Of a page's two neighbours in path order, the nearest is
    the one with the longer common path prefix, with ties going to the earlier page. ``n_shared`` of its ``n_lines``
    lines were removed as shared; see ``remove_shared_lines``. Null or empty HTML yields no blocks, and long HTML is
    never truncated. A page with no host, or the only page on its host, is evaluated on its markup alone. Duplicate
    pages produce duplicate rows and do not remove each other's content. Empty input returns no rows.

    ``num_partitions`` defaults to the number of shuffle partitions and affects only parallelism.
    """
    spark = pages.sparkSession
    ship_library(spark)
    sort_key = F.concat_ws(
        _SEPARATOR, url_host(), url_path(), F.xxhash64("page_id", "url")
    )
    keyed_pages = pages.select(
        "page_id",
        F.col("url").cast("string").cast("binary").alias("url"),
        sort_key.cast("binary").alias("position"),
        text_or_empty("html").cast("binary").alias("html"),
    )
    ranges = _compute_range_bounds(
        keyed_pages,
        num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    parse = partial(_parse_pages, ranges=ranges)
    parsed = _map_rows(
        keyed_pages,
        parse,
        "position binary, is_guest boolean, lines binary, range_no int",
    )
    sorted_pages = parsed.repartitionById(
        max(len(ranges), 1), "range_no"
    ).sortWithinPartitions("position", "lines")
    extracted = _map_rows(
        sorted_pages.drop("range_no"),
        _diff_adjacent_pages,
        "blocks array<string>, n_lines long, n_shared long",
    )
    return extracted.withColumn("url", F.col("url").cast("string"))
