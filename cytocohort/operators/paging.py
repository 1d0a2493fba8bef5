"""Numbered, bounded pages of a sorted result for display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows before a page that are simply sorted along with it.
NEAR_ROWS = 100_000
_RANGES = 64


def _bounds(df: DataFrame, order: Sequence[str]) -> list[Column]:
    """Keys that cut the rows into ranges of about equal size, in order.

    They come from a thousand rows picked by hash; the keys decide only how even
    the ranges are.
    """
    picked = df.select(*order).orderBy(F.xxhash64(*order)).limit(16 * _RANGES).distinct().orderBy(*order).collect()
    kept = picked[:: max(len(picked) // _RANGES, 1)]
    types = {name: df.schema[name].dataType for name in order}
    return [F.struct(*[F.lit(row[name]).cast(types[name]).alias(name) for name in order]) for row in kept]


def _page_ranges(df: DataFrame, order: Sequence[str], first: int, page_size: int) -> tuple[DataFrame, int]:
    """The rows of the key ranges that hold a page, and how many rows precede them."""
    before = 0
    while first - before > NEAR_ROWS:
        bounds = _bounds(df, order)
        if len(bounds) < 2:
            break
        key = F.struct(*order)
        place = F.size(F.filter(F.array(*bounds), lambda bound: bound <= key))
        sizes = {r["place"]: r["count"] for r in df.groupBy(place.alias("place")).count().collect()}
        wanted, end = [], before
        for at in sorted(sizes):
            start, end = end, end + sizes[at]
            if end > first and start < first + page_size:
                if not wanted:
                    before = start
                wanted.append(at)
        if not wanted:
            return df.limit(0), first
        if len(wanted) == len(sizes):
            break
        low, high = wanted[0], wanted[-1]
        if low > 0:
            df = df.where(key >= bounds[low - 1])
        if high < len(bounds):
            df = df.where(key < bounds[high])
    return df, before


def numbered_page(df: DataFrame, order: Sequence[str], page: int, page_size: int) -> DataFrame:
    """Rows ``(page-1)·size + 1`` to ``page·size`` in ``order``, numbered from 1.

    For a late page, rows are first counted by ranges of their keys, which tells
    the ranges that hold the page; these are cut further until few rows precede
    it. Only those rows are then sorted, so the last page costs no more sorting
    than the first. Rows with equal keys can come in any order.
    """
    first = (page - 1) * page_size
    rows, before = _page_ranges(df, order, first, page_size)
    rows = rows.orderBy(*order).offset(first - before).limit(page_size)
    number = F.row_number().over(Window.orderBy(*order)) + F.lit(first)
    return rows.select(number.cast("bigint").alias("row_number"), *df.columns)
