"""Periodic runs in texts, found with string synchronising sets.

A run is a longest stretch of words that repeats with its smallest period at
least ``MIN_REPEATS`` times. Runs are sought scale by scale, doubling the scale
each time. At scale t, the hashes of t words pick synchronising positions: the
smallest hash among those of the next t + 1 positions lies at one of the two
ends. Equal contexts of 2t words are picked alike, so a run with a period from t
up to 2t holds a picked position whose context occurs again exactly one period
later. Such pairs propose the periods, and comparing words extends each to the
whole run.

Inside a stretch with a much smaller period all positions look alike, and too
many would be picked. Those stretches are runs of smaller scales: they are known
by then, supply the small periods, and their positions are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens.llm.words import Words, pieces

MIN_REPEATS = 4
MIN_WORDS = 6

FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    both ^= both >> np.uint64(32)
    both *= np.uint64(0xFF51AFD7ED558CCD)
    both ^= both >> np.uint64(29)
    return both


def _least_of_next(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values, from block-wise running minima."""
    count = len(values) - size + 1
    padded = np.concatenate((values, np.full(-len(values) % size, NOTHING)))
    blocks = padded.reshape(-1, size)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[size - 1: size - 1 + count])


def _equal_ahead(codes: np.ndarray, at: int, period: int) -> int:
    """The first position from ``at`` on whose word differs from the one a period later."""
    size = 64
    while True:
        there = codes[at + period: at + period + size]
        differs = codes[at: at + len(there)] != there
        if differs.any():
            return at + int(differs.argmax())
        at += len(there)
        if len(there) < size:
            return at
        size *= 2


def _run_around(codes: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` with this period."""
    end = _equal_ahead(codes, at, period) + period
    back = codes[::-1]
    start = len(codes) - _equal_ahead(back, len(codes) - at - period, period) - period
    return start, end


def find_runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run, ordered by start and period.

    ``codes`` holds the word numbers of texts that follow each other; text i
    begins at ``first[i]``. Starts count from the beginning of ``codes``.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    # A number of its own ends every text, so no run reaches into the next.
    ended = np.empty(len(codes) + len(counts), np.int64)
    ended[np.arange(len(codes)) + text] = codes
    ends = first[1:] + np.arange(len(counts))
    ended[ends] = -1 - np.arange(len(counts))
    found: dict[tuple[int, int], int] = {}

    where = np.arange(len(ended))
    hashes = _mixed(ended.astype(np.uint64), np.full(len(ended), 7, np.uint64))
    lengths = counts + 1
    scale = 1
    while True:
        long_enough = lengths > MIN_REPEATS * scale
        if not long_enough.any():
            break
        if not long_enough.all():
            kept = np.repeat(long_enough, lengths)
            where, hashes, lengths = where[kept], hashes[kept], lengths[long_enough]
        contexts = _mixed(hashes[:-scale], hashes[scale:])
        picked = _synchronising(hashes, where, scale, found)
        order = picked[np.argsort(contexts[picked], kind="stable")]
        same = contexts[order[1:]] == contexts[order[:-1]]
        gap = order[1:] - order[:-1]
        proposed = same & (gap >= scale) & (gap < 2 * scale)
        at, periods = where[order[:-1][proposed]], gap[proposed]
        # Overlapping proposals of one period belong to one run.
        by_period = np.lexsort((at, periods))
        at, periods = at[by_period], periods[by_period]
        heads = np.ones(len(at), bool)
        heads[1:] = (np.diff(periods) > 0) | (np.diff(at) > 2 * scale)
        for position, period in zip(at[heads].tolist(), periods[heads].tolist()):
            start, end = _run_around(ended, position, period)
            if end - start >= MIN_REPEATS * period:
                found[start, period] = end - start
        # The last positions have no full context: they belong to the end of the last text.
        hashes = np.concatenate((contexts, np.arange(scale, dtype=np.uint64)))
        scale *= 2
    runs = np.array([(start, length, period) for (start, period), length in found.items() if length >= MIN_WORDS], np.int64)
    runs = runs.reshape(-1, 3)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] -= np.searchsorted(ends, runs[:, 0])
    return runs


def _synchronising(hashes: np.ndarray, where: np.ndarray, scale: int, found: dict[tuple[int, int], int]) -> np.ndarray:
    """Positions picked at one scale."""
    small = [(start, start + length - scale) for (start, period), length in found.items()
             if MIN_REPEATS * period <= scale <= length]
    if small:
        spans = np.array(small)
        steps = np.zeros(max(int(where[-1]), int(spans.max())) + 2, np.int64)
        np.add.at(steps, spans[:, 0], 1)
        np.add.at(steps, spans[:, 1] + 1, -1)
        hashes = np.where(np.cumsum(steps)[where] > 0, NOTHING, hashes)
    least = _least_of_next(hashes, scale + 1)
    ends = np.minimum(hashes[:-scale], hashes[scale:])
    return np.flatnonzero((least == ends) & (least != NOTHING))


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its periodic runs and its texts without the repetitions.

    Adds n_words, runs (start, length and period in words, by start and period)
    and collapsed_text: the words joined by one space, each run reduced to its
    first period. These columns replace others of the same names. A null or
    empty text has no words and no runs, and its collapsed text is empty.
    Repeated rows are handled each.
    """
    added = StructType.fromDDL(FOUND)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in added.names]
    rows = docs.select(*others, F.col(text_col).alias("text to read"))
    schema = StructType([*rows.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, piece_column := batch.num_columns - 1):
                found = _collapse(Words(piece.column(piece_column)))
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], *found], names=schema.names)

    return rows.mapInArrow(run, schema)


def _collapse(words: Words) -> list[pa.Array]:
    """The columns of ``FOUND`` for one piece of texts."""
    runs = find_runs(words.numbered()[0], words.first)
    start, length, period = runs.T
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    text = np.searchsorted(words.first, start, side="right") - 1
    parts = pa.StructArray.from_arrays(
        [pa.array(start - words.first[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(words.first)))
    return [pa.array(words.counts()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts),
            words.joined(np.cumsum(steps)[:-1] == 0)]
