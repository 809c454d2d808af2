"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item when word runs that both share
cover enough of the item. Tiles are taken longest first and never overlap, so
a passage whose sentences were reordered is covered as well as a plain copy.
Memory grows with the length of a text, also where it repeats the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

# Letters and digits make words; case, punctuation and markup do not matter.
WORD = r"[^\W_]+"
# Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 32_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` ids, modulo 2**64."""
    count = len(ids) - size + 1
    hashes = np.zeros(max(count, 0), np.uint64)
    for at in range(size if count > 0 else 0):
        hashes = hashes * BASE + ids[at: at + count]
    return hashes


class RunHashes:
    """Karp-Rabin hashes, modulo 2**64, of runs of any length."""

    def __init__(self, ids: np.ndarray):
        powers = np.concatenate(([np.uint64(1)], np.cumprod(np.full(len(ids), BASE))))
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(ids * powers[:-1], dtype=np.uint64)))
        # Runs are shifted to the same power, that of the last word.
        self.shift = powers[::-1]

    def of(self, starts: np.ndarray, length: int, behind: np.uint64) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.shift[starts] * behind


def free_starts(taken: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words of which none is taken."""
    before = np.concatenate(([0], np.cumsum(taken)))
    return np.flatnonzero(before[length:] == before[:-length])


def tiles(item: np.ndarray, text: np.ndarray, blocked: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: (length, start in item, start in text) of equal runs of at least ``size`` words, the longest first.

    Every word of either side belongs to one tile at most, and ``blocked``
    words of the text to none. Of equally long runs the one that starts first
    in the item, then in the text, is taken.

    Each round finds the greatest length at which free runs of both sides still
    share a hash, and takes all tiles of that length. Lengths fall from round
    to round, so an item of n words needs at most about sqrt(2 n) rounds.
    """
    in_item, in_text, chosen = np.zeros(len(item), bool), blocked.copy(), []
    item_hashes, text_hashes = RunHashes(item), RunHashes(text)
    # Brings the hashes of the shorter side to the power of the longer one.
    lift = [np.uint64(pow(int(BASE), max(0, other - own), 1 << 64)) for own, other in ((len(item), len(text)), (len(text), len(item)))]

    def common(length: int):
        i, j = free_starts(in_item, length), free_starts(in_text, length)
        item_side, text_side = item_hashes.of(i, length, lift[0]), text_hashes.of(j, length, lift[1])
        known = np.unique(item_side)
        if len(known):
            shared = known[np.minimum(np.searchsorted(known, text_side), len(known) - 1)] == text_side
            if shared.any():
                return i, item_side, j[shared], text_side[shared]
        return None

    longest = min(len(item), len(text))
    while True:
        low, high, found = size, longest, None
        while low <= high:
            length = (low + high + 1) // 2
            runs = common(length)
            if runs:
                found, low = (length, *runs), length + 1
            else:
                high = length - 1
        if found is None:
            return chosen
        length, i, item_side, j, text_side = found
        order = np.argsort(text_side, kind="stable")
        j, text_side = j[order], text_side[order]
        first, end = (np.searchsorted(text_side, item_side, side).tolist() for side in ("left", "right"))
        reached, free_from = {}, 0
        for start, at, last in zip(i.tolist(), first, end):
            if start < free_from or at == last:
                continue
            next_at = reached.get(at, at)
            # All tiles of a round are equally long: one that overlaps a run covers its first or last word.
            while next_at < last and (in_text[j[next_at]] or in_text[j[next_at] + length - 1]):
                next_at += 1
            reached[at] = next_at
            if next_at < last and np.array_equal(item[start: start + length], text[j[next_at]: j[next_at] + length]):
                to = int(j[next_at])
                chosen.append((length, start, to))
                in_item[start: start + length] = in_text[to: to + length] = True
                free_from = start + length
        longest = length - 1


class Suite:
    """The words and seeds of one block of benchmark items."""

    def __init__(self, items: list[tuple], size: int):
        import regex

        self.find = regex.compile(WORD).findall
        self.size, self.vocabulary, self.items, self.by_seed = size, {}, [], {}
        for item_id, text in items:
            words = self.find((text or "").lower())
            if len(words) < size:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.uint64)
            seeds: dict[int, list[int]] = {}
            for at, seed in enumerate(rolling_hashes(ids, size).tolist()):
                seeds.setdefault(seed, []).append(at)
            for seed in seeds:
                self.by_seed.setdefault(seed, []).append(len(self.items))
            self.items.append((item_id, ids, seeds))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[np.array(list(self.by_seed), np.uint64) >> np.uint64(44)] = True

    def matches(self, text: str | None, min_coverage: float) -> Iterator[tuple]:
        """(item id, share of its words covered, words in tiles, longest tile, [start, end) of each tile in the text's words)."""
        words = self.find((text or "").lower())
        lookup = self.vocabulary.get
        ids = np.fromiter((lookup(w, 0) for w in words), np.uint64, len(words))
        hashes = rolling_hashes(ids, self.size)
        maybe = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        maybe = maybe[np.argsort(hashes[maybe], kind="stable")]
        seeds, first = np.unique(hashes[maybe], return_index=True)
        places = dict(zip(seeds.tolist(), np.split(maybe, first[1:])))
        by_item: dict[int, list[int]] = {}
        for seed in places:
            for item in self.by_seed.get(seed, ()):
                by_item.setdefault(item, []).append(seed)
        for item, shared in sorted(by_item.items()):
            item_id, item_ids, own = self.items[item]
            # Tiles lie where seeds are shared, so these words bound the coverage.
            if len(self.covered(np.concatenate([own[seed] for seed in shared]))) < min_coverage * len(item_ids):
                continue
            near = self.covered(np.concatenate([places[seed] for seed in shared]))
            # A blocked word between stretches keeps tiles from running across a gap.
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            blocked = np.insert(np.zeros(len(near), bool), gaps, True)
            at = np.insert(near, gaps, -1)
            chosen = tiles(item_ids, ids[at], blocked, self.size)
            covered = sum(length for length, _, _ in chosen)
            if covered and covered >= min_coverage * len(item_ids):
                spans = sorted([int(at[j]), int(at[j]) + length] for length, _, j in chosen)
                yield item_id, covered / len(item_ids), covered, chosen[0][0], spans

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Positions of the words in the seeds that start here, in order."""
        return np.unique(np.concatenate([starts + k for k in range(self.size)]))


def blocks_of(benchmark: DataFrame, columns: list[str]) -> Iterator[list[tuple]]:
    """The benchmark's rows in blocks of bounded text."""
    block, chars = [], 0
    for row in benchmark.select(*columns).toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.6,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``min_coverage``.

    Columns: id, item_id, coverage (share of the item's words inside tiles),
    matched_words, longest_match, and the tiles as [start, end) word positions
    of the document.

    The benchmark is a query set: each block of it (``BLOCK_CHARS``) is sent to
    the tasks and compared with all documents where they lie, without a
    shuffle; a larger benchmark takes more passes. Tiles have at least
    ``min_match`` words. An item with fewer words cannot be told from chance
    and matches nothing, like null and empty texts. Repeated rows give
    repeated pairs.
    """
    schema = StructType([
        StructField(id_col, docs.schema[id_col].dataType), StructField(item_col, benchmark.schema[item_col].dataType),
        StructField("coverage", DoubleType()), StructField("matched_words", LongType()), StructField("longest_match", LongType()),
        StructField("tiles", ArrayType(ArrayType(LongType()))),
    ])
    texts = docs.select(id_col, text_col)

    def compare(items: list[tuple]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            suite = Suite(items, min_match)
            for batch in batches:
                found = [(i, *m) for i, t in enumerate(batch.column(1)) for m in suite.matches(t.as_py(), min_coverage)]
                at, *rest = zip(*found) if found else [()] * 6
                types = [batch.schema.field(0).type, item_type, pa.float64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64()))]
                columns = [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(x, t) for x, t in zip(rest, types[1:]))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return texts.mapInArrow(run, schema)

    item_type = to_arrow_type(benchmark.schema[item_col].dataType)
    parts = [compare(block) for block in blocks_of(benchmark, [item_col, item_text_col])]
    return reduce(DataFrame.unionAll, parts or [compare([])])


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.6,
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, each judged by its own text whatever its id."""
    text_at, schema = docs.columns.index(text_col), docs.schema

    def without(rows: DataFrame, items: list[tuple]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            suite = Suite(items, min_match)
            for batch in batches:
                clean = [next(suite.matches(t.as_py(), min_coverage), None) is None for t in batch.column(text_at)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return rows.mapInArrow(run, schema)

    return reduce(without, blocks_of(benchmark, [item_col, item_text_col]), docs)
