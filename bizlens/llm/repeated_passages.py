"""Removal of passages that occur more than once in a corpus.

Comparing all windows of a corpus would shuffle one hash per word. A
difference cover picks a few positions of every period such that for any two
windows with equal words, some offset puts both on picked positions. Short
anchors hashed only there therefore find every repeated window. Where an anchor
is shared, it is extended: the full windows around it are hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bizlens.llm.tokens import MEMO_WORDS

# Periods and the positions picked in each: every difference modulo the period
# is that of two picked positions.
DIFFERENCE_COVERS = {
    1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18),
}
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORD = rb"[^ \t-\r]+"


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


class WindowHasher:
    """Polynomial hashes modulo 2**64 of runs of words."""

    def __init__(self):
        self.words = WordHashes()
        self.powers = self.inverses = np.ones(1, np.uint64)

    def prefix(self, words: list[bytes]) -> np.ndarray:
        if len(self.powers) <= len(words):
            size = 2 * len(words) + 1
            self.powers, self.inverses = (
                np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, x, np.uint64)))) for x in (BASE, INVERSE))
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        return np.concatenate(([np.uint64(0)], np.cumsum(hashes * self.powers[: len(words)], dtype=np.uint64)))

    def hashes(self, prefix: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        return (prefix[starts + length] - prefix[starts]) * self.inverses[starts]


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of two fifths of the window or more."""
    period = max(p for p in DIFFERENCE_COVERS if p == 1 or 5 * p <= 3 * window)
    return period, DIFFERENCE_COVERS[period]


def shared_places(hashed: DataFrame) -> DataFrame:
    """(key, places) of the texts with hashes that are found at two or more places.

    ``hashed`` has the columns hash, key (of a text), place and known; known
    places need no partner. One text's place counts once, however many tasks
    report it.
    """
    same = Window.partitionBy("hash")
    apart = (F.min("key").over(same) != F.max("key").over(same)) | (F.min("place").over(same) != F.max("place").over(same))
    shared = hashed.withColumn("shared", F.col("known") | apart).where("shared")
    return shared.groupBy("key").agg(F.collect_set("place").alias("places"))


def hashed_places(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One batch of (hash, key, place, known), in which every hash occurs once.

    Places that share a hash within the batch know each other already. Only the
    first keeps the hash, to be found from elsewhere; the others get one of
    their own, so a passage that is everywhere is not shuffled to one task.
    """
    hashes, keys, at, known = map(np.concatenate, zip(*found))
    _, first, where, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    repeated = times[where] > 1
    known |= repeated
    repeated[first] = False
    own = (keys[repeated] ^ at[repeated]).view(np.uint64) * np.uint64(BASE)
    hashes[repeated] = own.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes, keys, at, known)], names=["hash", "key", "place", "known"])


def cut_words(text: str, removed: np.ndarray) -> str:
    """The text without its removed words and the white space after them."""
    import re

    data, parts, at = text.encode(), [], 0
    starts = [m.start() for m in re.finditer(WORD, data)] + [len(data)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], removed.astype(np.int8), [0])))).tolist()
    for first, last in zip(edges[::2], edges[1::2]):
        parts.append(data[at: starts[first]])
        at = starts[last]
    return b"".join([*parts, data[at:]]).decode()


def cut_repeated_passages(docs: DataFrame, window: int = 35, text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut from its text, and the columns n_words and n_removed.

    A word goes if it lies in a run of ``window`` words that also starts
    anywhere else, in another row or in the same text; runs are judged on the
    input. No first occurrence is spared. Words are separated by ASCII white
    space and compared as they are; the rest of a text keeps its white space.
    A null text stays null and has no words. Input columns named n_words or
    n_removed are replaced; all others stay.

    Runs are compared by 64-bit hashes. Equal texts are hashed once per task,
    and their copies are known by the hash of the whole text, so a large group
    of copies does not meet in one place.
    """
    period, cover = cover_for(window)
    anchor = window - period + 1
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("key")
    keyed = docs.select(key, F.struct(*columns).alias("doc"))

    def places(hashes, key: int, at: np.ndarray, known: bool = False) -> tuple[np.ndarray, ...]:
        return hashes.view(np.int64), np.full(len(at), key), at.astype(np.int64), np.full(len(at), known)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        hasher, seen = WindowHasher(), {}
        unique = -1 - (TaskContext.get().partitionId() << 32)
        for batch in batches:
            found = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen[key] = seen.get(key, 0) + 1
                if seen[key] > 2:
                    continue
                words = (text.as_py() or "").encode().split()
                if len(words) < window:
                    continue
                # Whole texts: two rows with the same one report different places.
                found.append(places(np.array([key]), key, np.array([unique])))
                unique -= 1
                if seen[key] == 1:
                    starts = np.arange(len(words) - anchor + 1)
                    starts = starts[np.isin(starts % period, cover)]
                    found.append(places(hasher.hashes(hasher.prefix(words), starts, anchor), key, starts))
            if found:
                yield hashed_places(found)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WindowHasher(), set()
        for batch in batches:
            found = []
            for key, text, anchors in zip(batch.column(0).to_pylist(), batch.column(1).field(text_col), batch.column(2)):
                if key in seen:
                    continue
                seen.add(key)
                at = anchors.values.to_numpy()
                if (at < 0).any():
                    found.append(places(np.array([key]), key, np.array([-1]), known=True))
                words = text.as_py().encode().split()
                near = np.zeros(len(words) + 2, np.int64)
                at = at[at >= 0]
                np.add.at(near, np.maximum(at - period + 1, 0), 1)
                np.add.at(near, at + 1, -1)
                starts = np.flatnonzero(np.cumsum(near)[: len(words) - window + 1] > 0)
                found.append(places(hasher.hashes(hasher.prefix(words), starts, window), key, starts))
            if found:
                yield hashed_places(found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, starts in zip(batch.column(1).field(text_col), batch.column(2)):
                text = text.as_py()
                size = len((text or "").encode().split())
                removed = np.zeros(size + 1, np.int64)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    if (at < 0).any():
                        removed[0] = 1
                    else:
                        np.add.at(removed, at, 1)
                        np.add.at(removed, at + window, -1)
                removed = np.cumsum(removed)[:size] > 0
                texts.append(cut_words(text, removed) if removed.any() else text)
                counts.append((size, int(removed.sum())))
            fields = dict(zip(columns, batch.column(1).flatten()))
            fields[text_col] = pa.array(texts, fields[text_col].type)
            sizes = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*fields.values(), *map(pa.array, sizes.T)], names=schema.names)

    schema = StructType([docs.schema[c] for c in columns] + [StructField("n_words", LongType()), StructField("n_removed", LongType())])
    hashed = "hash long, key long, place long, known boolean"
    anchors = shared_places(docs.select(key, F.col(text_col).alias("text")).mapInArrow(find_anchors, hashed))
    near = keyed.join(anchors, "key").select("key", "doc", "places")
    repeated = shared_places(near.mapInArrow(extend, hashed))
    return keyed.join(repeated, "key", "left").select("key", "doc", "places").mapInArrow(cut, schema)
