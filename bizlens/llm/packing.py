"""Pack documents into training sequences by multiway differencing.

The Karmarkar-Karp method starts with one partial partition per document and
keeps merging the two most uneven ones so that the fullest windows of one meet
the emptiest of the other. What ends up in one window adds up to nearly the
same number of tokens everywhere; the few tokens by which windows still differ
are then cut off the fuller ones and moved.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from bizlens.llm.tokens import read_vocabulary, text_encoder

END_TOKEN = 2
ID_BYTES = 4
# Windows that are filled together; bounds what a task holds in memory.
POOL_WINDOWS = 256


def balanced(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` with nearly equal sums; returns the items' positions by window."""
    # A partial partition: (-spread, tie-break, sums in descending order with their items).
    # Items are kept as nested pairs and flattened once at the end.
    empty = [(0, None)] * (windows - 1)
    queue = [(-size, at, [(size, at), *empty]) for at, size in enumerate(sizes)]
    heapq.heapify(queue)
    order = len(sizes)
    while len(queue) > 1:
        _, _, one = heapq.heappop(queue)
        _, _, two = heapq.heappop(queue)
        merged = [(a + b, x if y is None else y if x is None else (x, y)) for (a, x), (b, y) in zip(one, reversed(two))]
        merged.sort(key=lambda w: -w[0])
        heapq.heappush(queue, (merged[-1][0] - merged[0][0], order, merged))
        order += 1
    found = []
    for _, tree in queue[0][2] if queue else [(0, None)] * windows:
        items, stack = [], [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            elif node is not None:
                items.append(node)
        found.append(sorted(items))
    return found


def fill_windows(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Pack pieces (document, start, length) into windows of at most ``capacity`` tokens.

    The number of windows rises until all tokens fit. Windows above the
    capacity give the end of their longest piece to windows with room.
    """
    total = sum(length for _, _, length in pieces)
    windows = 1
    while total > windows * capacity:
        windows += max(1, (total - windows * capacity) // capacity)
    packed = [[pieces[at] for at in window] for window in balanced([p[2] for p in pieces], windows)]
    spare = []
    for window in packed:
        excess = sum(length for _, _, length in window) - capacity
        while excess > 0:
            at = max(range(len(window)), key=lambda k: window[k][2])
            doc, start, length = window[at]
            cut = min(excess, length)
            window[at: at + 1] = [(doc, start, length - cut)] if length > cut else []
            spare.append((doc, start + length - cut, cut))
            excess -= cut
    for window in packed:
        room = capacity - sum(length for _, _, length in window)
        while room > 0 and spare:
            doc, start, length = spare.pop()
            window.append((doc, start, min(room, length)))
            if length > room:
                spare.append((doc, start + room, length - room))
            room -= min(room, length)
    return packed


class Packer:
    """Takes documents one by one and yields full windows; ``finish`` yields the rest.

    A document longer than a window fills windows of its own first. The tokens
    left at the end become sequences whose lengths are powers of two, which
    need no padding.
    """

    def __init__(self, capacity: int):
        self.capacity, self.pool, self.held = capacity, [], 0

    def add(self, doc: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        start = 0
        while length - start > self.capacity:
            yield [(doc, start, self.capacity)]
            start += self.capacity
        limit = POOL_WINDOWS * self.capacity
        fits = min(length - start, limit - self.held)
        self._hold(doc, start, fits)
        if self.held == limit:
            yield from self._release(limit)
            self._hold(doc, start + fits, length - start - fits)

    def finish(self) -> Iterator[list[tuple[int, int, int]]]:
        yield from self._release(self.held - self.held % self.capacity)
        while self.held:
            yield from self._release(1 << (self.held.bit_length() - 1))

    def _hold(self, doc: int, start: int, length: int) -> None:
        if length:
            self.pool.append((doc, start, length))
            self.held += length

    def _release(self, tokens: int) -> Iterator[list[tuple[int, int, int]]]:
        """Pack ``tokens`` tokens of the pool, cutting at most one piece."""
        taken = []
        self.held -= tokens
        size = min(tokens, self.capacity)
        while tokens:
            doc, start, length = self.pool.pop()
            fits = min(length, tokens)
            taken.append((doc, start, fits))
            if length > fits:
                self.pool.append((doc, start + fits, length - fits))
            tokens -= fits
        if taken:
            yield from fill_windows(taken, size)


def pack_sequences(
    docs: DataFrame, capacity: int = 4096, vocabulary_path: str | None = None, end_token: int = END_TOKEN,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token sequences of at most ``capacity`` ids, one row per piece of a document.

    Columns: id, start (the document's ids before the piece), length,
    doc_tokens (ids of the whole document with its end token), sequence_id,
    offset (where the piece starts in its sequence) and token_ids (little-endian
    unsigned 32-bit integers). Every id of every document lies in one piece. All
    sequences are full except for at most one per power of two in each
    partition, whose length is that power.

    Each task packs the documents of its partition in pools of ``POOL_WINDOWS``
    windows, so nothing is shuffled and memory is bounded by a pool and the
    longest document. A null text counts as empty and has an end token only;
    repeated rows are packed as documents of their own. Sequence ids are unique
    but leave gaps between partitions.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    vocabulary = read_vocabulary(vocabulary_path)
    end = end_token.to_bytes(ID_BYTES, "little")
    longs = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = StructType([docs.schema[id_col], *longs, StructField("token_ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, packer = text_encoder(vocabulary), Packer(capacity)
        kept: dict[int, list] = {}
        sequence = TaskContext.get().partitionId() << 32
        count = 0

        def rows(windows) -> list[tuple]:
            nonlocal sequence
            found = []
            for window in windows:
                offset = 0
                for doc, start, length in window:
                    doc_id, ids, left = kept[doc]
                    found.append((doc_id, start, length, len(ids) // ID_BYTES, sequence, offset, ids[ID_BYTES * start: ID_BYTES * (start + length)]))
                    offset += length
                    kept[doc][2] = left - length
                    if left == length:
                        del kept[doc]
                sequence += 1
            return found

        def batch_of(found: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names=schema.names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                kept[count] = [doc_id, ids, len(ids) // ID_BYTES]
                if found := rows(packer.add(count, len(ids) // ID_BYTES)):
                    yield batch_of(found, id_type)
                count += 1
        if found := rows(packer.finish()):
            yield batch_of(found, id_type)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
