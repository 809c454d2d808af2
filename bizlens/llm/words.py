"""Words of many texts at once, as arrays.

A word is a stretch of bytes other than ASCII white space. All words of a batch
are cut out and numbered by array operations, without one Python object a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time; a longer text makes a piece of its own.
PIECE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def pieces(batch: pa.RecordBatch, text_at: int, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts add up to about ``size`` bytes."""
    lengths = np.asarray(pc.binary_length(batch.column(text_at)).fill_null(0)).astype(np.int64)
    piece = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(lengths)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


class Words:
    """The words of a column of texts; a null text has none.

    ``first[i]`` is the number of text i's first word, ``sizes`` holds the bytes
    of every word and ``letters`` all words without anything between them.
    """

    def __init__(self, texts: pa.Array):
        raw = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
        offsets = np.frombuffer(raw.buffers()[1], np.int64, len(raw) + 1, raw.offset * 8)
        data = raw.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = ~IS_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        # Texts follow each other without a gap: a text's first byte may begin a word.
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = inside[edges]
        self.letters = data[inside]
        starts = np.flatnonzero(begins[inside])
        self.ends = np.append(starts, len(self.letters))
        self.sizes = np.diff(self.ends)
        self.first = np.concatenate(([0], np.cumsum(begins)))[offsets] if len(data) else np.zeros(len(raw) + 1, np.int64)

    def __len__(self) -> int:
        return len(self.sizes)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def array(self) -> pa.Array:
        """Every word as a binary value."""
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self), [None, pa.py_buffer(self.ends.astype(np.int64)), pa.py_buffer(self.letters)])

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """A number for every word, equal for equal words, and the word of each number."""
        coded = self.array().dictionary_encode()
        return np.asarray(coded.indices).astype(np.int64), coded.dictionary

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Per text, its words marked in ``kept``, joined by one space."""
        sizes = self.sizes[kept] + 1
        ends = np.cumsum(sizes)
        text = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
        filled = np.ones(len(text), bool)
        filled[ends - 1] = False
        text[filled] = self.letters[np.repeat(kept, self.sizes)]
        # No space follows a text's last word.
        upto = np.concatenate(([0], np.cumsum(kept)))[self.first]
        any_left = np.diff(upto) > 0
        last = ends[upto[1:][any_left] - 1] - 1
        offsets = np.concatenate(([0], ends))[upto] - np.concatenate(([0], np.cumsum(any_left)))
        text = np.delete(text, last)
        return pa.LargeStringArray.from_buffers(
            len(self.first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())
