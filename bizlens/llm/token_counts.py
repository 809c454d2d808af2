"""Exact token counts with a shortcut for whole-token words.

Most words of a text are strings that the vocabulary holds as one token. Which
of them really encode alone as that one token is proven once, by encoding the
vocabulary itself; such words then count as one without running the merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from bizlens.llm.tokens import WordMemo, load_tokenizer, read_vocabulary


def whole_tokens(tokenizer) -> set[bytes]:
    """Strings of the vocabulary that the tokenizer encodes as exactly one token."""
    decoded = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    end = tokenizer.model.end_of_word_suffix or ""
    words = {w.removesuffix(end) for w in decoded} | {w.removesuffix(end) for w in tokenizer.get_vocab()}
    words = [w for w in words if w and not any(c.isspace() for c in w)]
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return {w.encode() for w, e in zip(words, encoded) if len(e.ids) == 1}


class TokenCounter(WordMemo):
    """Counts the tokens of whole texts; starts with the proven whole tokens."""

    def value(self, ids: list[int]) -> int:
        return len(ids)

    def count(self, text: str | None) -> int:
        return sum(self.values_of(text))


def token_counts(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes in UTF-8, n_tokens) of every row, repeated ones included; a null text counts as empty.

    Begin, end and other special tokens are not added. The shortcut applies to
    vocabularies that drop white space; others run whole texts through the
    library.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    whole = dict.fromkeys(whole_tokens(load_tokenizer(vocabulary)), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary, whole)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            sizes = np.array([len(t.encode()) for t in texts], np.int64)
            counts = np.array([counter.count(t) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(counts)], names=schema.names)

    schema = StructType([docs.schema[id_col], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
