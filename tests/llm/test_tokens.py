"""Token operators against the tokenizers library itself, on small made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from bizlens.llm import packing, token_counts, token_files
from bizlens.llm.tokens import load_tokenizer, read_vocabulary

from .texts import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.fixture(scope="module")
def encoded() -> list[tuple]:
    tokenizer = load_tokenizer(read_vocabulary())
    return [(row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids) for row in documents()]


def test_counts_equal_the_library(docs, encoded):
    want = Counter((doc, len((row[1] or "").encode()), len(ids)) for (doc, ids), row in zip(encoded, documents()))
    assert Counter(map(tuple, token_counts.token_counts(docs).collect())) == want
    assert token_counts.token_counts(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, docs, encoded, scratch_dir):
    token_files.write_token_files(docs, f"{scratch_dir}/tokens")
    rows = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert Counter((r.doc_id, tuple(r.tokens)) for r in rows) == Counter((doc, (*ids, 2)) for doc, ids in encoded)
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(r.tokens))
        at += r.n_tokens
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)
    sums = token_files.token_digests(spark, f"{scratch_dir}/tokens").collect()
    assert {(r.start, r.ids_crc32) for r in sums} == {(r.start, crc32(np.array(r.tokens, "<u4").tobytes())) for r in rows}


def test_token_files_without_documents(spark, docs, scratch_dir):
    token_files.write_token_files(docs.limit(0), f"{scratch_dir}/tokens")
    assert token_files.read_token_files(spark, f"{scratch_dir}/tokens").count() == 0


def test_token_file_layout(spark, docs, scratch_dir):
    token_files.write_token_files(docs.coalesce(1), f"{scratch_dir}/tokens")
    import glob

    kinds = defaultdict(set)
    for path in glob.glob(f"{scratch_dir}/tokens/part-*.parquet"):
        group = pq.ParquetFile(path).metadata.row_group(0)
        for i in range(group.num_columns):
            column = group.column(i)
            kinds[column.path_in_schema.split(".")[0]].update(column.encodings)
            assert column.has_offset_index
    assert "DELTA_BINARY_PACKED" in kinds["doc_id"] and "DELTA_BINARY_PACKED" in kinds["n_tokens"]
    assert any("DICTIONARY" in encoding for encoding in kinds["tokens"])


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packing_keeps_every_token_once(docs, encoded, capacity):
    rows = packing.pack_sequences(docs, capacity).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id, r.doc_tokens].append((r.start, ids))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity and at & (at - 1) == 0
    want = defaultdict(list)
    for doc, ids in encoded:
        want[doc, len(ids) + 1] += [*ids, 2]
    for key, ids in want.items():
        assert Counter(i for _, piece in found[key] for i in piece) == Counter(ids)
    unique = {k: v for k, v in found.items() if len(want[k]) == k[1]}
    assert all([i for _, piece in sorted(v) for i in piece] == want[k] for k, v in unique.items())
    assert packing.pack_sequences(docs.limit(0)).count() == 0


def test_differencing_balances_better_than_dealing_out():
    sizes = [int(x) for x in np.random.default_rng(3).lognormal(5, 1, 400)]
    sums = [sum(sizes[i] for i in window) for window in packing.balanced(sizes, 20)]
    dealt = [sum(sorted(sizes)[i::20]) for i in range(20)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < (max(dealt) - min(dealt)) / 5
    assert packing.balanced([], 2) == [[], []]
