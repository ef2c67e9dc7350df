"""Token files and packing, by exact round trips."""

import tempfile
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import packed
from ledgerline.llm import simple8b
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.tokens import tokenizer_spec


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 63).flatmap(lambda bits: st.integers(0, 2 ** bits)), max_size=400))
def test_numbers_survive_coding(numbers):
    values = np.array(numbers, np.uint64)
    words, per_block, escapes = simple8b.encode(values)
    assert (simple8b.decode(words, per_block, len(values), escapes) == values).all()


def _ids(text, end):
    return np.array([*Tokenizer.from_str(tokenizer_spec()).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_files(docs, rows, empty):
    files = write_token_files(docs, tempfile.mkdtemp(prefix="tokens-"), tokenizer_spec(), 2)
    got = read_token_files(files).orderBy("start").collect()
    want = sorted((r[0], _ids(r[1], 2).tobytes()) for r in [*rows, rows[0]])
    assert [(r.doc_id, bytes(r.ids)) for r in got] == want
    assert [r.start for r in got] == [sum(len(r.ids) for r in got[:i]) // 4 for i in range(len(got))]
    assert read_token_files(write_token_files(empty, tempfile.mkdtemp(prefix="tokens-"), tokenizer_spec(), 2)).count() == 0


def test_packing(docs, rows, empty):
    got = pack_documents(docs.where(F.col("doc_id") != rows[0][0]), tokenizer_spec(), 512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows[1:]:
        ids = _ids(text, 0)
        assert sorted(pieces[doc_id]) == [(k, a, len(ids[a:a + 512]), zlib.crc32(ids[a:a + 512]))
                                          for k, a in enumerate(range(0, len(ids), 512))]
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    assert len(sequences) <= 1 + 1.05 * sum(r.length for r in got) / 512
    assert pack_documents(empty, tokenizer_spec()).count() == 0


def test_packed_sequences_hold_the_ids_of_their_documents(spark, docs, rows):
    want = {r[0]: _ids(r[1], 0).tolist() for r in rows}
    sequences = defaultdict(list)
    for r in packed(spark, docs, "").collect():
        sequences[r.sequence_id].append((r.offset, r.doc_id, r.start, r.length, r.ids))
    assert sum(start == 0 for parts in sequences.values() for _, _, start, _, _ in parts) == len(rows) + 1
    for parts in sequences.values():
        sequence = [i for _, _, _, _, ids in sorted(parts) for i in ids]
        assert len(sequence) <= 2048
        for offset, doc_id, start, length, _ in parts:
            assert sequence[offset:offset + length] == want[doc_id][start:start + length]
