"""Byte-level BPE against the library that the vocabulary was made for; token alignment against a plain version."""

import base64
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.byte_bpe import SPLIT, decode_ids, encode_texts, piece_model, read_ranks
from ledgerline.llm.storage import stored
from ledgerline.llm.token_alignment import align_texts, byte_letters, pair_counts, rate_links

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd_texts():
    """Random strings, made up to mix kinds of white space, endings, signs, letters and special tokens."""
    rng = random.Random(8)
    parts = [*" \n\t\r\x00\x1c\x85\xa0　▁'.,;1²é日\U0001f600()*", "  ", "'s", "'t", " the", "<|endoftext|>", "<s>", "<0x41>", "x"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)] + ["ab" * 50_000, " " * 5000]


@pytest.fixture(scope="module")
def texts(spark, docs, odd_texts):
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    return docs.select("doc_id", "text", "size", "kept").unionByName(more, allowMissingColumns=True)


def test_byte_tokens_are_those_of_the_vocabularys_own_library(texts, empty):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    model = piece_model(read_ranks(path))
    got = Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in decode_ids(encode_texts(texts, model), model).collect())
    assert got == Counter((r.doc_id, tuple(own.encode_ordinary(r.text or "")), (r.text or "").encode())
                          for r in texts.collect())
    assert decode_ids(encode_texts(empty, model), model).count() == 0


def test_null_ids_decode_to_nothing(spark):
    model = piece_model(read_ranks())
    rows = spark.createDataFrame([(1, None, "old"), (2, [], None)], "doc_id int, ids array<int>, decoded string")
    assert [bytes(r.decoded) for r in decode_ids(rows, model).collect()] == [b"", b""]


def test_ranks_must_be_complete():
    with pytest.raises(ValueError):
        piece_model({b"a": 0, b"b": 1})


def _aligned(a, b, letters, text):
    """Groups and links of one text, by comparing every two ranges."""
    whole = f" {text}".encode()
    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b_ids, map(b.id_to_piece, b_ids))]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == whole:
        return "", []
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((a_ids[i:k], b_ids[j:m]))
        links += [(a_ids[x], b_ids[y]) for x in range(i, k) for y in range(j, m)
                  if max(a_ends[x] - len(a_bytes[x]), b_ends[y] - len(b_bytes[y])) < min(a_ends[x], b_ends[y])]
        i, j = k, m
    return ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups), links


def test_alignment(texts, empty):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        a_spec = file.read()
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        b_model = file.read()
    a, b = Tokenizer.from_str(a_spec), sentencepiece.SentencePieceProcessor(model_proto=b_model)
    a.encode_special_tokens = True
    short = texts.where("text is null or length(text) < 50000")
    want = [(r.doc_id, *_aligned(a, b, byte_letters(), r.text or "")) for r in short.collect()]
    aligned = stored(align_texts(short, a_spec, b_model), "aligned")
    assert Counter((r.doc_id, r.groups) for r in aligned.collect()) == Counter((i, g) for i, g, _ in want)
    counts = Counter(link for _, _, links in want for link in links)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    assert {(r.a, r.b): (r.n, r.best) for r in pair_counts(aligned).collect()} == {
        (x, y): (n, n == highest[y]) for (x, y), n in counts.items()}
    rated = rate_links(aligned.withColumn("groups_sha256", F.sha2("groups", 256)).select(
        "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "block", "links", "pairs"))
    assert Counter((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in rated.collect()) == Counter(
        (i, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for i, _, links in want)
    nothing = stored(align_texts(empty, a_spec, b_model), "aligned")
    assert nothing.count() == pair_counts(nothing).count() == 0
