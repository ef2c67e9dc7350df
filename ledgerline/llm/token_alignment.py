"""Match the token ids of two tokenizers on the same texts.

Both tokenizers encode each text with a space before it.  Where a token of the
one and a token of the other end at the same byte, the ids are cut into groups;
inside a group, every two tokens that share a byte are linked.  How often two
ids are linked in the whole corpus tells which id of one vocabulary stands for
which of the other, for example to carry embeddings over.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from ledgerline.llm.arrow_text import text_slices
from ledgerline.llm.ragged import MOST_VALUES, Ragged, at_ends
from ledgerline.llm.storage import documents, stored

#: Words known at a time, and bytes of text aligned together; the memory of a Python worker bounds both.
MOST_WORDS = 200_000
BLOCK_BYTES = 1 << 20
#: Words with the space before them, signs up to the next space or letter, and the rest up to a word's end.
WORDS = regex.compile(r" ?\p{L}+| ?[^\p{L}\s']++(?= |\p{L}|\Z)|[^\p{L}]+\p{L}*").findall
#: Pieces that join a letter with another character, or a space with a character before it.
ACROSS = regex.compile(r"\p{L}[^\p{L}]|[^\p{L}▁]\p{L}|[^▁]▁").search
ALIGNED = ("n_a long, n_b long, n_groups long, groups string, block long, links array<int>, "
           "pairs array<struct<a: int, b: int, n: long>>")
TOTALS = "n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Visible characters of Latin-1 stand for themselves, all others for
    characters from number 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def common_ends(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Where tokens of both lists end, and how many tokens of each list lie before that."""
    a_at = dict(zip(a_ends, range(1, len(a_ends) + 1)))
    b_at = dict(zip(b_ends, range(1, len(b_ends) + 1)))
    ends = sorted(a_at.keys() & b_at.keys())
    return ends, list(map(a_at.__getitem__, ends)), list(map(b_at.__getitem__, ends))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the tokens that share a byte, and where they cease to.

    Each stretch of bytes between two ends, of either list, belongs to one
    token of each; no other stretch belongs to the same two.
    """
    ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")  # two sorted runs, merged
    ends = ends[np.diff(ends, prepend=0) > 0]
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends), ends


@lru_cache(maxsize=1)
def aligner(a_spec: str, b_model: bytes) -> Aligner:
    """One aligner per Python worker, kept from task to task."""
    return Aligner(a_spec, b_model)


class Aligner:
    """Aligns a byte-level tokenizer (a) with a sentencepiece model (b), each distinct word once."""

    def __init__(self, a_spec: str, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(a_spec)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.a_bytes = {i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
                        for token, i in self.a.get_vocab().items()}
        model = sentencepiece_model_pb2.ModelProto.FromString(b_model)
        # The space before each text is written out, so that later words get none of their own.
        model.normalizer_spec.add_dummy_prefix = False
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.by_words = not any(ACROSS(p) for i, p in enumerate(pieces) if not (
            self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i)))
        self.a_lengths = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_lengths[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 3), np.int64)
        self.links = Ragged("q")

    def _changed(self, words: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> list[int]:
        """Places of the words that one of the tokenizers doesn't give back as they are."""
        plain = [word.encode() for word in words]
        lengths = list(map(len, plain))
        # Nearly always all words come back, and comparing them in a row settles it.
        for ids, tokens, sizes in ((a_ids, self.a_bytes, self.a_lengths), (b_ids, self.b_bytes, self.b_lengths)):
            flat = list(chain.from_iterable(ids))
            ends = np.concatenate(([0], np.cumsum(sizes[flat])))[np.cumsum(list(map(len, ids)))]
            if b"".join(map(tokens.__getitem__, flat)) != b"".join(plain) or (ends != np.cumsum(lengths)).any():
                break
        else:
            return []
        return [i for i, (word, a, b) in enumerate(zip(plain, a_ids, b_ids))
                if not b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == word]

    def _learn(self, words: list[str]) -> None:
        """Align new words; one whose bytes don't come back counts minus one tokens."""
        a_ids = [found.ids for found in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b_ids = self.b.encode(words, num_threads=1)
        bad = self._changed(words, a_ids, b_ids) if words else []
        for i in bad:
            a_ids[i] = b_ids[i] = []
        n_a, n_b = np.array(list(map(len, a_ids)), np.int64), np.array(list(map(len, b_ids)), np.int64)
        a = np.fromiter(chain.from_iterable(a_ids), np.int64, n_a.sum())
        b = np.fromiter(chain.from_iterable(b_ids), np.int64, n_b.sum())
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        # All words lie one after the other; each ends where both tokenizers end a token.
        word_ends = np.concatenate(([0], a_ends))[np.cumsum(n_a)]
        ends, a_cuts, b_cuts = common_ends(a_ends.tolist(), b_ends.tolist())
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups = [f"{','.join(a_text[i:j])}|{','.join(b_text[k:m])}"
                  for i, j, k, m in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)]
        group_ends = np.searchsorted(ends, word_ends, "right").tolist()
        self.groups += [";".join(groups[i:j]) for i, j in zip([0, *group_ends], group_ends)]
        of_a, of_b, link_ends = overlaps(a_ends, b_ends)
        n_links = np.diff(np.searchsorted(link_ends, word_ends, "right"), prepend=0)
        self.links.extend(a[of_a] << 32 | b[of_b], n_links)
        sizes = np.stack([n_a, n_b, np.diff(group_ends, prepend=0)], 1)
        sizes[bad] = -1, 0, 0
        self.sizes = np.concatenate([self.sizes, sizes])
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))

    def align(self, texts: list[str], block: int) -> pa.RecordBatch:
        """A row for each text; the first also has the block's linked pairs, to which ``links`` point."""
        if len(self.words) > MOST_WORDS or len(self.links.values) > MOST_VALUES:
            self._forget()
        split = WORDS if self.by_words else lambda text: [text]
        words = [split(f" {text}") if text else [] for text in texts]
        self._learn(list(set(chain.from_iterable(words)).difference(self.words)))
        rows = [np.fromiter(map(self.words.__getitem__, found), np.int64, len(found)) for found in words]
        sizes = self.sizes
        whole = [not len(r) or sizes[r, 0].min() >= 0 for r in rows]
        rows = [r if good else r[:0] for r, good in zip(rows, whole)]
        totals = np.array([sizes[r].sum(0) for r in rows]).reshape(-1, 3)
        links, after = self.links.take(np.concatenate([*rows, np.zeros(0, np.int64)]))
        numbered = pa.array(links).dictionary_encode()
        linked = numbered.dictionary.to_numpy()
        counts = np.bincount(numbered.indices.to_numpy(), minlength=len(linked))
        pairs = pa.StructArray.from_arrays(
            [(linked >> 32).astype(np.int32), (linked & 0xFFFFFFFF).astype(np.int32), counts], ["a", "b", "n"])
        return pa.RecordBatch.from_pydict({
            "n_a": totals[:, 0], "n_b": totals[:, 1], "n_groups": totals[:, 2],
            "groups": [";".join(map(self.groups.__getitem__, r.tolist())) for r in rows],
            "block": np.full(len(texts), block),
            "links": pa.ListArray.from_arrays(at_ends(after, list(map(len, rows))).astype(np.int32), numbered.indices),
            "pairs": pa.ListArray.from_arrays(pa.array([0, *[len(linked)] * len(texts)], pa.int32()), pairs,
                                              mask=pa.array([False, *[True] * (len(texts) - 1)]))})


def align_texts(docs: DataFrame, a_spec: str, b_model: bytes) -> DataFrame:
    """The token ids of every text by both tokenizers, in groups that cover the same bytes.

    ``a_spec`` is the content of a byte-level tokenizer file, ``b_model`` that of
    a sentencepiece model.  Returns for each row of ``docs``:

    - ``doc_id``, and the numbers ``n_a``, ``n_b`` and ``n_groups`` of tokens and groups;
    - ``groups``: the ids as text, such as ``5,8|3;9|2,4`` for two groups;
    - ``block``, ``links``, ``pairs``: rows of a block share a list of linked
      ids (a, b) and their count n, which its first row holds; ``links`` has a
      place in that list for each link of the text.

    Null and empty texts have no tokens, and neither do texts whose bytes one of
    the tokenizers doesn't give back.  Repeated rows are aligned each, other
    columns are ignored, and an empty table gives an empty result.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        for block, (rows, texts) in enumerate(text_slices(batches, limit=BLOCK_BYTES), first):
            found = aligner(a_spec, b_model).align([(t or b"").decode("utf-8", "replace") for t in texts], block)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *found.columns], ["doc_id", *found.schema.names])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(align, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, n, best)``: how often two ids are linked, and whether no other a is linked more often with b."""
    counts = (aligned.where("pairs is not null").select(F.explode("pairs").alias("p"))
              .groupBy("p.a", "p.b").agg(F.sum("p.n").alias("n")))
    highest = counts.groupBy(F.col("b").alias("_b")).agg(F.max("n").alias("_most"))
    return counts.join(highest, F.col("b") == F.col("_b")).select("a", "b", "n", (F.col("n") == F.col("_most")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """For each text, what the whole corpus says about its links.

    ``aligned`` is a stored result of :func:`align_texts`, with ``groups_sha256``
    in place of ``groups``.  Adds ``n_links``, ``n_best`` (links that are the
    most frequent of their b) and ``count_sum`` (the counts of all links).
    Counts travel once for each block and pair, not for each link.
    """
    used = (aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "p"))
            .select("block", "place", F.col("p.a").alias("_a"), F.col("p.b").alias("_b")))
    counts = pair_counts(aligned)
    rated = (used.join(counts, (F.col("_a") == F.col("a")) & (F.col("_b") == F.col("b")))
             .select(F.col("block").alias("of_block"), "place", "n", "best"))
    texts = aligned.drop("pairs")

    def total(texts: pa.Table, rated: pa.Table) -> pa.Table:
        counts, best = np.zeros(len(rated), np.int64), np.zeros(len(rated), np.int64)
        places = rated["place"].to_numpy()
        counts[places], best[places] = rated["n"].to_numpy(), rated["best"].to_numpy()
        links = texts["links"].combine_chunks()
        ends, places = links.offsets.to_numpy(), links.values.to_numpy()

        def sums(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(values[places])))[ends])

        return (texts.drop_columns(["block", "links"]).append_column("n_links", pa.array(np.diff(ends), pa.int64()))
                .append_column("n_best", pa.array(sums(best))).append_column("count_sum", pa.array(sums(counts))))

    kind = aligned.schema["doc_id"].dataType.simpleString()
    return (texts.groupBy("block").cogroup(rated.groupBy("of_block"))
            .applyInArrow(total, f"doc_id {kind}, {TOTALS}"))


def document_alignment(spark: SparkSession, data_dir: str, a_path: str | None = None,
                       b_path: str | None = None) -> DataFrame:
    """Alignment figures of every document.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups_sha256`` (empty for a text without tokens).
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        a_spec = file.read()
    with open(b_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        b_model = file.read()
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_texts(documents(spark, data_dir), a_spec, b_model).select(
        "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "block", "links", "pairs")
    return rate_links(stored(aligned, "aligned-tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
