"""Token ids of texts by a byte-level BPE vocabulary, and texts from token ids.

The vocabulary, a file of byte strings and their ranks, is turned into a
sentencepiece model: each byte stands as one character, and a piece scores its negative rank, so that the model joins the same pairs in the
same order.  Texts are split by a pattern first, and each part is encoded alone.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerline.llm.arrow_text import text_slices
from ledgerline.llm.ragged import MOST_VALUES, MOST_WORDS, Ragged, at_ends
from ledgerline.llm.storage import documents

#: How texts are split before encoding: English endings, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NORMAL, UNKNOWN, BPE = 1, 2, 2


def as_characters(data: bytes) -> str:
    """A byte is the character of its number; 0, which no piece may hold, is number 256."""
    return data.decode("latin-1").replace("\0", "\u0100")


def as_bytes(characters: str) -> bytes:
    return characters.replace("\u0100", "\0").encode("latin-1")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks of a vocabulary file, by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece model that encodes by ``ranks``; the ids are the ranks.

    The ranks must count from 0 without gaps and name every single byte.  The
    library asks for an unknown piece; it gets the id after the last rank and
    is never used, because every byte is known.
    """
    if sorted(ranks.values()) != list(range(len(ranks))) or not all(bytes([b]) in ranks for b in range(256)):
        raise ValueError("ranks must count from 0 without gaps and name every single byte")
    model = sentencepiece_model_pb2.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=as_characters(token), score=-rank, type=NORMAL)
    model.pieces.add(piece="<unknown>", score=0, type=UNKNOWN)
    model.trainer_spec.model_type = BPE
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.unk_piece = "<unknown>"
    spec = model.normalizer_spec
    spec.name = "identity"
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=1)
def byte_encoder(model: bytes, pattern: str) -> ByteEncoder:
    """One encoder per Python worker, kept from task to task."""
    return ByteEncoder(model, pattern)


class ByteEncoder:
    """Encodes and decodes with a model of :func:`piece_model`."""

    def __init__(self, model: bytes, pattern: str):
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        self.tokens = [as_bytes(self.pieces.id_to_piece(i)) for i in range(len(self.pieces) - 1)]
        self._forget()

    def _forget(self) -> None:
        self.parts: dict[str, int] = {}
        self.ids = Ragged("I")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin and end."""
        if len(self.parts) > MOST_WORDS or len(self.ids.values) > MOST_VALUES:
            self._forget()
        parts = list(map(self.split, texts))
        new = list(set(chain.from_iterable(parts)).difference(self.parts))
        found = self.pieces.encode([as_characters(part.encode()) for part in new], num_threads=1)
        lengths = list(map(len, found))
        self.ids.extend(np.fromiter(chain.from_iterable(found), np.uint32, sum(lengths)), lengths)
        self.parts.update(zip(new, range(len(self.parts), len(self.parts) + len(new))))
        counts = list(map(len, parts))
        rows = np.fromiter(map(self.parts.__getitem__, chain.from_iterable(parts)), np.int64, sum(counts))
        ids, after = self.ids.take(rows)
        return ids, at_ends(after, counts)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, model: bytes, pattern: str = SPLIT) -> DataFrame:
    """``doc_id`` and ``ids`` (an array of token ids) for every row of ``docs``.

    Null and empty texts have no ids.  Repeated rows are encoded each; other
    columns are ignored, and an empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            ids, ends = byte_encoder(model, pattern).encode([(t or b"").decode("utf-8", "replace") for t in texts])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))],
                ["doc_id", "ids"])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(encode, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes, pattern: str = SPLIT) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``ids`` stand for.

    No ids or a null array give no bytes.  Ids that cut a character in two
    decode to its parts, so the result is binary.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = byte_encoder(model, pattern)
            texts = [found.decode(ids.to_numpy(zero_copy_only=False).tolist() if ids is not None else [])
                     for ids in (row.values if row.is_valid else None for row in batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    plain = encoded.drop("decoded")
    return plain.mapInArrow(decode, StructType([*plain.schema.fields, StructField("decoded", BinaryType())]))


def document_byte_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the bytes that the ids decode to).
    """
    model = piece_model(read_ranks(vocabulary))
    decoded = decode_ids(encode_texts(documents(spark, data_dir), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
