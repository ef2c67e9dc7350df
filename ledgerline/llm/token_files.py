"""Write documents as files of token ids, and read them back.

A file holds the ids of consecutive documents, each closed by an end id, in
Simple-8b words, then what is needed to read any part of it: the words of each
block, escaped values, and each document's ``doc_id`` and number of ids.  All
numbers are little-endian 64-bit words; the last five give the lengths of the
parts and the format's mark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import simple8b
from ledgerline.llm.arrow_text import text_slices
from ledgerline.llm.storage import documents, new_folder, stored
from ledgerline.llm.tokens import encoder, tokenizer_spec

MARK = int.from_bytes(b"tokens8b", "little")
#: Stands for a null ``doc_id`` in a file.
NO_ID = -(1 << 63)
FILES = "shard int, path string, n_ids long"
IDS = "doc_id long, start long, ids binary"
READ_IDS = 1 << 20


def write_token_files(docs: DataFrame, folder: str, spec: str, end_id: int) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order; returns the list of files.

    Each task writes one file, of a range of documents, under a name of its
    own.  A repeated task writes another file, and the list names the one
    that counts.  Null texts are empty; null ids come first.  The result has
    ``shard`` (the files' order), ``path`` and ``n_ids``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        path = f"{base}/{uuid.uuid4().hex}.tokens"
        rest, blocks, escapes, ids, lengths = np.zeros(0, np.uint32), [], [], [], []
        n_ids = n_words = n_escapes = 0
        with store.open_output_stream(path) as file:
            def put(numbers: np.ndarray) -> None:
                nonlocal n_words, n_escapes
                words, per_block, raw = simple8b.encode(numbers)
                escaped = words >> np.uint64(60) == simple8b.ESCAPE
                words[escaped] += np.uint64(n_escapes)
                file.write(words.astype("<u8").tobytes())
                blocks.append(per_block)
                escapes.append(raw)
                n_words, n_escapes = n_words + len(words), n_escapes + len(raw)

            for rows, texts in text_slices(batches):
                found, counts = encoder(spec).encode_documents(texts, end_id)
                ids.append(rows.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
                lengths.append(counts)
                n_ids += len(found)
                rest = np.concatenate((rest, found))
                whole = len(rest) // simple8b.BLOCK * simple8b.BLOCK
                put(rest[:whole])
                rest = rest[whole:]
            put(rest)
            parts = [np.concatenate(p) if p else np.zeros(0) for p in (blocks, escapes, ids, lengths)]
            for part, kind in zip(parts, ("<i8", "<u8", "<i8", "<i8")):
                file.write(part.astype(kind).tobytes())
            file.write(np.array([n_words, len(parts[0]), len(parts[1]), len(parts[2]), MARK], "<i8").tobytes())
        if len(parts[2]):
            uri = folder.split("://")[0] + "://" + path if "://" in folder else path
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [uri], "n_ids": [n_ids]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, FILES), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of each document in the listed files.

    ``start`` counts the ids of all documents before it; ``ids`` holds its ids
    as little-endian unsigned 32-bit numbers.  A file is read in parts of about
    ``READ_IDS`` ids, or one document.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, path in ((r["before"], r["path"]) for b in batches for r in b.to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                def numbers(at: int, count: int, kind: str = "<i8") -> np.ndarray:
                    return np.frombuffer(file.read_at(8 * count, 8 * at), kind)

                end = file.size() // 8
                n_words, n_blocks, n_escapes, n_docs, mark = map(int, numbers(end - 5, 5))
                if mark != MARK:
                    raise ValueError(f"{path} is not a token file")
                per_block = numbers(n_words, n_blocks)
                escapes = numbers(n_words + n_blocks, n_escapes, "<u8")
                doc_ids = numbers(n_words + n_blocks + n_escapes, n_docs)
                ends = np.concatenate(([0], np.cumsum(numbers(n_words + n_blocks + n_escapes + n_docs, n_docs))))
                word_at = np.concatenate(([0], np.cumsum(per_block)))
                first = 0
                while first < n_docs:
                    after = max(first + 1, int(np.searchsorted(ends, ends[first] + READ_IDS)) - 1)
                    low, high = int(ends[first]) // simple8b.BLOCK, -(-int(ends[after]) // simple8b.BLOCK)
                    skipped = low * simple8b.BLOCK
                    ids = simple8b.decode(
                        numbers(int(word_at[low]), int(word_at[high] - word_at[low]), "<u8"), per_block[low:high],
                        min(int(ends[-1]), high * simple8b.BLOCK) - skipped, escapes).astype("<u4").tobytes()
                    places = ends[first:after + 1]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(doc_ids[first:after], mask=doc_ids[first:after] == NO_ID),
                        "start": pa.array(places[:-1] + before, pa.int64()),
                        "ids": pa.array([ids[4 * (a - skipped):4 * (b - skipped)]
                                         for a, b in zip(places.tolist(), places[1:].tolist())], pa.binary())})
                    first = after

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (files.select("shard", "path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
            .repartition(parts, "shard").mapInArrow(read, IDS))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Where each document lies among all token ids, read back from the files written.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32``.
    """
    files = write_token_files(documents(spark, data_dir), new_folder(spark, "token-files"),
                              tokenizer_spec(tokenizer), end_id)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
