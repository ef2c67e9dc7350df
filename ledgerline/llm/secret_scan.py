"""Find credentials in texts.

All rules are searched at once: one automaton reads every byte of a line and
tells whether it holds a match of any rule.  Only such lines are then matched
rule by rule for the exact spans.  No rule matches across lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrow_text import text_slices
from ledgerline.llm.automaton import any_case, compile_patterns
from ledgerline.llm.storage import documents

_NAMES = any_case("password|passwd|secret|token|api_?key")
_VALUE = "[A-Za-z0-9+/_.=-]"
#: For each kind its pattern, the group whose length counts, and its least length.
RULES = {
    "assign": (rf"""({_NAMES})["']?\x20*[:=]\x20*["']?({_VALUE}+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
    "github": ("gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    "google": ("AIza[A-Za-z0-9_-]+", 0, 39),
    "slack": ("xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    "private_key": ("-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
}
BASE = ["assign", "access", "hex"]
#: How each kind of match begins, for the automaton: repeats at the end are cut to one.  Long
#: counted repeats would multiply its states, so only a rule without a prefix counts them.
SEARCHED = [re.sub(r"\+(\)?)$", (f"{{{least}}}" if pattern.startswith("[") else "") + r"\1", pattern)
            for pattern, _, least in RULES.values()]
SPANS = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: kind, start and end (exclusive) of each match, in code points.

    Spans are in order of start, then of ``RULES``.  Matches of one kind
    don't overlap, and those too short for their rule are left out.  A null
    or empty text has no spans.
    """
    automaton = compile_patterns(SEARCHED)
    rules = [(kind, re.compile(pattern).finditer, group, least) for kind, (pattern, group, least) in RULES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, found = automaton.rows()

        def spans(text: bytes | None) -> list[dict]:
            out, at = [], 0
            lines = (text or b"").split(b"\n")
            hits = [i for i, line in enumerate(lines)
                    if reduce(getitem, line.translate(automaton.classes), first) is found]
            if not hits:
                return out
            hit = set(hits)
            for i, line in enumerate(x.decode("utf-8", "replace") for x in lines):
                if i in hit:
                    out += [(at + m.start(), k, at + m.end(), kind) for k, (kind, matches, group, least)
                            in enumerate(rules) for m in matches(line) if m.end(group) - m.start(group) >= least]
                at += len(line) + 1
            return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(out)]

        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([spans(t) for t in texts], pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SPANS)


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found = find_secrets(documents(spark, data_dir))
    return found.select(
        "doc_id",
        *[F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(_listed(_of_kinds(BASE)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
