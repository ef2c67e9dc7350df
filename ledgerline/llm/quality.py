"""Reject low-quality text by rules whose strictness is certified on labels.

Each rule compares one measure of a document with its limit.  A strictness
scales all limits together: the higher, the more documents fail.  For each
language, labelled documents decide how strict the rules may be.  Going from
lenient to strict, a step is certified while an exact binomial test shows that
at most ``MOST_REJECTED`` of good documents fail; the first step that is not
certified ends the sequence, so the steps need no correction among each other,
and the error level is divided by the number of languages.  All certified steps
hold together with probability ``1 - ERROR``, so any of them may be chosen: the
one that best separates good from bad documents is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import documents, stored

MOST_REJECTED = 0.01
ERROR = 0.05
LEAST_WORDS = 50
#: What a measure may reach at strictness 1: symbols and capitals per
#: character of words, repeated lines per line, repeated words per word.
LIMITS = {"symbols": 0.02, "capitals": 0.2, "lines": 0.3, "repeats": 0.3}
STRICTNESS = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0]


#: Hashes of the 3-word windows of ``words``, and how many words lie in a window
#: that is found twice or more.  Only texts with such a window are sorted: a
#: window's position replaces the low bits of its hash, so that sorting plain
#: numbers brings equal windows together.
WINDOWS = """if(size(words) < 3, cast(array() as array<bigint>),
    slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))),
          1, size(words) - 2))"""
SORTED_WINDOWS = """if(size(array_distinct(windows)) = size(windows), cast(array() as array<bigint>),
    sort_array(transform(windows, (h, i) -> shiftleft(shiftright(h, bits), bits) + i)))"""
REPEATED_AT = """sort_array(transform(
    filter(sorted, (h, i) ->
        (i > 0 and shiftright(h, bits) = shiftright(get(sorted, i - 1), bits))
        or (i < size(sorted) - 1 and shiftright(h, bits) = shiftright(get(sorted, i + 1), bits))),
    h -> h & (shiftleft(1L, bits) - 1)))"""
REPEATED_WORDS = """aggregate(
    transform(repeated, (at, i) -> least(3L, coalesce(get(repeated, i + 1) - at, 3L))), 0L, (n, x) -> n + x)"""


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts for each document; words are split at ASCII white space.

    Returns ``doc_id``, ``lang``, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_capitals``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words``
    (words in a 3-word window found at least twice).  All are 0 for a null
    text.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return (
        docs.select(
            "doc_id", "lang",
            F.when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, r"\s+")).alias("words"),
            F.length(F.regexp_replace(text, r"\s+", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            lines.alias("lines"))
        .withColumn("windows", F.expr(WINDOWS))
        .withColumn("bits", F.ceil(F.log2(F.size("words") + 1)).cast("int"))
        .withColumn("sorted", F.expr(SORTED_WINDOWS))
        .withColumn("repeated", F.expr(REPEATED_AT))
        .select("doc_id", "lang", F.size("words").cast("long").alias("n_words"), "word_chars",
                "n_symbols", "n_capitals", F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.expr(REPEATED_WORDS).alias("n_repeat_words")))


def _harshness() -> Column:
    """The strictness from which on a document fails: its worst measure against its limit."""
    per = {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"),
           "lines": ("n_dup_lines", "n_lines"), "repeats": ("n_repeat_words", "n_words")}
    return F.greatest(*[F.coalesce(F.try_divide(F.col(a), F.col(b)) / LIMITS[k], F.lit(0.0))
                        for k, (a, b) in per.items()])


def allowed_failures(good: str, error: str, rate: float) -> Column:
    """The most failures among ``good`` documents that still certify ``rate``.

    That is the largest k with P(X <= k) <= ``error`` for X binomial over
    ``good`` trials of probability ``rate``, or -1.  Probabilities are added
    up from k = 0 as logarithms, which stay exact for large samples.
    """
    return F.expr(f"""aggregate(
        sequence(0L, cast({good} * {rate} as bigint)),
        named_struct('term', {good} * ln(1 - {rate}), 'total', cast('-Infinity' as double), 'most', -1L),
        (s, k) -> named_struct(
            'term', s.term + ln(greatest({good} - k, 1e-300D) / (k + 1)) + ln({rate} / (1 - {rate})),
            'total', greatest(s.total, s.term) + ln(1 + exp(-abs(if(k = 0, 1e9D, s.total - s.term)))),
            'most', if(s.most = k - 1 and greatest(s.total, s.term)
                       + ln(1 + exp(-abs(if(k = 0, 1e9D, s.total - s.term)))) <= ln({error}), k, s.most)),
        s -> s.most)""")


def certified_cutoffs(measured: DataFrame, labels: DataFrame, rate: float = MOST_REJECTED,
                      error: float = ERROR) -> DataFrame:
    """``(lang, cutoff)``: from which harshness on a language's documents fail.

    ``measured`` has ``doc_id``, ``lang`` and ``harshness``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).  Repeated rows are
    one trial.  A language with too few labels to certify any step has no row.
    """
    known = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_id"), "quality")
    held = (measured.join(known, F.col("doc_id") == F.col("_id"))
            .select("doc_id", "lang", "harshness", "quality").distinct())
    steps = [(f"g{i}", f"b{i}", c) for i, c in enumerate(STRICTNESS)]
    counts = held.groupBy("lang").agg(
        F.sum("quality").cast("double").alias("good"), F.sum(1 - F.col("quality")).cast("double").alias("bad"),
        *[F.count_if((F.col("harshness") > c) & (F.col("quality") == 1)).alias(g) for g, _, c in steps],
        *[F.count_if((F.col("harshness") > c) & (F.col("quality") == 0)).alias(b) for _, b, c in steps])
    languages = Window.partitionBy()
    tested = (counts.withColumn("error", F.lit(error) / F.count(F.lit(1)).over(languages))
              .withColumn("allowed", allowed_failures("good", "error", rate))
              .select("lang", "good", "bad", "allowed", F.explode(F.array(*[
                  F.struct(F.lit(c).alias("cutoff"), F.col(g).alias("good_out"), F.col(b).alias("bad_out"))
                  for g, b, c in steps])).alias("step"))
              .select("lang", "good", "bad", "allowed", "step.*"))
    from_lenient = Window.partitionBy("lang").orderBy(F.desc("cutoff"))
    gain = F.col("bad_out") / F.greatest("bad", F.lit(1.0)) - F.col("good_out") / F.greatest("good", F.lit(1.0))
    return (tested.withColumn("held", F.min((F.col("good_out") <= F.col("allowed")).cast("int")).over(from_lenient))
            .where("held = 1")
            .groupBy("lang").agg(F.max(F.struct(gain.alias("gain"), "cutoff"))["cutoff"].alias("cutoff")))


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of ``text_measures`` with ``base_failed`` and ``kept``.

    ``base_failed`` marks fewer than ``LEAST_WORDS`` words, or more than half
    of the words in repeated windows.  The labels that certify the cutoffs are
    those of documents that pass it.  A document without a certified cutoff for
    its language (null is one of its own) is kept unless ``base_failed``.
    """
    measured = stored(text_measures(docs), "text-measures").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ).withColumn("harshness", _harshness())
    cutoffs = stored(certified_cutoffs(measured.where("not base_failed"), labels), "quality-cutoffs")
    known = cutoffs.select(F.col("lang").alias("_lang"), "cutoff")
    return (measured.join(known, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~F.coalesce(F.col("harshness") > F.col("cutoff"), F.lit(False)))
                    .alias("kept"), "harshness", "cutoff"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and verdict of each document."""
    return rate_quality(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
