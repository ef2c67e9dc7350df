"""Find the usual spelling of words that differ from another word by one character.

Two words can only be that near if one of two non-overlapping pairs of letters
(bigrams) of the one also stands in the other, shifted by one place at most.
The change then lies before or behind that bigram, so the words are equal from
it to one of their ends.  Choosing rare bigrams and comparing those ends keeps
the number of words to compare small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow_text import text_slices
from ledgerline.llm.storage import stored
from ledgerline.operators.graph import walk_to_root

RUNS = re.compile("[a-zÀ-ÿ]+").findall
#: Distinct words that a task counts before it passes them on.
MOST_COUNTED = 300_000
#: The word up to the end of the bigram at ``place``, and from its start on, marked apart.
ENDS = "array(concat('<', substring(word, 1, place + 2)), concat('>', substring(word, place + 1)))"


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: runs of the letters A-Z, a-z and U+00C0 to U+00FF in all texts, with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              ["word", "n"])

        for _, texts in text_slices(batches):
            for text in texts:
                found.update(RUNS((text or b"").lower().decode("utf-8", "replace")))
            if len(found) > MOST_COUNTED:
                yield passed_on()
                found.clear()
        yield passed_on()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cheapest_apart(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two of ``places`` (ascending) that are two or more apart and cost least together."""
    chosen, least = (0, 0), None
    single, behind = None, 0
    for i, place in enumerate(places):
        # The cheapest single place that ends before this one begins.
        while places[behind] <= place - 2:
            if single is None or costs[behind] < costs[single]:
                single = behind
            behind += 1
        if single is not None and (least is None or costs[single] + costs[i] < least):
            chosen, least = (places[single], place), costs[single] + costs[i]
    return chosen


def bigram_marks(word: str, frequency: dict[str, int]) -> tuple[tuple[int, str], list[int], tuple[int, int]]:
    """The third-rarest bigram of ``word``, the places of all up to it, and two of those that don't overlap.

    Three bigrams always hold two that don't overlap.  A bigram as rare as the
    third counts with it, wherever it stands.
    """
    order = [(frequency[word[i:i + 2]], word[i:i + 2]) for i in range(len(word) - 1)]
    last = sorted(order)[2]
    places = [i for i, key in enumerate(order) if key <= last]
    return last, places, cheapest_apart(places, [order[i][0] for i in places])


def letter_parity(word: str) -> int:
    """Which letters ``word`` has an odd number of, as a signed 64-bit number.

    One inserted, deleted or replaced character turns two bits at most.
    """
    bits = 0
    for letter in word:
        bits ^= 1 << (ord(letter) & 63)
    return bits - (1 << 64) if bits >> 63 else bits


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``: all pairs of ``words`` one character apart, in both directions.

    ``words`` holds distinct words of four or more characters, and their counts
    ``n``.  The table of bigrams is bounded by the square of the alphabet.
    """
    frequency = {r.gram: r.n for r in words.select(F.explode(F.expr(
        "transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
        .groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            marks = [bigram_marks(word, frequency) for word in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f"{n:019d}{gram}" for (n, gram), _, _ in marks]),
                 pa.array([places for _, places, _ in marks], pa.list_(pa.int32())),
                 pa.array([pivots for _, _, pivots in marks], pa.list_(pa.int32())),
                 pa.array(map(letter_parity, found), pa.int64())],
                ["word", "n", "last", "places", "pivots", "letters"])

    marked = stored(words.select("word", "n").mapInArrow(
        mark, "word string, n long, last string, places array<int>, pivots array<int>, letters long"), "word-bigrams")
    # One inserted, deleted or replaced character changes the length by one at most.
    pivots = (marked.select("word", "n", "last", "letters", F.explode("pivots").alias("place"))
              .select("word", "n", "last", "letters", F.explode(F.expr(ENDS)).alias("end"))
              .select("word", "n", "last", "letters", F.explode(F.expr(
                  "transform(array(-1, 0, 1), more -> xxhash64(end, length(word) + more))")).alias("mark")))
    others = (marked.select("word", "n", "last", "letters", F.explode("places").alias("place"))
              .select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"),
                      F.col("letters").alias("other_letters"), F.explode(F.expr(ENDS)).alias("end"),
                      F.length("word").alias("length"))
              .select("other", "other_n", "other_last", "other_letters", F.xxhash64("end", "length").alias("other_mark")))
    # Of two near words, the one whose third bigram is rarer has a pivot among the other's rare bigrams.
    # The cheap tests come first: distances are only computed for pairs that pass them.
    likely = ((F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2)
              & (F.col("last") <= F.col("other_last")))
    near = F.when(likely, F.levenshtein("word", "other", 1) == 1).otherwise(False)
    found = pivots.join(others, (F.col("mark") == F.col("other_mark")) & near)
    pair = found.select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other"),
                        F.when(F.col("word") < F.col("other"), F.col("n")).otherwise(F.col("other_n")).alias("n"),
                        F.when(F.col("word") < F.col("other"), F.col("other_n")).otherwise(F.col("n")).alias("other_n"))
    pairs = pair.distinct()
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                            F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """The usual spelling of every word of ``docs``.

    Words have ``shortest`` characters or more (four at least) and occur
    ``least`` times or more.  A word's ``form`` is the most frequent word one
    character away (of equals, the first in code-point order), if that one occurs
    ``times`` times as often; ``root`` follows the forms to the last.  Returns
    ``word, form, root, n, n_near, form_n``, with null ``form`` and ``form_n``
    where there is none.  Null and empty texts have no words, repeated rows
    count again, other columns are ignored, and an empty table gives an empty
    result.
    """
    if shortest < 4 or times < 2:
        raise ValueError("words must have four characters or more, and a form must be twice as frequent or more")
    words = stored(count_words(docs).where((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word"))).alias("best"))
    best_n = -F.col("best.rank")
    usual = best_n >= times * F.col("n")
    forms = stored(words.join(near.withColumnRenamed("word", "_word"), F.col("word") == F.col("_word"), "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, best_n).alias("form_n")), "word-forms")
    # Words without a form are roots, and take no part in following the others.
    linked = forms.where("form is not null").select("word", "form")
    last = linked.select(F.col("word").alias("_last"), F.col("form").alias("_root"))
    roots = (walk_to_root(linked, "word", "form").join(last, F.col("top") == F.col("_last"))
             .select(F.col("word").alias("_word"), "_root"))
    return (forms.join(roots, F.col("word") == F.col("_word"), "left")
            .select("word", "form", F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n"))
