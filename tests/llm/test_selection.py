"""Quality rules and source mix."""

import re
from collections import Counter, defaultdict
from math import comb

from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.quality import allowed_failures, certified_cutoffs, rate_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_and_base_rule(spark, docs, rows, empty):
    labels = spark.createDataFrame([(rows[0][0], 1), (rows[1][0], None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in rate_quality(docs, labels).collect()}
    for doc_id, text, *_ in rows:
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        repeats = len({i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)})
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeats)
        assert r.base_failed == (len(w) < 50 or 100 * repeats > 50 * len(w)) and r.kept == (not r.base_failed)
    assert rate_quality(empty, labels).count() == 0


def test_allowed_failures_is_the_exact_binomial_bound(spark):
    for good, error, rate in [(0, .05, .01), (100, .05, .01), (298, .05, .01), (299, .05, .01), (2000, .01, .02)]:
        total, want = 0.0, -1
        for k in range(good + 1):
            total += comb(good, k) * rate ** k * (1 - rate) ** (good - k)
            if total > error:
                break
            want = k
        found = spark.range(1).select(F.lit(float(good)).alias("good"), F.lit(error).alias("error"))
        assert found.select(allowed_failures("good", "error", rate)).first()[0] == (want if good else -1)


def test_cutoffs_split_good_from_bad_where_labels_suffice(spark):
    measured = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3900, "en").alias("lang"),
                                        F.when(F.col("id") % 4 == 0, 3.0).otherwise(0.1).alias("harshness"))
    labels = measured.select("doc_id", F.when(F.col("harshness") > 1, 0).otherwise(1).alias("quality"))
    found = {r.lang: r.cutoff for r in certified_cutoffs(measured, labels).collect()}
    assert set(found) == {"en"} and 0.1 < found["en"] < 3.0


def test_mix(docs, rows, empty):
    size = {d: len(WORD.findall(t or "")) for d, t, *_ in rows}
    source_of = {r[0]: r[3] for r in rows}
    sizes = defaultdict(int)
    for r in [*rows, rows[0]]:
        sizes[r[3]] += size[r[0]]
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free = {}, set(names)
    while True:  # share out by weight; whoever gets too much stops at the limit, and the rest share again
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            target |= share
            break
        target |= {s: 3 * sizes[s] for s in above}
        free -= above
    got = mix_sources(docs).collect()
    taken = defaultdict(int)
    for r in got:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source])
        assert abs(r.target - target[source]) < 1e-6 * max(1, r.target) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    for s in names:
        assert abs(taken[s] - target[s]) <= max(size[d] for d in size if source_of[d] == s)
    assert sorted(map(tuple, mix_sources(docs.repartition(3)).collect())) == sorted(map(tuple, got))
    assert mix_sources(empty).count() == 0
