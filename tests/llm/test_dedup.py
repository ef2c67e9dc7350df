"""Copies, near copies, repeated passages and shared lines, against brute force."""

import re
from collections import defaultdict

from ledgerline.llm import repeated_passages
from ledgerline.llm.boilerplate import remove_boilerplate
from ledgerline.llm.exact_dedup import drop_copies, equal_texts
from ledgerline.llm.near_dedup import similar_documents
from ledgerline.llm.repeated_passages import remove_repeats, slice_nodes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_equal_texts(docs, rows, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in [*rows, rows[0]]:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id))
    want = sorted((doc_id, min(g)[1], len(g), doc_id == min(g)[1]) for g in groups.values() for _, doc_id in g)
    assert sorted(tuple(r)[:4] for r in equal_texts(docs).collect()) == want
    assert equal_texts(empty).count() == 0


def test_drop_copies_leaves_one_row_of_each_text(spark, docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        groups["".join(WORD.findall(r[1] or ""))].append((-len(r[1] or ""), r[0]))
    want = sorted(min(g)[1] for g in groups.values())
    assert sorted(r.doc_id for r in drop_copies(docs.union(docs)).collect()) == want
    assert drop_copies(docs).columns == docs.columns and drop_copies(empty).count() == 0
    # A repeated id: its copy of another document's text goes, its own text stays.
    odd = spark.createDataFrame([(3, "z z"), (5, "zz"), (5, "q"), (5, "q "), (None, "n"), (None, "n")], "doc_id long, text string")
    assert sorted(drop_copies(odd).collect(), key=str) == [(3, "z z"), (5, "q "), (None, "n")]


def test_similar_documents(docs, rows, empty):
    sets, group = {}, {}
    for doc_id, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        group[doc_id] = doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    want = sorted((d, len(sets[d]), group[d], group[d] == d) for d in [*sets, rows[0][0]])
    assert sorted(tuple(r) for r in similar_documents(docs).collect()) == want
    assert similar_documents(empty).count() == 0


def test_remove_repeats(docs, rows, empty):
    first, want = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        w, gone = WORD.findall(text or ""), set()
        for i in range(len(w) - 12):
            if first.setdefault(tuple(w[i:i + 13]), doc_id) < doc_id:
                gone |= set(range(i, i + 13))
        want[doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    got = remove_repeats(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert remove_repeats(empty).count() == 0


def test_slices_with_the_same_text_share_no_group_of_settled_repeats(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(40))
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 4 * len(text))
    copies = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string").repartition(2)
    settled = slice_nodes(copies, 13).where("group < 0").groupBy("group").count().collect()
    assert len(settled) >= 10 and {r["count"] for r in settled} == {1}
    got = {r.doc_id: r.n_removed for r in remove_repeats(copies).collect()}
    assert got == {i: 40 if i else 0 for i in range(40)}


def test_remove_boilerplate(docs, rows, empty):
    sites = defaultdict(set)
    for _, text, _, source, *_ in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(" ")].add(source)
    got = {r.doc_id: r for r in remove_boilerplate(docs, most_sites=4).collect()}
    for doc_id, text, *_ in rows:
        kept = text and "\n".join(x for x in text.split("\n") if not WORD.search(x) or len(sites[x.strip(" ")]) <= 4)
        assert got[doc_id].text == kept
    assert sum(r.n_removed for r in got.values()) > 0
    assert remove_boilerplate(empty).count() == 0
