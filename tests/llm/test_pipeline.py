"""The corpus pipeline as a whole, over texts made up for the test."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def _corpus():
    rng = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
    texts = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(60)]
    near = [" ".join([*t.split()[:60], "changed", *t.split()[61:]]) for t in texts[:10]]
    return [(i, t, "en", f"s{i % 4}") for i, t in enumerate([*texts, *texts[10:20], *near, "too short", "", None])]


def _run(spark, rows, folder):
    """The ids that each stage but the last leaves, and the packed pieces."""
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        left.append(Counter(r.doc_id for r in docs.select("doc_id").collect()))
    return left


def test_stages_leave_one_document_of_each_group_also_where_rows_repeat(spark, tmp_path):
    rows = _corpus()
    (tmp_path / "plain").mkdir()
    (tmp_path / "doubled").mkdir()
    good, distinct, apart, mixed, packed = _run(spark, rows, tmp_path / "plain")
    assert good == Counter(range(80))
    assert distinct == Counter([*range(60), *range(70, 80)])
    assert apart == Counter(range(60))
    assert set(mixed) <= set(range(60)) and max(mixed.values()) <= 3
    assert packed == mixed
    twice = _run(spark, [*rows, *rows], tmp_path / "doubled")
    assert twice[0] == good + good and twice[1:] == [distinct, apart, mixed, packed]


def test_no_documents(spark, tmp_path):
    assert not any(_run(spark, [], tmp_path))
