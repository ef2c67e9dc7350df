"""Secrets and personal values.  All credentials and personal data here are made up for the tests."""

import random
import re
import time

from ledgerline.llm.automaton import compile_patterns
from ledgerline.llm.pseudonyms import permute, pseudonym, pseudonymize
from ledgerline.llm.secret_scan import find_secrets

SCHEMA = "doc_id long, text string, spans string"


def test_automaton_finds_what_the_patterns_find():
    patterns = ["ab+c", "(x|yy)[0-9]{2}", "q?z"]
    automaton = compile_patterns(patterns)
    start, found = automaton.rows()
    for text in ["", "abbc", "aabc", "ac", "x1", "x12", "y12", "yy1yy34", "q", "é z", "abb"]:
        state = start
        for byte in text.encode().translate(automaton.classes):
            state = state[byte]
        assert (state is found) == any(re.search(p, text) for p in patterns), text


def test_secrets(spark):
    key = "AKIA" + "Q7" * 8
    texts = ["é password: 'hunter22'\nAPI_KEY=" + "ab12" * 6, key + " " + key[:18], "token=abc token token:token:secret9",
             None, "", "-----BEGIN RSA PRIVATE KEY-----", "paſſword=abcdefgh"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in find_secrets(docs).collect()}
    assert got == {0: [("assign", "password: 'hunter22"), ("assign", "API_KEY=" + "ab12" * 6), ("hex", "ab12" * 6)],
                   1: [("access", key)], 2: [], 3: [], 4: [], 5: [("private_key", texts[5])], 6: []}


def test_secrets_are_those_that_the_rules_find_in_whole_texts(spark):
    # Texts are put together from made-up fragments.
    rng = random.Random(4)
    parts = ["password", "Secret", "api_key", "APIKEY", "token", ":", "=", " ", "  ", '"', "'", "\n", "é", "AKIA", "Q7" * 8, "ab12" * 6,
             "abc", "hunter22", "0" * 23, "ghp_" + "a1" * 18, "AIza" + "x_Y" * 12, "xoxb-", "12-ab" * 4, "-----BEGIN ", "EC PRIVATE KEY-----"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(600)]
    rules = [
        ("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+))""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24), ("github", "gh[oprsu]_[A-Za-z0-9]+", 0, 40),
        ("google", "AIza[A-Za-z0-9_-]+", 0, 39), ("slack", "xox[abprs]-[A-Za-z0-9-]+", 0, 20),
        ("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs.union(docs)).collect()}
    kinds = set()
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end(), kind) for k, (kind, pattern, group, least) in enumerate(rules)
                      for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert got[i] == [(kind, start, end) for start, _, end, kind in want], text
        kinds |= {kind for *_, kind in want}
    assert len(kinds) == len(rules)
    assert find_secrets(docs.limit(0)).count() == pseudonymize(docs.limit(0), b"key").count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(i, size, b"key", "f") for i in range(size)) == list(range(size))


def test_pseudonyms_are_valid_linked_and_leave_the_rest(spark):
    values = ["4111 1111 1111 1111", "jo.doe9@mail.example.org", "+1 (614) 555-8001", "10.20.30.40", "2001-02-28",
              "DE89 3704 0044 0532 0130 00"]
    plain = "Call 4111 1111 1111 1112 on 2001-02-30, version 3.14, 999.1.1.1, room 1234567."
    texts = [f"é {v} and again {v}." for v in values] + [plain, None, ""]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in pseudonymize(docs, b"key").collect()}
    for i, value in enumerate(values):
        new = got[i].text[2:].split(" and again ")[0]
        assert got[i].text == f"é {new} and again {new}." and new != value
        assert re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", value) or i in (1, 3)
        assert [texts[i][s.start:s.end] for s in got[i].replaced] == [value, value]
        assert pseudonym(got[i].replaced[0].kind, new, b"key")
    assert [got[i].text for i in (6, 7, 8)] == [plain, None, ""]


def _replaced(spark, texts):
    """The values found in each text, after a check that only these change."""
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    found = {}
    for r in pseudonymize(docs, b"key").collect():
        text, new, at = texts[r.doc_id], r.text, 0
        assert len(new) == len(text)
        for s in r.replaced:
            assert new[at:s.start] == text[at:s.start] and new[s.start:s.end] != text[s.start:s.end]
            at = s.end
        assert new[at:] == text[at:]
        found[r.doc_id] = [(s.kind, text[s.start:s.end]) for s in r.replaced]
    return [found[i] for i in range(len(texts))]


def test_values_beside_short_numbers_and_capitals(spark):
    # Card numbers and accounts are made up for the test or published as examples.
    card, amex, iban = "4111 1111 1111 1111", "3782 822463 10005", "ES91 2100 0418 4502 0005 1332"
    cases = [(f"{card} 12/27", [("card", card)]), (f"{card} 123", [("card", card)]), (f"No 12 {card}", [("card", card)]),
             (f"{amex} 09/28", [("card", amex)]), (f"{card} {card}", [("card", card)] * 2),
             (f"{iban} BIC CAIXESBBXXX", [("iban", iban)]), (f"{iban} CAIXESBBXXX", [("iban", iban)]),
             (f"REF AB12 {iban}", [("iban", iban)]), (f"{iban} {card} 12/27", [("iban", iban), ("card", card)]),
             ("4111 1111 1111 1112 12/27", []), ("4532 0151 1283 0367", [])]
    assert _replaced(spark, [text for text, _ in cases]) == [values for _, values in cases]


def test_phone_numbers_of_four_languages(spark):
    # Numbers are made up for the test.
    numbers = ["+49 170 1234567", "+49 (0)170 1234567", "0170 1234567", "0170/1234567", "(030) 123 45 67", "030 1234567",
               "0049 170 1234567", "01701234567", "+49 30 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "0612345678",
               "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "+33612345678", "0033 6 12 34 56 78", "+34 612 345 678",
               "+34 612 34 56 78", "612 34 56 78", "612 345 678", "91 234 56 78", "+44 20 7946 0958", "020 7946 0958",
               "07700 900123", "+1 614 555 8001", "+1 (614) 555-8001", "(614) 555-8001", "614-555-8001"]
    assert _replaced(spark, [f"Tel. {n}, or {n}." for n in numbers]) == [[("phone", n)] * 2 for n in numbers]
    news = [pseudonym("phone", n, b"key") for n in numbers if re.match(r"\(?0[1-9]", n)]
    assert _replaced(spark, news) == [[("phone", n)] for n in news]
    lists = ["06 12 34 56 78 06 98 76 54 32", "+33 6 12 34 56 78 2024"]
    assert _replaced(spark, lists) == [[("phone", lists[0][:14]), ("phone", lists[0][15:])], [("phone", lists[1][:17])]]
    plain = ["ISBN 0-306-40615-2", "0.123456789", "id 0001234567", "2001-02-30 11:22", "0123 4567", "1234567 1234"]
    assert _replaced(spark, plain) == [[]] * len(plain)


def test_dates_in_all_orders(spark):
    # Dates are made up for the test.
    dates = ["28/02/1981", "02/28/1981", "31/12/1990", "28.2.1981", "1981-02-28", "5/6/1977", "05.06.1977", "28-02-1981"]
    docs = spark.createDataFrame([(i, f"né {d}, or {d}.", "") for i, d in enumerate([*dates, "1981-02-28T10:00"])], SCHEMA)
    got = {r.doc_id: r for r in pseudonymize(docs, b"key").collect()}
    for i, date in enumerate(dates):
        assert [(s.kind, s.start, s.end) for s in got[i].replaced] == [
            ("date", 3, 3 + len(date)), ("date", 8 + len(date), 8 + 2 * len(date))]
    new = [got[i].text[3:].split(",")[0] for i in range(9)]
    assert new[8] == new[4] + "T10:00"
    year, month, day = new[4].split("-")
    assert new[0] == f"{day}/{month}/{year}" and new[1] == f"{month}/{day}/{year}" and new[7] == f"{day}-{month}-{year}"
    assert new[3] == f"{int(day)}.{int(month)}.{year}"
    plain = ["31/31/1990", "30.2.1981", "version 1.2.2003.4", "12/31/1850", "1/2/19811"]
    assert _replaced(spark, plain) == [[]] * len(plain)


def test_dates_keep_apart():
    texts = [f"{a:02d}/{b:02d}/{year}" for year in (1999, 2000) for a in range(1, 32) for b in range(1, 32)]
    new = [p for p in (pseudonym("date", t, b"key") for t in texts) if p]
    assert len(set(new)) == len(new) == 365 + 366 + 2 * 365 + 1 - 2 * 144


def test_very_long_words_take_little_time(spark):
    began = time.monotonic()
    assert _replaced(spark, ["a" * 1_000_000, "7" * 1_000_000, "a." * 500_000, "a@" * 500_000]) == [[]] * 4
    assert time.monotonic() - began < 20
