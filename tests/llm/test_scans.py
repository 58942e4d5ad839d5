"""Secret and personal-data scans. All credentials, names and numbers here are made up for the tests."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from niaga.llm import personal_data, secret_scan
from niaga.llm.common import span_text


def spans(found, column):
    return {r.doc_id: r.s for r in found.select("doc_id", span_text(F.col(column)).alias("s")).collect()}


def test_each_rule_needs_its_trigrams():
    needs = {r.kind: secret_scan.trigram_query(r.pattern) for r in secret_scan.BASE_RULES + secret_scan.MORE_RULES}
    assert not needs["hex"].all_of and needs["access"].trigrams == {"aki", "kia"}
    assert {frozenset({"tok", "oke", "ken"}), frozenset({"api", "pik", "ike", "key"})} <= set(*needs["assign"].all_of)


@settings(max_examples=200, deadline=None)
@given(st.from_regex(secret_scan.ASSIGN, fullmatch=True))
def test_every_match_has_the_trigrams(text):
    query = secret_scan.trigram_query(secret_scan.ASSIGN)
    present = {text.lower()[i:i + 3] for i in range(len(text) - 2)}
    assert all(any(option <= present for option in options) for options in query.all_of)


def test_secrets_by_kind(documents):
    texts = ['é token = "abc123"', "PassWord:secret=token", "secret=token:abcdefgh", "AKIA" + "A" * 15 + " AKIA" + "B" * 16, "0" * 23 + " " + "af" * 12,
             "ghp_" + "Z1" * 18, "nothing", None]
    found = spans(secret_scan.scan_secrets(documents(texts)), "found")
    assert found == {0: "assign:2:17", 1: "assign:0:21", 2: "", 3: "access:20:40", 4: "hex:24:48", 5: "github:0:40", 6: "", 7: ""}


def test_fixed_formats_match_plain_expressions(documents):
    texts = ["a@b.c_d@e.f x@y a@b@c.de", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "4111 1111 1111 1111 and 4111-1111-1111-1112",
             "+1 (555) 010-9999) +12 3 +1234567890123456", "x" * 5000 + "@", "9" * 3000, "a.b" * 2000]
    found = spans(personal_data.find_personal_data(documents(texts)), "base")
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for i in (0, 3):
        expected = [f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() for m in re.finditer(p, texts[i])
                    if k == "email" or 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert found[i] == ",".join(expected)
    assert found[1] == "ip:0:7,ip:8:15,ip:26:38" and found[2] == "card:0:19" and not found[4] + found[5] + found[6]


def test_wording_introduces_unseen_identifiers(documents):
    known = [f"call +1 555 010 {1000 + i} now" for i in range(8)]
    texts = known + ["please call 0555-010-7777 today", "order 0555-010-8888 today"] + ["order a box"] * 5
    found = spans(personal_data.find_personal_data(documents(texts)), "learned")
    assert found[8] == "phone:12:25" and found[9] == ""


def test_wording_counts_only_before_values(documents):
    known = [f"{word} {value}" for i in range(8) for word, value in [
        ("call", f"+1 555 010 {1000 + i}"), ("Tel.:", f"+1 555 010 {2000 + i}"), ("e-mail:", f"user{i}@example.com"), ("account", "4111 1111 1111 1111"),
        ("account", "5500 0000 0000 0004"), ("account", "4012 8888 8888 1881")]]
    prose = ["call me when the mail or an e-mail is there, or call again, on your account"] * 50
    new = {"please call 0555 010 7777 today": "phone:12:25", "Tel.: 0555 010 7777.": "phone:6:19", "call 0555-010-7777 24 hours": "phone:5:18",
           "e-mail: user12345": "email:8:17", "account GB00 TEST 0000 1111 2222 33 IS NEW": "card:8:35", "order 0555 010 7777": ""}
    found = spans(personal_data.find_personal_data(documents([*new, *known, *prose])), "learned")
    assert [found[i] for i in range(len(new))] == list(new.values())


def test_odd_and_empty_tables(odd_documents, no_documents):
    for run in (secret_scan.scan_secrets, personal_data.find_personal_data):
        assert run(odd_documents.withColumn("rules", F.lit(1)).withColumn("base", F.lit(1))).count() == odd_documents.count()
        assert run(no_documents).count() == 0


def plain_secrets(text):
    found = []
    for order, (kind, pattern, part, least) in enumerate([("assign", secret_scan.ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[part]) >= least]
    return ",".join(s for *_, s in sorted(found))


def plain_personal_data(text):
    digits = lambda m: re.sub(r"\D", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0]))


def test_scans_equal_plain_versions(documents):
    rng = random.Random(6)
    parts = ["token=", "API_key: ", "passwd", "'", '"', " ", "abc123", "AKIA", "A1" * 9, "0f" * 7, "é", "🙂", "\n", ":", "=", ".", "-", "user", "@", "mail.example", "10.2.3.4",
             "+1 555 010", "4111 1111 1111 1111", "5500-0000-0000-0004", "7", "300", "+", "("]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    assert spans(secret_scan.scan_secrets(documents(texts), secret_scan.BASE_RULES), "found") == dict(enumerate(map(plain_secrets, texts)))
    assert spans(personal_data.find_personal_data(documents(texts)), "base") == dict(enumerate(map(plain_personal_data, texts)))


def test_time_follows_the_number_of_matches(documents):
    """One text with 200,000 matches; a step for each pair of matches would take hours."""
    n = 200_000
    secrets, people = "token=abcdef " * n, "a@b.example 0555-010-7777 " * n
    row = secret_scan.scan_secrets(documents([secrets])).select(F.size("found").alias("n"), F.element_at("found", -1)["start"].alias("last")).first()
    assert (row.n, row.last) == (n, 13 * (n - 1))
    row = personal_data.find_personal_data(documents([people])).select(F.size("base").alias("n"), F.element_at("base", -1)["end"].alias("last")).first()
    assert (row.n, row["last"]) == (n, len(people) - 15)


def test_the_whole_word_before_a_value_counts(documents):
    word = "x" * 50
    texts = [f"a{word} +1 555 010 {1000 + i}" for i in range(8)] + [f"a{word} 0555 010 7777", f"b{word} 0555 010 7777"]
    found = spans(personal_data.find_personal_data(documents(texts)), "learned")
    assert found[8] == "phone:52:65" and found[9] == ""
