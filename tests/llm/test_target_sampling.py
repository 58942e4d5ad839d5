"""Drawing documents like a target against a plain Python version. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from niaga.llm import target_sampling

PARTS = ["red", "Blue", "x1", "é", "漢字", "\xa0wide", "a-b", "it's", "\n", "(", "z" * 30]


def plain_runs(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return words, [" ".join(words[i:i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(texts, target, percent, min_words, buckets):
    count = lambda rows: Counter(zlib.crc32(r) % buckets for t in rows for r in plain_runs(t)[1])
    s, t = count(texts), count(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for doc_id, text in enumerate(texts):
        words, runs = plain_runs(text)
        weight = sum(gain(zlib.crc32(r) % buckets) for r in runs)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(words), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((d for d in rows if rows[d][0] >= min_words), key=lambda d: (-rows[d][3], d))
    for rank, doc_id in enumerate(order[:len(order) * percent // 100]):
        rows[doc_id][4] = rank + 1
    return {d: tuple(r) for d, r in rows.items()}


@pytest.mark.parametrize("batch_words", [7, 200_000])
def test_draw_equals_a_plain_version(spark, documents, monkeypatch, batch_words):
    monkeypatch.setattr(target_sampling, "BATCH_WORDS", batch_words)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(150)] + [None, "", "one", "one two"]
    target = [" ".join(rng.choices(PARTS[:4], k=20)) for _ in range(10)] + [None]
    rows = target_sampling.draw_like_target(documents(texts), spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, 50).collect()
    found = {r.document.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in rows}
    assert found == plain_draw(texts, target, 30, 20, 50) and len(rows) == len(texts)


def test_keys_are_hashes_of_the_bytes():
    runs = target_sampling.WordRuns.of([(0, ["é".encode() * (n // 2) + b"x" * (n % 2) for n in range(1, 40)], 0), (1, [b"x"] * 4, 2)])
    assert target_sampling.run_keys(runs).tolist() == [xxhash.xxh64_intdigest(r) for r in runs.bytes_of(np.arange(len(runs.start)))]


def test_runs_with_equal_keys_stay_apart():
    runs = target_sampling.WordRuns.of([(0, [b"a", b"b", b"a", b"b", b"longerthaneight", b"longerthaneighT"], 0)])
    table = target_sampling.RunTable(runs, 1 << 32, hash_of=lambda r: (r.end - r.start).astype(np.uint64) % 2)
    each = Counter(bytes(runs.data[a:b]) for a, b in zip(runs.start, runs.end))
    assert sorted(table.count[table.count > 0]) == sorted(each.values())
    assert len(np.unique(table.slot)) == len(each)


def test_odd_and_empty_tables(odd_documents, no_documents):
    clashing = odd_documents.withColumn("weight", F.lit(1)).withColumn("document", F.lit("x")).withColumn("rank", F.lit(2))
    rows = target_sampling.draw_like_target(clashing, odd_documents, percent=100, min_words=3).collect()
    assert len(rows) == odd_documents.count() and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4]
    assert target_sampling.draw_like_target(no_documents, no_documents).count() == 0
