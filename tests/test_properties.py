"""Column rules compared with plain-Python statements of the same rule on generated batches."""

import random
import unicodedata
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
from pyspark.sql import functions as F

from niaga.functions import measures as M
from niaga.functions import text
from niaga.operators.binning import equal_width_bin, quartile_bin

ALPHABET = "abcXYZ öÖéÉçÇ.,-()'  \t0123"


def py_title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        is_letter = unicodedata.category(ch).startswith("L")
        if is_letter:
            out.append(ch.lower() if prev_letter else ch.upper())
        else:
            out.append(ch)
        prev_letter = is_letter
    return "".join(out)


def test_title_case_matches_letter_run_rule(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(text.title_case("w")).collect()]
    assert got == [py_title(w) for w in words]


def test_title_case_is_idempotent(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice(ALPHABET + "ß") for _ in range(rng.randint(0, 14))) for _ in range(200)]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    once = df.select(text.display_city("w").alias("a"))
    twice = once.select("a", text.display_city("a").alias("b")).collect()
    assert all(r.a == r.b for r in twice)


def test_half_even_millions_and_percent(spark):
    rng = random.Random(13)
    amounts = [Decimal(rng.randint(-10**9, 10**9)) * 100 + Decimal(rng.choice([0, 5000, 5000 * 3, 12345])) for _ in range(500)]
    amounts += [Decimal("12345000.00"), Decimal("12355000.00"), Decimal("-2500000.00"), Decimal("2675000.00")]
    totals = [Decimal(rng.randint(1, 10**7)) / 100 for _ in amounts]
    df = spark.createDataFrame([(a, t) for a, t in zip(amounts, totals)], "a decimal(18,2), t decimal(20,2)")
    rows = df.select(M.millions_2("a").alias("m"), M.percent_2(M.millions_2("a"), "t").alias("p")).collect()
    for a, t, r in zip(amounts, totals, rows):
        m = (a / Decimal(10**6)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert r.m == m
        assert r.p == float((Decimal(100) * m / t).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def test_cartons_half_even(spark):
    packs = [Decimal(p) for p in [18, 54, 90, -18, 1, 719, 720, 3, 9, 6]]
    df = spark.createDataFrame([("BOOSTER A", p) for p in packs] + [("STARTER DECK", p) for p in packs],
                               "sku string, p decimal(18,2)")
    rows = df.groupBy("sku", "p").agg(M.cartons_2(M.sum_units("sku", "p")).alias("c")).collect()
    for r in rows:
        size = 120 if r.sku == "STARTER DECK" else 720
        assert r.c == (r.p / size).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def test_quartile_bins_match_numpy_percentiles(spark):
    rng = np.random.default_rng(14)
    values = np.concatenate([rng.integers(0, 40, 60), rng.random(30) * 50]).astype(float)
    edges = np.percentile(values, [25, 50, 75])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r[0] for r in df.select(quartile_bin("v", F.array(*[F.lit(float(e)) for e in edges]))).collect()]
    want = [0 if v <= edges[0] else 1 if v <= edges[1] else 2 if v <= edges[2] else 3 for v in values]
    assert got == want
    lo, hi = values.min(), values.max()
    steps = np.linspace(lo, hi, 5)
    got_f = [r[0] for r in df.select(equal_width_bin("v", F.lit(float(lo)), F.lit(float(hi)))).collect()]
    want_f = [1 if v <= steps[1] else 2 if v <= steps[2] else 3 if v <= steps[3] else 4 for v in values]
    assert got_f == want_f
