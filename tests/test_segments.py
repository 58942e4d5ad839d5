"""RFM scores, clustering against brute force and planted clusters, silhouette."""

import numpy as np

from niaga.operators import rfm

FEATS = "customer_name string, customer_id string, city string, Recency int, Frequency bigint, Monetary double, " \
        "Avg_order_gap int"


def test_rfm_scores_hand_worked(spark):
    rec = [0, 10, 20, 30, 40, 50, 60, 70]
    freq = [9, 1, 1, 2, 3, 5, 7, 1]
    mon = [80, 70, 10, 20, 30, 40, 50, 60]
    df = spark.createDataFrame([(f"c{i}", str(i), "X", rec[i], freq[i], float(mon[i]), 0) for i in range(8)], FEATS)
    got = {r.customer_id: (r.R_score, r.F_score, r.M_score) for r in rfm.rfm_scores(df).collect()}
    assert [got[str(i)] for i in range(8)] == [(4, 4, 4), (4, 1, 4), (3, 1, 1), (3, 1, 1), (2, 1, 2), (2, 2, 2),
                                               (1, 3, 3), (1, 1, 3)]


def test_constant_frequency_scores_two(spark):
    df = spark.createDataFrame([(f"c{i}", str(i), "X", i, 3, float(i), 0) for i in range(5)], FEATS)
    assert {r.F_score for r in rfm.rfm_scores(df).collect()} == {2}


def test_scale_features_constant_column_is_zero(spark):
    df = spark.createDataFrame([(f"c{i}", str(i), "X", 5, i, float(i), 7) for i in range(4)], FEATS)
    rows = rfm.scale_features(df).collect()
    assert {r.Recency for r in rows} == {0.0} and max(r.Frequency for r in rows) == 1.0


def _brute_ward(x, k):
    """Textbook agglomeration: merge the pair with the least increase in SSE until k remain."""
    groups = [[i] for i in range(len(x))]

    def sse(idx):
        p = x[idx]
        return ((p - p.mean(0)) ** 2).sum()
    while len(groups) > k:
        best = None
        for a in range(len(groups)):
            for b in range(a + 1, len(groups)):
                inc = sse(groups[a] + groups[b]) - sse(groups[a]) - sse(groups[b])
                if best is None or inc < best[0] - 1e-12:
                    best = (inc, a, b)
        _, a, b = best
        groups[a] = groups[a] + groups[b]
        del groups[b]
    return sum(sse(g) for g in groups)


def _points(spark, x):
    return spark.createDataFrame(
        [(f"c{i}", str(i), "X", *map(float, x[i])) for i in range(len(x))],
        "customer_name string, customer_id string, city string, Frequency double, Monetary double, "
        "Avg_order_gap double, Recency double")


def _sse(x, labels):
    labels = np.array(labels)
    return sum(((x[labels == g] - x[labels == g].mean(0)) ** 2).sum() for g in set(labels.tolist()))


def test_approximate_scores_stay_near_the_exact_ones(spark):
    df = spark.createDataFrame([(f"c{i}", str(i), "X", i, i % 9, float(i * 7 % 1000), 0) for i in range(1000)], FEATS)
    exact = {r.customer_id: (r.R_score, r.M_score) for r in rfm.rfm_scores(df).collect()}
    near = {r.customer_id: (r.R_score, r.M_score) for r in rfm.rfm_scores(df, approx_accuracy=1000).collect()}
    # Each of three edges may be off by one rank in a thousand, so few customers change a score.
    assert sum(exact[c] != near[c] for c in exact) <= 2 * 3 * 2
