"""Search, encoding, mixing, quality and chats: round trips, brute force and held-out accuracy."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from niaga.llm import byte_pairs, chat_snapshots, quality_model, source_mixing, vector_search

needs_ranks = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_search_finds_most_of_the_nearest(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[100:200] = vectors[100]  # a large group of equal vectors
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = vector_search.nearest(table, "vec_id % 20 = 0").collect()
    found, hits = {}, 0
    for r in rows:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    for query in range(0, 600, 20):
        scores = (vectors @ vectors[query]).round(9)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        assert [rank for rank, _ in sorted(found[query])] == list(range(1, 21))
        hits += len(set(best) & {i for _, i in found[query]})
    assert hits / (20 * 30) >= 0.9


def test_large_cells_are_searched_in_parts(spark, monkeypatch):
    vectors, whole = np.random.default_rng(3).normal(size=(300, 8)), vector_search.matrix

    def bounded(column):
        assert len(column) <= 100, "a task holds too many rows"
        return whole(column)

    monkeypatch.setattr(vector_search, "PART_ROWS", 50)
    monkeypatch.setattr(vector_search, "matrix", bounded)
    rows = [(0, i, v.tolist(), i) for i, v in enumerate(vectors)]
    stored = spark.createDataFrame(rows, "cell long, key long, vector array<double>, first_id long")
    queries = spark.createDataFrame([r[:3] for r in rows[:200]], "cell long, key long, vector array<double>")
    found = {}
    for r in vector_search.search_cells(stored, queries, 3).collect():
        found.setdefault(r.query, []).append((-r.score, r.found))
    assert {q: [i for _, i in sorted(hits)[:3]] for q, hits in found.items()} == {
        q: np.argsort(-(vectors @ vectors[q]))[:3].tolist() for q in range(200)}


def test_search_skips_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [float("nan"), 1.0]), (4, [1.0, None]), (5, [2.0, 0.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.nearest(table, "vec_id % 20 = 0").collect()] == [(0, 1, 5, 2.0)]
    assert vector_search.nearest(table.limit(0), "vec_id % 20 = 0").count() == 0
    with pytest.raises(ValueError, match="1 to 2 parts"):
        vector_search.nearest(table.union(spark.createDataFrame([(6, [1.0])], table.schema)), "vec_id % 20 = 0")


@needs_ranks
def test_encoding_equals_tiktoken():
    import tiktoken

    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks())
    expected = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ids, special_tokens={}).encode_ordinary
    rng = random.Random(4)
    bits = ["a", "b", "the", " ", "  ", "\n", "é", "ß", "漢", "0", "12", "'s", "!!", "er", "tion", "🙂", " ", "\x1c", "A"]
    separated = [f"end.\n\n{chr(c)}Next {chr(c)} {chr(c)}{chr(c)}a\t\x0b{chr(c)}" for c in range(128)]
    for text in ["", "aaaa" * 5000, *separated, *("".join(rng.choices(bits, k=rng.randint(1, 60))) for _ in range(2000))]:
        assert pairs.encode(text).tolist() == expected(text)


@needs_ranks
def test_decoding_gives_the_text_back(odd_documents, no_documents):
    ranks = byte_pairs.read_ranks()
    encoded = byte_pairs.encode_texts(odd_documents.withColumn("decoded", F.lit(1)), ranks)
    rows = byte_pairs.decode_ids(encoded, ranks).collect()
    assert len(rows) == odd_documents.count() and all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(no_documents, ranks), ranks).count() == 0


def mixed_texts(rng):
    """Two made-up languages, one of them rare, and texts in both."""
    words = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    return [(words("abcde", 50), "a") for _ in range(90)] + [(words("vwxyz", 50), "b") for _ in range(20)] + [
        (words("abcde", 100) + " " + words("vwxyz", 100), None) for _ in range(5)]


def test_mix_meets_the_targets(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate(mixed_texts(random.Random(6)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = source_mixing.mix_sources(docs, weights={"a": 0.5, "b": 0.5}, least=0.0).collect()
    tokens = sum(r.tokens * r.rate * np.array(r.membership) for r in found)
    assert tokens[0] == pytest.approx(tokens[1], rel=0.01) and min(r.rate for r in found) >= 0
    assert all(r.domain == rows[r.doc_id][2] for r in found if rows[r.doc_id][2])
    assert all(0.35 < r.membership[0] < 0.65 for r in found if rows[r.doc_id][2] is None)
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == len(rows)
    assert mixed.where("lang = 'b'").count() > 20


def test_a_missed_target_is_reported(spark):
    """One document must stay at least once, so its domain cannot shrink to the target."""
    members = spark.createDataFrame([([1.0, 0.0], 100), ([0.0, 1.0], 100)], "membership array<double>, tokens long")
    with pytest.warns(UserWarning, match="misses its targets by up to 25.0%"):
        source_mixing.fit_rates(members, np.array([50.0, 150.0]), least=1.0, max_passes=2)


def test_rare_domains_take_part_at_any_size(spark):
    texts = mixed_texts(random.Random(6))
    rare = [(words.translate(str.maketrans("vwxyz", "mnopq")), "c") for words, _ in texts[90:92]]
    rows = [(i, text, lang) for i, (text, lang) in enumerate([*texts, *rare, *[("rstu " * 50, "d")] * 30])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = source_mixing.mix_sources(docs, weights={"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}, sample_rows=5).collect()
    assert all(r.domain == rows[r.doc_id][2] for r in found if rows[r.doc_id][2])
    tokens = sum(r.tokens * r.rate * np.array(r.membership) for r in found)
    assert tokens / tokens.sum() == pytest.approx([0.4, 0.3, 0.2, 0.1], abs=0.01)
    with pytest.raises(ValueError, match="none"):
        source_mixing.mix_sources(docs, weights={"a": 0.5, "none": 0.5})


def test_mix_of_odd_and_empty_tables(odd_documents, no_documents):
    assert source_mixing.mixed_documents(odd_documents).distinct().count() == odd_documents.distinct().count()
    assert source_mixing.mix_sources(no_documents).count() == 0
    assert {r.rate for r in source_mixing.mix_sources(odd_documents.withColumn("lang", F.lit(None))).collect()} == {1.0}


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(8)
    rows = rng.uniform(size=(4000, 3))
    good = ((rows[:, 0] + 0.1 * rng.normal(size=4000) < 0.5) & (np.abs(rows[:, 1] - 0.5) < 0.4)).astype(float)
    trees = quality_model.fit_trees(rows[:2000], good[:2000], [-1, 0, 0])
    assert ((trees.score(rows[2000:]) > 0.5) == good[2000:]).mean() > 0.9
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5), np.full(200, 0.3)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_repeated_windows_count_each_word_once():
    words = b"a b c d e x a b c d e f".split()
    assert quality_model.repeated_words(words) == 10 and quality_model.repeated_words([b"a"] * 7) == 7
    assert quality_model.repeated_words([b"a"] * 5) == 0


def test_quality_on_held_out_documents(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    train = read("labels").where("pmod(xxhash64(doc_id), 2) = 0")
    judged = quality_model.judge_quality(read("documents"), train).where("not base_failed")
    rest = judged.join(read("labels").where("pmod(xxhash64(doc_id), 2) = 1"), "doc_id").select("kept", "quality").collect()
    assert np.mean([r.kept == bool(r.quality) for r in rest]) > 0.95
    assert np.mean([r.kept for r in rest if r.quality]) > 0.98


def test_quality_of_odd_and_empty_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, None), (None, 1), (4, 1)], "doc_id long, quality int")
    rows = quality_model.judge_quality(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count() and all(r.base_failed for r in rows if r.n_words < 10)
    assert quality_model.judge_quality(no_documents, labels).count() == 0


CHATS = "conv_id long, turn int, role string, text string"


def test_only_maximal_conversations_stay(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    logged = {1: turns[:1], 2: turns[:2], 3: turns, 4: turns, 5: [("user", "hi"), ("assistant", "no")], 6: turns[1:]}
    rows = [(c, t, *turn) for c, said in logged.items() for t, turn in enumerate(said)]
    found = {r.conv_id: r for r in chat_snapshots.format_chats(spark.createDataFrame(rows + rows[:3], CHATS)).collect()}
    assert set(found) == {3, 5, 6} and found[3].n_turns == 3
    assert found[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"


def test_long_and_odd_conversations(spark):
    long = [(1, t, "user", str(t)) for t in range(2500)] + [(2, t, "user", str(t)) for t in range(2000)]
    odd = [(3, None, None, None), (3, 0, "user", "<|im_end|>"), (None, 0, "user", "lost")]
    found = chat_snapshots.format_chats(spark.createDataFrame(long + odd, CHATS)).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part) for r in found] == [(1, 0), (1, 1), (1, 2), (3, 0)]
    assert "".join(r.text for r in found[:3]).count("<|im_start|>") == 2500
    assert found[3].text == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n< |im_end|><|im_end|>\n"
    assert chat_snapshots.format_chats(spark.createDataFrame([], CHATS)).count() == 0
