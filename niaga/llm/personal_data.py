"""Finds personal data: fixed formats first, then identifiers that the same wording introduces.

The formats (e-mail and IP addresses, card and phone numbers) give seed entities. The word before
a seed is a lexical pattern ("passport", "call"). Patterns and the values they introduce form a
graph: a value that good patterns introduce is believed, and a pattern is believed in so far as
the values that follow it, wherever the corpus has that word before one, are believed. After a few passes, values of
no known format that a well supported pattern introduces are reported under the pattern's kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import join_rows, keyed_texts, let, match_spans, read_table, running, sha256, span_text
from niaga.session import reliable_checkpoint

#: Quantifiers are possessive and a match starts where its run of characters does (or where the
#: last match ended), so the time is linear in the text; what is matched stays the same.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Identifiers written in groups with single blanks: account numbers, whose groups have up to four characters, and digits.
ACCOUNT = (r"[A-Z]{2}[0-9]{2}(?:\x20(?:[A-Z]{4}(?=\x20[A-Z]{0,3}[0-9])|(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4})(?![A-Za-z0-9])){2,7}+"
           r"(?:\x20(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3}(?![A-Za-z0-9]))?+")
DIGIT_GROUP = r"[0-9]{2,6}+(?![A-Za-z0-9_@]|\.[0-9])"
DIGIT_GROUPS = rf"[0-9]{{1,5}}+\x20{DIGIT_GROUP}(?:[\x20-]{DIGIT_GROUP})*+"
#: What may be an identifier of no known format: at least ``MIN_DIGITS`` digits, the first one early.
OTHER = rf"(?<![A-Za-z0-9._@+-])(?=[A-Za-z._@-]{{0,12}}[0-9])(?:{ACCOUNT}|{DIGIT_GROUPS}|[A-Za-z0-9._@-]{{5,}}+)"
MIN_DIGITS = 5
#: Beyond any place in a text.
END = (1 << 31) - 1
#: The word before a value, with hyphens inside it but without a full stop or other signs after it. It is
#: looked for only where a word starts and quantifiers are possessive, so the time is linear here too.
IN_WORD = r"[^\s\x00-\x2F:;=]"
WORD_BEFORE = (rf"(?<!{IN_WORD})(?<!{IN_WORD}-)(?:-?(?!\p{{L}}){IN_WORD})*+-?(\p{{L}}(?:-?{IN_WORD})*+)"
               r"\.?+[\s:;=#(\"'-]*+$")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check sum of card numbers: from the right, every second digit counts double."""
    def digit(i: Column) -> Column:
        d = F.substring(number, F.char_length(number) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)

    places = F.transform(F.sequence(F.lit(0), F.char_length(number) - 1), digit)
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    number = digits(value)
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.char_length(number).between(16, 19), passes_luhn(number)).otherwise(F.lit(False))
    if kind == "phone":
        return F.char_length(number).between(8, 15)
    return F.lit(True)


def with_spans(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, base, others): spans of (order, start, end, kind, value, word)."""
    def spans(order: int, kind: str, pattern: str, valid) -> Column:
        return F.transform(
            F.filter(match_spans(F.col("text"), pattern), lambda s: valid(s["value"])),
            lambda s: F.struct(F.lit(order).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
                               F.lit(kind).alias("kind"), s["value"].alias("value"),
                               F.regexp_extract(F.lower(s["before"]), WORD_BEFORE, 1).alias("word")))

    base = [spans(i, k, p, lambda v, k=k: is_valid(k, v)) for i, (k, p) in enumerate(PATTERNS.items())]
    others = spans(len(KINDS), "other", OTHER, lambda v: F.char_length(digits(v)) >= MIN_DIGITS)
    found = texts.select("doc_id", "text_key", F.concat(*base).alias("base"), others.alias("others"))
    return found.select("doc_id", "text_key", "base", without_overlaps(F.col("others"), F.col("base")).alias("others"))


def without_overlaps(others: Column, base: Column) -> Column:
    """Those of the other spans that share no character with a base span.

    With all spans in order, a span is free if no base span before it ends after its start, and none after it
    starts before its end. Both are running extremes, so no span is compared with every other.
    """
    def free(spans: Column) -> Column:
        is_base = lambda s: s["kind"] != "other"
        ends = running(F.transform(spans, lambda s: F.when(is_base(s), s["end"]).otherwise(0)), F.greatest, F.lit(0))
        starts = running(F.transform(F.reverse(spans), lambda s: F.when(is_base(s), s["start"]).otherwise(END)), F.least, F.lit(END))
        return let(F.struct(ends.alias("ends"), F.reverse(starts).alias("starts")), lambda near: F.filter(spans, lambda s, i: (
            ~is_base(s) & (F.get(near["ends"], i) <= s["start"]) & (F.get(near["starts"], i) >= s["end"]))))

    in_order = F.array_sort(F.concat(base, others), lambda a, b: a["start"] - b["start"])
    return F.when((F.size(base) > 0) & (F.size(others) > 0), let(in_order, free)).otherwise(others)


def score_patterns(mentions: DataFrame, rounds: int, min_values: int, min_confidence: float) -> DataFrame:
    """(word_key, kind, confidence) of the patterns that at least ``min_values`` believed values support.

    ``mentions`` has (word_key, value_key, kind), the kind being null where no format matched.
    A pattern's confidence in a kind is the average belief in the values that follow it, so other
    uses of the word do not count; a value's belief is 1 for a seed, else one minus the product of its patterns' doubts.
    """
    links = reliable_checkpoint(mentions.groupBy("word_key", "value_key").agg(F.count(F.lit(1)).alias("n")))
    totals = reliable_checkpoint(links.groupBy("word_key").agg(F.sum("n").alias("total")))
    seeds = reliable_checkpoint(mentions.where("kind is not null").select("value_key", "kind").distinct()
                                .withColumn("belief", F.lit(1.0)))
    beliefs, patterns = seeds, None
    for _ in range(rounds):
        patterns = (links.join(beliefs, "value_key").groupBy("word_key", "kind")
                    .agg(F.sum(F.col("n") * F.col("belief")).alias("believed"), F.count(F.lit(1)).alias("values"))
                    .where(F.col("values") >= min_values).join(totals, "word_key")
                    .select("word_key", "kind", (F.col("believed") / F.col("total")).alias("confidence"))
                    .where(F.col("confidence") >= min_confidence))
        patterns = reliable_checkpoint(patterns.withColumn("confidence", F.least("confidence", F.lit(0.999))))
        found = (links.join(patterns, "word_key").groupBy("value_key", "kind")
                 .agg((1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("belief")))
        beliefs = (found.unionByName(seeds).groupBy("value_key", "kind").agg(F.max("belief").alias("belief")))
    best = F.max_by(F.struct("kind", "confidence"), F.struct("confidence", "kind")).alias("best")
    return patterns.groupBy("word_key").agg(best).select("word_key", "best.kind", "best.confidence")


def find_personal_data(docs: DataFrame, rounds: int = 3, min_values: int = 3,
                       min_confidence: float = 0.5) -> DataFrame:
    """(doc_id, text_key, base, learned): spans of (order, start, end, kind, value), by kind and start.

    ``base`` has the fixed formats, ``learned`` what the patterns add. Null and empty texts have
    no spans; every input row has a result row, and repeated identical rows share their spans.
    """
    texts = keyed_texts(docs)
    spans = reliable_checkpoint(with_spans(texts))
    rows = spans.select("doc_id", "text_key", F.explode(F.concat("base", "others")).alias("s"))
    mentions = rows.where("s.word <> ''").select(
        "doc_id", "text_key", "s", F.xxhash64("s.word").alias("word_key"), F.xxhash64("s.value").alias("value_key"),
        F.when(F.col("s.kind") != "other", F.col("s.kind")).alias("kind"))
    patterns = score_patterns(mentions, rounds, min_values, min_confidence)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("p.kind")).cast("int") - 1
    learned = (mentions.where("kind is null").alias("m").join(patterns.alias("p"), "word_key")
               .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct(
                   order.alias("order"), F.col("s.start").alias("start"), F.col("s.end").alias("end"),
                   F.col("p.kind").alias("kind"), F.col("s.value").alias("value")))).alias("learned")))
    kind = "array<struct<order:int,start:int,end:int,kind:string,value:string>>"
    base = F.array_sort(F.transform("base", lambda s: s.dropFields("word")))
    return join_rows(spans, learned).select(
        "doc_id", "text_key", base.alias("base"), F.coalesce("learned", F.array().cast(kind)).alias("learned"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many items of each kind, the fixed formats' digest, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    of = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(of(k).alias(f"n_{k}") for k in KINDS),
                        sha256(span_text(F.col("base"))).alias("base_sha256"),
                        span_text(F.array_sort(F.concat("base", "learned"))).alias("spans"))
