"""Finds credentials in documents, with a trigram inverted index in front of the regular expressions.

Each rule's expression is turned into a Boolean query over trigrams that every match must contain.
The index lists the documents of each such trigram; combining a document's entries by a rule's
query gives the rule's candidates, and only those are searched with the expression. A rule whose
matches need no trigram (a run of hexadecimal digits, say) searches all documents.
"""

from __future__ import annotations

import re
import warnings
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import join_rows, keyed_texts, match_spans, read_table, sha256, span_text

with warnings.catch_warnings():
    warnings.simplefilter("ignore", DeprecationWarning)
    from re import _parser as regex_parser


@dataclass(frozen=True)
class Rule:
    """``pattern``'s matches count if group ``part`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    part: int = 0
    min_chars: int = 1


ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
BASE_RULES = (
    Rule("assign", ASSIGN, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published token formats that the base rules can miss.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
)
#: More alternatives than this for a stretch of literal text are not followed further.
MAX_STRINGS = 32


@dataclass(frozen=True)
class Needs:
    """A Boolean query: every one of ``all_of``, each a set of alternatives, each a set of trigrams."""

    all_of: frozenset[frozenset[frozenset[str]]] = frozenset()

    def with_strings(self, strings: set[str]) -> Needs:
        """Also one of these strings; a string under three characters needs nothing."""
        options = frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)
        return self if frozenset() in options else Needs(self.all_of | {options})

    @property
    def trigrams(self) -> set[str]:
        return {t for options in self.all_of for option in options for t in option}

    def holds(self, present: Column) -> Column:
        """Whether the trigrams in the array ``present`` satisfy the query."""
        one = lambda option: F.forall(F.array(*map(F.lit, sorted(option))), lambda t: F.array_contains(present, t))
        any_of = lambda options: reduce(Column.__or__, map(one, sorted(options, key=sorted)))
        return reduce(Column.__and__, map(any_of, self.all_of), F.lit(True))


def trigram_query(pattern: str) -> Needs:
    """The trigrams, in lower case, that each match of the expression contains.

    Literal text, short classes, groups, alternatives and optional parts are followed as sets of possible
    strings. Whatever else comes (ranges, long repeats) ends the current stretch of text.
    """
    def walk(nodes, strings: set[str], needs: Needs) -> tuple[set[str], Needs]:
        for op, arg in nodes:
            name, longer = str(op), None
            if name == "LITERAL":
                longer = {s + chr(arg).lower() for s in strings}
            elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
                longer = {s + chr(c).lower() for s in strings for _, c in arg}
            elif name == "SUBPATTERN":
                strings, needs = walk(arg[3], strings, needs)
                continue
            elif name in ("AT", "ASSERT", "ASSERT_NOT"):
                continue
            elif name == "BRANCH":
                ends = [walk(branch, {""}, Needs()) for branch in arg[1]]
                if not any(n.all_of for _, n in ends):
                    longer = {s + e for s in strings for found, _ in ends for e in found}
            elif name == "MAX_REPEAT" and arg[1] == 1:
                found, inner = walk(arg[2], {""}, Needs())
                if not inner.all_of and all(str(o) == "LITERAL" for o, _ in arg[2]):
                    longer = {s + e for s in strings for e in (found | {""} if arg[0] == 0 else found)}
            if longer is None or len(longer) > MAX_STRINGS:
                needs, longer = needs.with_strings(strings), {""}
                if name == "LITERAL":
                    longer = {chr(arg).lower()}
            strings = longer
        return strings, needs

    strings, needs = walk(regex_parser.parse(pattern), {""}, Needs())
    return needs.with_strings(strings)


def trigram_postings(texts: DataFrame, trigrams: set[str]) -> DataFrame:
    """The inverted index of the trigrams that the rules ask for: (trigram, doc_id, text_key)."""
    low = texts.select("doc_id", "text_key", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in sorted(trigrams))))
    return low.select(F.explode(held).alias("trigram"), "doc_id", "text_key")


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(doc_id, text_key, found): each row's spans of (start, order, end, kind, value), by start.

    ``order`` is the rule's place in ``rules``. Null and empty texts have no spans; every row of
    the input has a row in the result, repeated rows included.
    """
    texts = keyed_texts(docs)
    queries = [trigram_query(r.pattern) for r in rules]
    postings = trigram_postings(texts, set().union(*(q.trigrams for q in queries)))
    candidates = (postings.groupBy("doc_id", "text_key").agg(F.collect_set("trigram").alias("present"))
                  .select("doc_id", "text_key", F.array_compact(F.array(*(
                      F.when(q.holds(F.col("present")), F.lit(r.kind)) for r, q in zip(rules, queries) if q.all_of
                  ))).alias("rules")).where(F.size("rules") > 0))
    joined = join_rows(texts, candidates)

    def spans(order: int, rule: Rule, query: Needs) -> Column:
        found = F.transform(
            F.filter(match_spans(F.col("text"), rule.pattern, rule.part),
                     lambda s: F.char_length(s["part"]) >= rule.min_chars),
            lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
                               F.lit(rule.kind).alias("kind"), s["value"].alias("value")))
        if not query.all_of:
            return found
        none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
        return F.when(F.array_contains("rules", F.lit(rule.kind)), found).otherwise(none)

    each = [spans(i, r, q) for i, (r, q) in enumerate(zip(rules, queries))]
    return joined.select("doc_id", "text_key", F.array_sort(F.concat(*each)).alias("found"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each base kind, the base spans' digest, and all spans."""
    base = [r.kind for r in BASE_RULES]
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return scan_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
        sha256(span_text(of(*base))).alias("base_sha256"), span_text(F.col("found")).alias("spans"))
