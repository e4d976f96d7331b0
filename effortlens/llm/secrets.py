"""Secret scans over a trigram inverted index.

Each rule is a regular expression. Its literals give a Boolean trigram query: alternatives,
each a set of trigrams that every match must contain. The index lists which documents hold
which of those trigrams; intersecting its postings leaves candidate documents, and only
they are matched against the rule. A rule without a mandatory trigram scans every document.

Positions count code points and matches of one rule never overlap. Null and empty texts
have no spans. Repeated rows are scanned alike. Other columns are ignored by
`secret_report` and passed through by `redact`.
"""

from __future__ import annotations

import re._parser as regex_parser
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.llm.words import let, read


class Rule(NamedTuple):
    """Matches of `pattern` whose `group` has at least `min_chars` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNMENT, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A longest run of 32 or more, so shorter runs need no listing.
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats of well-known credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
MASK = "[secret]"
#: Matches put together at a time, so that a text with very many takes no longer per match.
PART = 256
SPANS = "array<struct<start:int,place:int,kind:string,end:int>>"


def _strings(node: tuple) -> list[str] | None:
    """The texts a part of a pattern can match, in lower case; None if they are many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return [chr(value).lower()]
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "BRANCH":
        found = [_joined(branch) for branch in value[1]]
        return None if None in found else [text for texts in found for text in texts]
    if kind == "MAX_REPEAT" and value[:2] == (0, 1) and (inner := _joined(value[2])):
        return ["", *inner]
    return None


def _joined(parts: list[tuple]) -> list[str] | None:
    found = [_strings(part) for part in parts]
    return None if None in found else ["".join(texts) for texts in product(*found)]


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of which every match of `pattern` fulfils one by holding all its
    trigrams; empty if the pattern has no mandatory trigram."""
    runs: list[list[str]] = [[""]]
    for part in regex_parser.parse(pattern):
        texts = _strings(part)
        runs = [*runs, [""]] if texts is None else [*runs[:-1], [a + b for a in runs[-1] for b in texts]]
    useful = [run for run in runs if min(map(len, run)) >= 3]
    if not useful:
        return []
    return [{text[i:i + 3] for text in choice for i in range(len(text) - 2)} for choice in product(*useful)]


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(of, rules): the indexed rules that document `of` may match."""
    queries = [(rule.kind, i, trigram, len(trigrams)) for rule in rules
               for i, trigrams in enumerate(trigram_query(rule.pattern)) for trigram in sorted(trigrams)]
    lower = F.lower(F.coalesce("text", F.lit("")))
    vocabulary = F.array(*(F.lit(t) for t in sorted({q[2] for q in queries})))
    postings = docs.select(
        F.col("doc_id").alias("of"), F.explode(let(lower, lambda text: F.filter(vocabulary, lambda t: F.contains(text, t)))).alias("trigram"))
    query = docs.sparkSession.createDataFrame(queries, "rule string, alternative int, trigram string, needed long")
    return (
        postings.distinct().join(F.broadcast(query), "trigram")  # one row per trigram of the rule table
        .groupBy("of", "rule", "alternative").agg(F.count("*").alias("held"), F.first("needed").alias("needed"))
        .filter("held = needed").groupBy("of").agg(F.collect_set("rule").alias("rules"))
    )


def _empty(kind: str) -> Column:
    return F.array().cast(kind)


def _in_parts(items: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """What `step` gathers from `items` in order, as an array of arrays of `kind`.

    `step` takes a state (at, found) and the next item. Its arrays begin anew every PART items,
    since adding to an array copies it.
    """
    def part(state: Column, number: Column, these: Column) -> Column:
        empty = F.struct(state["at"].alias("at"), _empty(f"array<{kind}>").alias("found"))
        done = F.aggregate(F.slice(these, number * PART + 1, F.lit(PART)), empty, step)
        return let(done, lambda new: F.struct(new["at"].alias("at"), F.concat(state["found"], F.array(new["found"])).alias("found")))

    def all_parts(these: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(these), F.lit(1)) - 1) / PART).cast("int"))
        return F.aggregate(numbers, F.struct(F.lit(0).alias("at"), _empty(f"array<array<{kind}>>").alias("found")),
                           lambda state, number: part(state, number, these))

    return let(items, all_parts)


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """(start, place, kind, end) of the rule's matches, from the texts between them."""
    found = F.arrays_zip(
        F.split(text, rule.pattern).alias("before"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("checked"),
    )

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        good = F.coalesce(F.length(x["checked"]) >= rule.min_chars, F.lit(False))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    spans = F.flatten(_in_parts(found, SPANS[6:-1], add)["found"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(_empty(SPANS))


def with_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(row, spans): every row of `docs` and its spans in order of start and rule."""
    row = docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"))
    joined = row.join(candidates(docs, rules), F.col("row.doc_id").eqNullSafe(F.col("of")), "left")
    text = F.coalesce("row.text", F.lit(""))
    each = []
    for place, rule in enumerate(rules):
        found = _spans(text, rule, place)
        if trigram_query(rule.pattern):
            found = F.when(F.array_contains("rules", rule.kind), found)
        each.append(F.coalesce(found, _empty(SPANS)))
    return joined.select("row", F.sort_array(F.concat(*each)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans."""
    found = with_spans(docs.select("doc_id", "text")).select("row.doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select(
        "doc_id", *(count(rule.kind) for rule in BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with every secret replaced by a mask; an n_chars column follows the text."""
    text = F.col("row.text")

    def gap_before(state: Column, span: Column) -> Column:
        gap = F.struct(state["at"].alias("start"), span["start"].alias("end"))
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["found"], F.array(gap))).otherwise(state["found"]).alias("found"))

    def masked(gaps: Column) -> Column:
        # Finding a place in a text takes longer the further on it is, so look in a short piece.
        first, last = F.get(gaps, 0)["start"], F.try_element_at(gaps, F.lit(-1))["end"]
        return let(F.substring(text, first + 1, last - first), lambda piece: F.transform(
            gaps, lambda gap: F.concat(F.substring(piece, gap["start"] - first + 1, gap["end"] - gap["start"]), F.lit(MASK))))

    done = let(_in_parts(F.col("spans"), "struct<start:int,end:int>", gap_before),
               lambda s: F.concat(F.array_join(F.flatten(F.transform(s["found"], masked)), ""), F.substring(text, s["at"] + 1, F.length(text))))
    clean = with_spans(docs, rules).select("row", F.when(F.size("spans") == 0, text).otherwise(done).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return clean.select(*(new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def run_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return secret_report(read(spark, data_dir, "documents"))
