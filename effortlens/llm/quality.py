"""Quality rules: a threshold table compiled into one Spark projection.

Each document gets length, symbol, stop-word, repetition and line measures, all from
Spark built-ins on its own row, so the job is a scan without a shuffle. A document is
kept if it passes the two base rules and every line of the threshold table.

Stop words are known for a few languages, so their minimum holds only for documents whose
`lang` names one of these; prose in other or unnamed languages is judged by the other rules.

Null and empty texts have no words, so they fail the length rule. Repeated rows are
judged alike, each on its own. Other columns are ignored by `quality_report` and passed
through by `keep_good`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.llm.words import let, read, words

#: Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "the of and to in a is that for it was on with as by be are at from this or an "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un une que est pour dans du qui par sur au "
    "el los las y por con una su para se del al lo como"
).split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


class Rule(NamedTuple):
    """A document passes if low <= measure <= high."""

    measure: str
    low: float
    high: float


#: Ratios are per word, `dup_lines` per line that holds a word.
RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols", 0.0, 0.2),
    Rule("exclamations", 0.0, 0.5),
    Rule("stop_words", 0.04, 1.0),
    Rule("dup_lines", 0.0, 0.5),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _windows(word: Column) -> Column:
    """(fingerprint, position) of every three-word window, sorted."""
    prints = F.transform(word, lambda w, i: F.struct(
        F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)).alias("print"), i.alias("at")))
    return F.sort_array(F.slice(prints, F.lit(1), F.greatest(F.size(word) - 2, F.lit(0))))


def _repeated_at(windows: Column) -> Column:
    """Sorted start positions of the windows that occur more than once."""
    same = lambda x, i: (x["print"] == F.get(windows, i - 1)["print"]) | (x["print"] == F.get(windows, i + 1)["print"])
    repeated = F.filter(windows, lambda x, i: F.coalesce(same(x, i), F.lit(False)))
    return F.sort_array(F.transform(repeated, lambda x: x["at"]))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows at the sorted `starts`."""
    steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _measures(text: Column, word: Column, line: Column) -> Column:
    counts = {
        "n_words": F.size(word),
        "word_chars": F.length(F.array_join(word, "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
        "n_dup_lines": F.size(line) - F.size(F.array_distinct(line)),
        "n_repeat_words": let(_windows(word), lambda w: let(_repeated_at(w), _covered)),
        "n_lines": F.size(line),
        "n_exclamations": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
        "n_stop_words": F.size(F.filter(word, lambda w: F.lower(w).isin(STOP_WORDS))),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _judged(m: Column, rules: tuple[Rule, ...], lang: Column) -> Column:
    """The measures `m` with `base_failed` and `kept`."""
    n = F.greatest(m["n_words"], F.lit(1))
    ratio = {
        "mean_word_chars": m["word_chars"] / n,
        "symbols": m["n_symbols"] / n,
        "exclamations": m["n_exclamations"] / n,
        "stop_words": m["n_stop_words"] / n,
        "dup_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    kept = ~failed
    listed = F.coalesce(F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0)).isin(*STOP_WORD_LANGUAGES), F.lit(False))
    for rule in rules:
        passed = ratio[rule.measure].between(rule.low, rule.high)
        if rule.measure == "stop_words":
            passed = F.when(listed, passed).otherwise(ratio[rule.measure] <= rule.high)
        kept = kept & passed
    return m.withField("base_failed", failed).withField("kept", kept)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct with the measures of each text in `docs`, `base_failed` and `kept`."""
    text, lang = docs["text"], docs["lang"] if "lang" in docs.columns else F.lit(None).cast("string")
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        let(words(text), lambda word: let(lines, lambda line: _measures(whole, word, line))),
        lambda m: _judged(m, rules, lang),
    )


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its measures and whether it is kept."""
    return docs.select("doc_id", judge(docs, rules).alias("judged")).select(
        "doc_id",
        *(f"judged.{name}" for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "n_lines", "n_exclamations", "n_stop_words")),
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return docs.filter(judge(docs, rules)["kept"])


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(read(spark, data_dir, "documents"))
