"""Mixing sources to target weights with hash-threshold histograms.

Every document gets a reproducible hash. Word counts are summed by source and hash bucket;
the cumulative sums show in which bucket a source's budget ends, and only that boundary
bucket is refined by the next bits of the hash. A source's documents below the final
threshold are taken, so nothing is sorted and each document is judged on its own row.

A source short of words is repeated: targets above its size take every document once or
twice and the budget decides who is taken once more, up to `MAX_EPOCHS` in all.

Null sources form one source, ordered last. Null and empty texts have size zero and are
taken like their neighbours. Repeated rows share a hash and are taken together. Other
columns are ignored by `mix_report` and passed through by `mix`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effortlens.llm.words import WORD, read, stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: A budget is located in LEVELS steps of BITS hash bits each.
BITS = 16
LEVELS = 3
#: Cuts per source; each fills the gap that the document at the cut before has left.
CUTS = 3
#: Documents of one source are spread over this many join keys.
SALTS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Targets from (source, source_size): shares by weight, none above MAX_EPOCHS sizes.

    With the sources in order of capacity per weight, those that hit their cap come
    first; the remaining words are shared by weight among the rest. That share grows while
    the next source is capped and falls afterwards, so the level to fill to is its maximum.
    The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = (F.row_number().over(order) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place).cast("double"))
        .withColumn("cap", F.lit(float(MAX_EPOCHS)) * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("share", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("level", F.max("share").over(everything))
        .select("source", "source_size",
                F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _by_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """`docs` with the columns of their source, joined on salted keys so that no source
    has to fit one task."""
    spread = sources.withColumnRenamed("source", "of").withColumn("salt_of", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    match = docs["source"].eqNullSafe(spread["of"]) & (docs["salt"] == spread["salt_of"])
    return docs.join(spread, match).drop("of", "salt_of")


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1))


def _cut(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, below, gap): documents with a hash under `below` fit the source's `budget`;
    `gap` words of it stay free."""
    found = budgets.select("source", F.col("budget").alias("gap"), F.lit(-1).cast("long").alias("bucket"))
    for level in range(LEVELS):
        inside = docs if level == 0 else _by_source(docs, found.select("source", F.col("bucket").alias("edge"))).filter(
            _bucket(level - 1) == F.col("edge"))
        sums = inside.groupBy("source", _bucket(level).alias("cell")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("cell")
        ranked = (
            sums.withColumnRenamed("source", "of").join(found, F.col("of").eqNullSafe(F.col("source")), "right")
            .withColumn("until", F.coalesce(F.sum("words").over(running), F.lit(0)))
        )
        over = F.col("until") > F.col("gap")
        found = stored(
            ranked.groupBy("source").agg(
                F.min("gap").alias("had"),
                F.max(F.when(~over, F.col("until"))).alias("used"),
                F.min(F.when(over, F.col("cell"))).alias("cell"),
                F.min("bucket").alias("parent"),
            )
            .select(
                "source", (F.col("had") - F.coalesce("used", F.lit(0))).alias("gap"),
                # Past the last document of a bucket the cut is the bucket's upper end.
                F.coalesce("cell", F.shiftleft(F.col("parent") + 1, BITS) if level else F.lit(1 << BITS)).cast("long").alias("bucket"),
            ),
            "mix-cut",
        )
    return found.select("source", F.col("bucket").alias("below"), "gap")


def mix_sizes(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(doc_id, size, source_size, target, times) from (doc_id, source, size)."""
    docs = sized.select("doc_id", "source", "size", F.xxhash64("doc_id").alias("hash")).withColumn("salt", F.pmod("hash", F.lit(SALTS)))
    sources = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sources = stored(sources.withColumn("epochs", epochs).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    fine = F.shiftrightunsigned("hash", 64 - BITS * LEVELS)
    # The document at a cut may be long; later ones that fit the gap fill it in the next cut.
    once_more, open_, rest, budgets = F.lit(False), F.lit(True), docs, sources.select("source", "budget")
    for i in range(CUTS):
        cut = _cut(rest, budgets)
        rest = _by_source(rest, cut).filter((fine > F.col("below")) & (F.col("size") <= F.col("gap"))).select(docs.columns)
        budgets = cut.select("source", F.col("gap").alias("budget"))
        named = cut.select(F.col("source").alias("of"), F.col("below").alias(f"below{i}"), F.col("gap").alias(f"gap{i}"))
        sources = sources.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        once_more = once_more | (open_ & (fine < F.col(f"below{i}")))
        open_ = open_ & (fine > F.col(f"below{i}")) & (F.col("size") <= F.col(f"gap{i}"))
    # A source at its cap has no budget left, but empty texts would still fit it.
    times = F.least(F.col("epochs") + once_more.cast("int"), F.lit(MAX_EPOCHS))
    return _by_source(docs, sources).select("doc_id", "size", "source_size", "target", times.alias("times"))


def _sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size), stored because every refinement reads it again."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return stored(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    mixed = mix_sizes(_sizes(docs), weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged."""
    times = mix_sizes(_sizes(docs), weights).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("times").alias("mixed_times"))
    columns = [docs[f"`{name}`"] for name in docs.columns]
    return (
        docs.select(F.struct(*columns).alias("row"), docs["doc_id"].alias("own_id"))
        .join(times, F.col("own_id").eqNullSafe(F.col("mixed_id")))
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("mixed_times"))))
        .select("row.*")
    )


def run_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix_report(read(spark, data_dir, "documents"))
