"""SimHash near-duplicate detection by meet-in-the-middle ball hashing.

Every document gets a 64-bit SimHash over its word shingles. Two fingerprints that differ
in at most 2r bits share a variant that differs from either in at most r bits, so each
distinct fingerprint emits all its variants within r bits and fingerprints meet on equal
variants. All fingerprints at one variant lie within 2r bits of each other, so linking each
to the smallest one loses no connection and a large group yields no pairs of pairs.

The variants are not written out one by one. They are dealt by a few of their bits, and a
fingerprint is sent once to each class that holds variants of it; the receiving task
lists those variants. The number of classes follows the number of fingerprints.

Null and empty texts have fingerprint zero, which links like any other. Texts shorter than
a shingle are one shingle. Repeated rows get the same result. Other columns are ignored by
`near_copies` and passed through by `keep_one`, which tells rows apart by a key of its own,
so null and repeated doc_ids neither lose a text nor keep a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.llm.components import components
from effortlens.llm.words import read, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Variants that one group of the shuffle stands for; a task lists them in 2 ** PART_BITS parts.
GROUP_VARIANTS = 16_000_000
PART_BITS = 3


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if over half the shingles' hashes have it."""
    word = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not word:
        return 0
    joined = b" ".join(word)
    ends = np.cumsum([len(w) + 1 for w in word]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(word))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: len(word) - width + 1].tolist(), ends[width - 1:].tolist())],
        dtype=">u8",
    )
    # Bits are summed over blocks, so a long text needs no more memory than its hashes.
    counts = sum(np.unpackbits(hashes[i:i + 8192].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), 8192))
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) with the SimHash as a signed long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", prints("text").alias("print"))


def _patterns(radius: int) -> np.ndarray:
    """Every way to flip up to `radius` bits."""
    return np.array([sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)], np.uint64)


def _classes(values: np.ndarray, bits: int) -> np.ndarray:
    """A class made of `bits` of each value's own bits; the class of a ^ b is the XOR of theirs.

    Few flips change any of these bits, so a fingerprint has variants in few classes: in the
    order of bits ** radius of them, not in 2 ** bits."""
    found = np.zeros(len(values), np.int64)
    for bit, place in enumerate(np.random.default_rng(64).permutation(64)[:bits].astype(np.uint64)):
        found |= (values >> place & np.uint64(1)).astype(np.int64) << bit
    return found


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): enough pairs of distinct fingerprints within `max_bits` to connect all such
    pairs. `prints` holds distinct values in the column print. The distance must be even:
    only then are all fingerprints at one variant within it."""
    if max_bits % 2:
        raise ValueError(f"max_bits must be even, not {max_bits}")
    radius = max_bits // 2
    flips = _patterns(radius)
    n = prints.count()
    class_bits = max(5, int(np.ceil(np.log2(max(1, n * len(flips) / GROUP_VARIANTS)))))
    flip_class = _classes(flips, class_bits + PART_BITS)
    reached = np.unique(flip_class & ((1 << class_bits) - 1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            own = _classes(values.view(np.uint64), class_bits)
            for part in np.array_split(np.arange(len(values)), 1 + len(values) * len(reached) // 1_000_000):
                yield pa.record_batch({
                    "class": np.bitwise_xor.outer(own[part], reached).ravel(),
                    "print": np.repeat(values[part], len(reached)),
                })

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        value = np.sort(group["print"].to_numpy().view(np.uint64))
        target = _classes(value, class_bits + PART_BITS) ^ int(group["class"].iloc[0])
        found = [_meet(value, target ^ (part << class_bits)) for part in range(1 << PART_BITS)]
        pair = np.unique(np.concatenate(found, axis=1), axis=1)
        return pd.DataFrame({"a": pair[0].view(np.int64), "b": pair[1].view(np.int64)})

    def _meet(value: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Links among fingerprints whose flips of the class `target` make equal variants."""
        variant, owner = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for own in np.unique(target):
            mine, flip = value[target == own], flips[flip_class == own]
            variant.append(np.bitwise_xor.outer(mine, flip).ravel())
            owner.append(np.repeat(mine, len(flip)))
        variant, owner = np.concatenate(variant), np.concatenate(owner)
        order = np.argsort(variant)
        variant, owner = variant[order], owner[order]
        same = variant[1:] == variant[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(variant) else np.empty(0, bool)
        variant, owner = variant[shared], owner[shared]
        if not len(variant):
            return np.empty((2, 0), np.uint64)
        first = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]]))
        smallest = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(owner))))
        pair = np.unique(np.stack([smallest, owner])[:, smallest != owner], axis=1)
        return pair[:, np.bitwise_count(pair[0] ^ pair[1]) <= max_bits]

    dealt = prints.select("print").mapInArrow(deal, "class long, print long")
    return dealt.groupBy("class").applyInPandas(meet, "a long, b long").distinct()


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the component is named by its smallest doc_id."""
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    smallest = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    label = components(links(smallest, max_bits))
    named = smallest.join(label, smallest["print"] == label["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    of = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(of, "component").select(F.col("print").alias("of"), "component_id")
    return prints.join(named, prints["print"] == named["of"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group, columns unchanged: that with the smallest doc_id, null ids last."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    # Row numbers depend on how the input is read, so they are written once.
    keyed = stored(docs.select(F.struct("*").alias("doc"), key.alias("key")), "simhash-rows")
    found = near_copies(keyed.select(F.col("key").alias("doc_id"), "doc.text"), shingle_words, max_bits)
    chosen = found.filter(F.col("doc_id.row") == F.col("component_id.row")).select(F.col("doc_id.row").alias("chosen"))
    return keyed.join(chosen, F.col("key.row") == F.col("chosen"), "left_semi").select("doc.*")


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_copies(read(spark, data_dir, "documents"))
