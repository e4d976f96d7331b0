"""Removal of long byte strings that occur more than once: suffix sorting to a fixed depth.

A suffix only matters through its first DEPTH bytes, so suffixes are sorted by passes over
ever longer digits and leave as soon as nothing shares their digits so far:

1. the smallest GRAM-byte string (by hash) within the first DEPTH bytes. Neighbouring
   suffixes mostly agree on it and travel as one run;
2. the bytes that all suffixes of the run span. Runs equal in these are repeated in full,
   and one of them stands for all in the last pass;
3. all DEPTH bytes of every suffix of the runs that are left.

Groups that are still equal after the last pass are exactly the repeated strings. Digits
are compared by 64-bit fingerprints, of which every decision needs two to agree.

Texts are judged as UTF-8 bytes; null counts as empty. Repeated rows are copies of each
other. Rows that share a doc_id but not their text are documents of their own. Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effortlens.llm.words import read, stored

DEPTH = 400
GRAM = 200
#: Suffixes worked on at a time; longer texts are read in overlapping blocks.
BLOCK = 1_000_000


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random byte values, and the powers of an odd number and of its inverse."""
    values = np.random.default_rng(400).integers(1, 2**64, 256, np.uint64, endpoint=False)
    base = 0x9E3779B97F4A7C15
    run = lambda b: np.multiply.accumulate(np.append(np.uint64(1), np.full(BLOCK + DEPTH, b, np.uint64)))
    return values, run(base), run(pow(base, -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


class _Block:
    """Fingerprints of any stretch of up to BLOCK + DEPTH bytes."""

    def __init__(self, data: bytes) -> None:
        values, powers, self.back = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[np.frombuffer(data, np.uint8)] * powers[:len(data)], out=self.sums[1:])

    def prints(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[begin]) * self.back[begin])


def _blocks(data: bytes) -> Iterator[tuple[int, _Block, int]]:
    """(offset, block, suffixes) over the suffixes of full depth."""
    for at in range(0, len(data) - DEPTH + 1, BLOCK):
        part = data[at:at + BLOCK + DEPTH - 1]
        yield at, _Block(part), len(part) - DEPTH + 1


def _runs(data: bytes) -> Iterator[np.ndarray]:
    """Columns start, length, gram and span of runs of neighbouring suffixes."""
    width, low = DEPTH - GRAM + 1, np.uint64((1 << 21) - 1)
    for at, block, n in _blocks(data):
        begin = np.arange(n + DEPTH - GRAM)
        gram = block.prints(begin, begin + GRAM)
        # The position in the low bits makes the first of equal grams the smallest.
        ranked = np.full(-(-len(gram) // width) * width, ~np.uint64(0))
        ranked[:len(gram)] = gram & ~low | begin.astype(np.uint64)
        ranked = ranked.reshape(-1, width)
        ahead = np.minimum.accumulate(ranked, 1).ravel()
        behind = np.minimum.accumulate(ranked[:, ::-1], 1)[:, ::-1].ravel()
        chosen = np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & low
        start = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        end = np.append(start[1:], n)
        span = block.prints(start, end + DEPTH - 1) + (end - start).astype(np.uint64)
        yield np.stack([(start + at).astype(np.uint64), (end - start).astype(np.uint64), gram[chosen[start].astype(np.int64)], span])


def _rows(ids: list, keys: list, found: list[np.ndarray], names: tuple[str, ...]) -> pa.RecordBatch:
    size = [f.shape[1] for f in found]
    columns = np.concatenate(found, axis=1).view(np.int64)
    own = np.repeat(np.arange(len(ids)), size)
    return pa.record_batch({"doc_id": pa.array(ids, pa.int64()).take(pa.array(own)), "key": np.array(keys, np.int64)[own],
                            **dict(zip(names, columns))})


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for i in range(0, len(whole), 1000):
            ids, keys, texts = whole.slice(i, 1000).columns
            found = [np.concatenate([np.empty((4, 0), np.uint64), *_runs((t or "").encode())], axis=1) for t in texts.to_pylist()]
            yield _rows(ids.to_pylist(), keys.to_pylist(), found, ("start", "length", "gram", "span"))


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole digits of every suffix of the listed runs. Suffixes repeated within a
    batch are decided here; one of them goes on to be compared with other batches."""
    for whole in batches:
        for i in range(0, len(whole), 200):
            batch = whole.slice(i, 200).to_pylist()
            found = []
            for row in batch:
                data, part = zstandard.decompress(row["packed"]), [np.empty((4, 0), np.uint64)]
                runs = np.array([(r["start"], r["length"], r["gram"], r["alone"]) for r in row["runs"]], np.int64)
                for at, block, n in _blocks(data):
                    own = runs[(runs[:, 0] >= at) & (runs[:, 0] < at + n)]
                    first = np.repeat(own[:, 0] - at - np.cumsum(own[:, 1]) + own[:, 1], own[:, 1])
                    begin = first + np.arange(len(first))
                    gram, alone = np.repeat(own[:, 2:], own[:, 1], axis=0).T
                    part.append(np.stack([(begin + at).astype(np.uint64), block.prints(begin, begin + DEPTH),
                                          (gram >> 32).astype(np.uint64), alone.astype(np.uint64)]))
                found.append(np.concatenate(part, axis=1))
            digit = np.concatenate([f[1] for f in found])
            _, first, group, count = np.unique(digit, return_index=True, return_inverse=True, return_counts=True)
            rows = _rows([r["doc_id"] for r in batch], [r["key"] for r in batch], found, ("start", "digit", "gram", "alone"))
            repeated = count[group] > 1
            needed = np.zeros(len(digit), bool)
            needed[first] = True
            needed |= repeated & (np.concatenate([f[3] for f in found]) > 0)
            # Those already decided get a digit of their own, so no group grows with its copies.
            own_digit = np.where(np.isin(np.arange(len(digit)), first), digit, _mix(digit + np.arange(len(digit), dtype=np.uint64) + np.uint64(1)))
            rows = rows.set_column(3, "digit", pa.array(own_digit.view(np.int64))).append_column("decided", pa.array(repeated))
            yield rows.filter(pa.array(needed))


def _packed(docs: DataFrame) -> DataFrame:
    """(doc_id, key, packed): compressed texts, which are what travels between machines."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zstandard.compress((t or "").encode(), 3) for t in batch.column(2).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "key": batch.column(1), "packed": pa.array(packed, pa.binary())})

    return docs.mapInArrow(pack, "doc_id long, key long, packed binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, key, start, length): runs of suffixes whose first DEPTH bytes occur elsewhere.
    `docs` has doc_id, key and text. The key is a short fingerprint of the text that tells
    apart rows with one doc_id."""
    runs = stored(docs.mapInArrow(_find_runs, "doc_id long, key long, start long, length long, gram long, span long"), "repeat-runs")
    # Stored, so that the join deals both sides anew and can split a frequent string's runs.
    often = stored(runs.groupBy("gram").count().filter("count > 1").select("gram"), "repeat-often")
    shared = stored(runs.join(often, "gram"), "repeat-shared")
    spans = shared.groupBy("gram", "span").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "key", "start", "length")).alias("one"))
    spans = stored(spans, "repeat-spans")
    mixed = spans.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest")).filter("kinds > 1 and fewest = 1").select("gram")
    open_ = spans.join(mixed, "gram").select("one.*", "gram", (F.col("n") == 1).cast("long").alias("alone"))
    open_ = open_.groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "length", "gram", "alone")).alias("runs"))
    packed = _packed(docs)
    mine = packed["doc_id"].eqNullSafe(open_["doc_id"]) & (packed["key"] == open_["key"])
    digits = packed.join(open_, mine).select(packed["doc_id"], packed["key"], "packed", "runs").mapInArrow(
        _spell, "doc_id long, key long, start long, digit long, gram long, alone long, decided boolean")
    equal = F.count("*").over(Window.partitionBy("digit", "gram"))
    last = digits.withColumn("equal", equal).filter("alone = 1 and (decided or equal > 1)").select("doc_id", "key", "start", F.lit(1).cast("long").alias("length"))
    full = shared.join(spans.filter("n > 1").select("gram", "span"), ["gram", "span"]).select("doc_id", "key", "start", "length")
    return full.union(last)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept): every document without the
    bytes that any repeated string of DEPTH bytes covers."""
    docs = docs.select(docs["doc_id"].cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 40).alias("key"), "text")
    spans = repeated_spans(docs).groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), 500):
                done = []
                for row in whole.slice(i, 500).to_pylist():
                    data = np.frombuffer(zstandard.decompress(row["packed"]), np.uint8)
                    edge = np.zeros(len(data) + 1, np.int32)
                    for span in row["spans"] or ():
                        edge[span["start"]] += 1
                        edge[span["start"] + span["length"] - 1 + DEPTH] -= 1
                    gone = np.cumsum(edge[:-1]) > 0
                    kept = data[~gone].tobytes()
                    done.append((row["doc_id"], len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0,
                                 hashlib.sha256(kept).hexdigest(), kept))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), _RESULT.types)], schema=_RESULT)

    packed = _packed(docs)
    mine = packed["doc_id"].eqNullSafe(spans["doc_id"]) & (packed["key"] == spans["key"])
    return packed.join(spans, mine, "left").select(packed["doc_id"], "packed", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


_RESULT = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
                     "kept_sha256": pa.string(), "kept": pa.binary()})


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeats(read(spark, data_dir, "documents")).drop("kept")
