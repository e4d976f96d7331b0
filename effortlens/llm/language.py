"""Language identification by multilingual mixture inference.

Character trigrams are counted per labelled language. A text is then explained as a mixture:
every word comes from one of a set of languages, and expectation-maximisation estimates
their proportions from the words' trigram likelihoods. The set starts with the best single
language and takes in another one only while the penalised likelihood rises.

Texts that are null or hold no letter get `und` and score 0. Ties go to the language first
in code-point order. Rows without a label don't train. Repeated rows are judged alike.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.llm.words import read

UNKNOWN = "und"
#: Trigrams are counted in this many buckets per language.
BUCKETS = 1 << 16
#: Characters read at a time.
CHUNK = 1_000_000
ROUNDS = 8
#: Log-likelihood a further language has to add, besides half the logarithm of the words.
PENALTY = 5.0


class Model(NamedTuple):
    languages: list[str]
    log_p: np.ndarray  # one row per bucket, one column per language


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around every letter, and where words start among them."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[chars]
    chars = np.where(letter, chars, np.uint32(32))
    mixed = chars[:-2] * np.uint32(0x9E3779B1) ^ chars[1:-1] * np.uint32(0x85EBCA77) ^ chars[2:] * np.uint32(0xC2B2AE3D)
    at = np.flatnonzero(letter[1:-1])
    mixed = mixed[at]
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(16)).astype(np.int64) % BUCKETS, np.flatnonzero(~letter[at])  # letter[at] is the one before


def train(docs: DataFrame) -> Model:
    """Trigram likelihoods from all (text, lang) rows. The model that reaches the driver
    has BUCKETS numbers per language, however many rows there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, found in texts.items():
                whole, total = "\n".join(found), totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for i in range(0, len(whole), CHUNK):
                    total += np.bincount(_trigrams(whole[i:i + CHUNK])[0], minlength=BUCKETS)
        for lang, total in totals.items():
            held = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(held), pa.string()), "bucket": held, "n": total[held]})

    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    rows = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[rows["bucket"], [languages.index(lang) for lang in rows["lang"]] if len(rows) else []] = rows["n"]
    return Model(languages, np.log((counts + 0.5) / (counts.sum(0) + 0.5 * BUCKETS)).astype(np.float32))


def _word_scores(text: str, model: Model) -> np.ndarray:
    """Log-likelihood of every word under every language."""
    found = []
    for i in range(0, len(text), CHUNK):
        bucket, start = _trigrams(text[i:i + CHUNK])
        if len(bucket):
            found.append(np.add.reduceat(model.log_p[bucket], start, axis=0))
    return np.concatenate(found) if found else np.empty((0, len(model.languages)), np.float32)


def _fit(likely: np.ndarray, start: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM over many texts at once: proportions of the `active` languages, log-likelihood."""
    size = np.diff(np.append(start, len(likely)))
    share = active / active.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        part = likely * np.repeat(share, size, axis=0)
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, start, axis=0) / size[:, None]
    return share, np.add.reduceat(np.log((likely * np.repeat(share, size, axis=0)).sum(1)), start)


def mixtures(scores: list[np.ndarray]) -> np.ndarray:
    """Language proportions of texts, each given by its words' scores (at least one)."""
    size = np.array([len(s) for s in scores])
    score = np.concatenate(scores).astype(np.float64)
    start = np.cumsum(size) - size
    top = score.max(1)
    likely = np.exp(np.maximum(score - top[:, None], -200))
    total = np.add.reduceat(score, start, axis=0)
    rows = np.arange(len(size))
    active = np.zeros((len(size), score.shape[1]))
    active[rows, total.argmax(1)] = 1
    share, best = active.copy(), total.max(1) - np.add.reduceat(top, start)
    while len(rows) and score.shape[1] > 1:
        # The next language is the one that explains most of what the set leaves open.
        now = (likely * np.repeat(share[rows], size[rows], axis=0)).sum(1)
        gain = np.add.reduceat(np.maximum(np.log(likely) - np.log(np.maximum(now, 1e-90))[:, None], 0), start, axis=0)
        gain[active[rows] > 0] = -1
        wider = active[rows]
        wider[np.arange(len(rows)), gain.argmax(1)] = 1
        # The gain is an upper bound on what the language can add.
        cost = PENALTY + 0.5 * np.log(size[rows] + 1)
        hopeful = gain.max(1) > cost
        keep = np.repeat(hopeful, size[rows])
        rows, wider, cost, likely = rows[hopeful], wider[hopeful], cost[hopeful], likely[keep]
        if not len(rows):
            break
        start = np.cumsum(size[rows]) - size[rows]
        found, value = _fit(likely, start, wider)
        better = value - best[rows] > cost
        keep = np.repeat(better, size[rows])
        rows, likely = rows[better], likely[keep]
        active[rows], share[rows], best[rows] = wider[better], found[better], value[better]
        start = np.cumsum(size[rows]) - size[rows]
    return share


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, languages): the main language, its proportion, and the set."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for i in range(0, len(whole), 200):
                batch = whole.slice(i, 200)
                scores = [_word_scores(t or "", known) if known.languages else [] for t in batch.column(1).to_pylist()]
                held = [k for k, s in enumerate(scores) if len(s)]
                lang, score, languages = [UNKNOWN] * len(scores), [0.0] * len(scores), [[] for _ in scores]
                if held:
                    for k, share in zip(held, mixtures([scores[k] for k in held])):
                        lang[k], score[k] = known.languages[share.argmax()], min(1.0, float(share.max()))
                        languages[k] = [known.languages[j] for j in np.flatnonzero(share)]
                yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": lang, "score": score,
                                       "languages": pa.array(languages, pa.list_(pa.string()))})

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, languages array<string>")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from two thirds of the documents and judge all; `held_out` marks the rest."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return predict(docs, train(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
