"""Token-id output: a corpus as files of wavelet matrices, one shard per file.

Documents are encoded, closed with an end id and laid out in ascending doc_id order. Every
shard is one compressed Parquet file with the bit-planes of its tokens, so single tokens,
counts and occurrences can be looked up without unpacking it.

Null and empty texts have the end id only. Repeated rows follow each other. Other columns
are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from effortlens.llm.wavelet import Wavelet
from effortlens.llm.words import read
from effortlens.workspace import run_dir

VOCABULARY = "word_bpe_49k.json"
END = 2
#: A shard closes after the document that takes it past this many tokens.
SHARD_TOKENS = 4_000_000
#: Words and stems of words that a worker keeps.
REMEMBERED, STEMS = 500_000, 1_200_000

SCHEMA = """first_doc long, n_tokens long, doc_ids array<long>, lengths array<long>, alphabet binary,
    planes array<binary>, counts array<binary>, zeros array<long>"""


#: Words one to a line: the letters of a Latin word in lower case and the punctuation after it,
#: where the vocabulary splits it. Other words have neither.
PLAIN = re.compile("^(?:([a-zß-öø-ɏ]+)([.,;:!?]*)|.*)$", re.M)


class Words(dict):
    """Packed ids of words. The vocabulary drops white space, so words encode alone."""

    def __init__(self, file: str) -> None:
        self.encoder, self.plain = Tokenizer.from_file(file), Tokenizer.from_file(file)
        # Plain words need neither normalising nor splitting.
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        special = {i: t.content for i, t in self.encoder.get_added_tokens_decoder().items() if t.special}
        self.mark, self.between = next(iter(special.items()), (-1, ""))
        self.parts: dict[str, bytes] = {"": b""}
        self.closing = np.zeros(self.encoder.get_vocab_size(), bool)
        self.closing[[i for token, i in self.encoder.get_vocab().items() if token.endswith("</w>")]] = True

    def learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(words)
        if len(self.parts) > STEMS:
            self.parts = {"": b""}
        stems, marks = zip(*PLAIN.findall(b"\n".join(new).decode().lower())) if new else ((), ())
        self._learn_plain({part for side in (set(stems), set(marks)) for part in side if part not in self.parts})
        parts = self.parts.__getitem__
        self.update(zip(new, map(bytes.__add__, map(parts, stems), map(parts, marks))))
        others = [w for w, stem in zip(new, stems) if not stem]
        # A special token between words costs less than a call for each word.
        joint = [w for w in others if self.between and self.between.encode() not in w]
        alone = [w for w in others if not self.between or self.between.encode() in w]
        self._learn(joint, 200)
        self._learn(alone, 1)

    def _learn_plain(self, parts: set[str]) -> None:
        """Every part ends with the one token that closes a word."""
        new = list(parts)
        texts = [" ".join(new[i:i + 200]) for i in range(0, len(new), 200)]
        for i in range(0, len(texts), 100):
            ids = np.array([x for found in self.plain.encode_batch_fast(texts[i:i + 100], add_special_tokens=False) for x in found.ids], np.uint32)
            packed, at = ids.tobytes(), 0
            for part, end in zip(new[200 * i:], (4 * (np.flatnonzero(self.closing[ids]) + 1)).tolist()):
                self.parts[part] = packed[at:end]
                at = end

    def _learn(self, words: list[bytes], together: int) -> None:
        parts = [words[i:i + together] for i in range(0, len(words), together)]
        for i in range(0, len(parts), 100):
            texts = [self.between.join([w.decode() for w in part]) for part in parts[i:i + 100]]
            for part, found in zip(parts[i:i + 100], self.encoder.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(found.ids, np.uint32)
                end = np.append(np.flatnonzero(ids == self.mark), len(ids)) if len(part) > 1 else [len(ids)]
                packed, at = ids.tobytes(), 0
                for word, stop in zip(part, end):
                    self[word] = packed[4 * at:4 * stop]
                    at = stop + 1


@lru_cache(1)
def _words(file: str) -> Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Words(file)


def write_tokens(docs: DataFrame, vocabulary_file: str, path: str, end: int = END) -> None:
    """Write the shards of `docs` to `path`."""
    closing = np.array([end], np.uint32).tobytes()

    def shard(ids: list[int], tokens: list[bytes]) -> pa.RecordBatch:
        wavelet = Wavelet.of(np.frombuffer(b"".join(tokens), np.uint32))
        return pa.RecordBatch.from_pylist([{
            "first_doc": ids[0], "n_tokens": wavelet.n, "doc_ids": ids, "lengths": [len(t) // 4 for t in tokens],
            "alphabet": wavelet.alphabet.tobytes(), "planes": wavelet.planes, "counts": wavelet.counts, "zeros": wavelet.zeros,
        }], _ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _words(vocabulary_file)
        ids, tokens, size = [], [], 0
        for whole in batches:
            for i in range(0, len(whole), 500):
                batch = whole.slice(i, 500)
                split = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
                known.learn({w for words in split for w in words})
                for doc_id, words in zip(batch.column(0).to_pylist(), split):
                    ids.append(doc_id)
                    tokens.append(b"".join([*map(known.__getitem__, words), closing]))
                    size += len(tokens[-1]) // 4
                    if size >= SHARD_TOKENS:
                        yield shard(ids, tokens)
                        ids, tokens, size = [], [], 0
        if ids:
            yield shard(ids, tokens)

    ordered = docs.select(docs["doc_id"].cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SCHEMA).write.option("maxRecordsPerFile", 1).parquet(path)


_ARROW = pa.schema({
    "first_doc": pa.int64(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
    "alphabet": pa.binary(), "planes": pa.list_(pa.binary()), "counts": pa.list_(pa.binary()), "zeros": pa.list_(pa.int64()),
})


def wavelet(row: dict) -> Wavelet:
    """The wavelet matrix of one shard row."""
    return Wavelet(row["n_tokens"], np.frombuffer(row["alphabet"], np.uint32), row["planes"], row["counts"], row["zeros"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The shards, each with its `file`."""
    return spark.read.schema(SCHEMA).parquet(path).select("*", F.col("_metadata.file_path").alias("file"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                tokens, lengths = wavelet(row).tokens().astype("<u4"), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.record_batch({
                    "file": pa.array([row["file"]] * len(lengths), pa.string()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": ends - lengths, "n_tokens": lengths,
                    "ids_crc32": pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(ends - lengths, ends)], pa.int64()),
                })

    shards = read_tokens(spark, path)
    # One small row per shard; shards don't share a first document unless it repeats.
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    base = shards.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    documents = shards.mapInArrow(run, "file string, doc_id long, start long, n_tokens long, ids_crc32 long")
    return documents.join(base, "file").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "token-files")
    write_tokens(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), path)
    return token_index(spark, path)
