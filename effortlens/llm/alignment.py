"""Alignment of two tokenizers' tokens by pointer jumping.

Both tokenizers cut the same bytes. Every token points to the token that reaches farthest to
the right among those it shares a byte with; at a common end both point to the second
tokenizer's token, which points to itself. Following the pointers, two steps at first and
twice as many each time, takes every token to the last one of its connected group. Groups
are the smallest stretches that both tokenizers cut out alike, and their last tokens are
linked. Texts of a batch are aligned at once, laid end to end.

How often two ids are linked is counted over the corpus. Of two tokens that end together,
the shorter is an end of the longer, so there are at most as many pairs as both
vocabularies have bytes, and the counts fit every worker however large the corpus.

The first tokenizer is a byte-level BPE given as ranks, the second a SentencePiece model
that puts a space before each text; the first gets that space, too. Strings of special
tokens are plain text. Null and empty texts have no tokens, and neither have texts whose
bytes one of the tokenizers changes. Repeated rows count as often as they come. Other columns
are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.llm.words import read, stored

RANKS, MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"
#: Texts are aligned together up to about so many characters.
BATCH_CHARS = 400_000


class Vocabularies(NamedTuple):
    """Two tokenizers, the bytes of the second one's ids, and the length of all ids in bytes."""

    first: tiktoken.Encoding
    second: sentencepiece.SentencePieceProcessor
    second_bytes: list[bytes]
    first_length: np.ndarray
    second_length: np.ndarray


@lru_cache(1)
def vocabularies(ranks_file: str, model_file: str) -> Vocabularies:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_file=model_file)
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace(SPACE, " ").encode()
    second_bytes = [piece(i) for i in range(second.piece_size())]
    lengths = (np.array([len(token) for token in tokens]) for tokens in (sorted(ranks, key=ranks.get), second_bytes))
    return Vocabularies(first, second, second_bytes, *lengths)


def groups(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, numbered from 0 in order, from the tokens' ascending ends."""
    n = len(first_ends)
    into_second = np.searchsorted(second_ends, first_ends)
    into_first = np.searchsorted(first_ends, second_ends)
    ends_there = first_ends[into_first] == second_ends
    jump = np.concatenate([n + into_second, np.where(ends_there, n + np.arange(len(second_ends)), into_first)])
    while not np.array_equal(further := jump[jump], jump):
        jump = further
    last = np.cumsum(ends_there) - 1
    label = last[jump - n]
    return label[:n], label[n:]


class Aligned(NamedTuple):
    """Tokens of several texts end to end, each with its group, and the cuts between texts."""

    first: np.ndarray
    second: np.ndarray
    first_group: np.ndarray
    second_group: np.ndarray
    first_cuts: np.ndarray
    second_cuts: np.ndarray


def align_texts(texts: list[str | None], known: Vocabularies) -> Aligned:
    firsts, seconds, none = [], [], np.empty(0, np.int64)
    for text, ids in zip(texts, known.second.encode([text or "" for text in texts], num_threads=1)):
        # A byte-level tokenizer keeps all bytes; the other one may have changed some.
        same = text and b"".join(map(known.second_bytes.__getitem__, ids)) == (" " + text).encode()
        firsts.append(known.first.encode_to_numpy(" " + text, disallowed_special=()) if same else none)
        seconds.append(np.array(ids, np.int64) if same else none)
    flat = [np.concatenate(side).astype(np.int64) for side in (firsts, seconds)]
    cuts = [np.concatenate([[0], np.cumsum([len(ids) for ids in side])]).astype(np.int64) for side in (firsts, seconds)]
    labels = groups(np.cumsum(known.first_length[flat[0]]), np.cumsum(known.second_length[flat[1]])) if len(flat[0]) else (flat[0], flat[1])
    return Aligned(*flat, *labels, *cuts)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    for batch in batches:
        ids, texts, start, size = batch.column(0), batch.column(1).to_pylist(), 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= BATCH_CHARS or i == len(texts):
                yield ids.slice(start, i - start), texts[start:i]
                start, size = i, 0


def _ends(group: np.ndarray) -> np.ndarray:
    """Positions of each group's last token."""
    return np.flatnonzero(np.append(group[1:] != group[:-1], [True] * (len(group) > 0)))


def _align(batches: Iterator[pa.RecordBatch], ranks_file: str, model_file: str) -> Iterator[pa.RecordBatch]:
    known = vocabularies(ranks_file, model_file)
    for ids, texts in _batches(batches):
        found = align_texts(texts, known)
        columns = []
        for tokens, group, cuts in ((found.first, found.first_group, found.first_cuts), (found.second, found.second_group, found.second_cuts)):
            ends = _ends(group)
            bounds = np.searchsorted(ends, cuts)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            columns += [pa.ListArray.from_arrays(cuts.astype(np.int32), tokens.astype(np.int32)),
                        pa.ListArray.from_arrays(bounds.astype(np.int32), (ends + 1 - cuts[text]).astype(np.int32))]
        yield pa.record_batch([ids, columns[0], columns[2], columns[1], columns[3]], names=["doc_id", "first", "second", "first_ends", "second_ends"])


def align(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """(doc_id, first, second, first_ends, second_ends): the ids of both tokenizers and, for
    every group in order, how many tokens of each end with it or before."""
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        lambda batches: _align(batches, ranks_file, model_file),
        "doc_id long, first array<int>, second array<int>, first_ends array<int>, second_ends array<int>")


def _written(first: np.ndarray, second: np.ndarray, first_ends: np.ndarray, second_ends: np.ndarray, names: list[bytes]) -> bytes:
    """The groups as 'a1,a2|b1;a3|b2': `names` has every id followed by each of ',', '|' and ';'."""
    places = [np.searchsorted(ends, np.arange(len(ids)), side="right") * 2 + side for side, (ids, ends) in enumerate(((first, first_ends), (second, second_ends)))]
    mark = np.zeros(len(first) + len(second), np.int64)
    mark[first_ends - 1], mark[len(first) + second_ends - 1] = 1, 2
    order = np.argsort(np.concatenate(places), kind="stable")
    return b"".join(map(names.__getitem__, (np.concatenate([first, second]).astype(np.int64) * 3 + mark)[order].tolist()))[:-1]


_LINKS = pa.schema({"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string(), "links": pa.binary()})


def _link(aligned: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: list[bytes] = []
    for batch in aligned:
        columns = [(column.offsets.to_numpy(), column.values.to_numpy()) for column in batch.columns[1:]]
        rows = []
        for i, doc_id in enumerate(batch.column(0).to_pylist()):
            first, second, first_ends, second_ends = (values[at[i]:at[i + 1]] for at, values in columns)
            top = max(first.max(initial=-1), second.max(initial=-1))
            names += [b"%d%c" % (k, mark) for k in range(len(names) // 3, top + 1) for mark in b",|;"]
            links = first[first_ends - 1].astype(np.int64) << 32 | second[second_ends - 1]
            digest = hashlib.sha256(_written(first, second, first_ends, second_ends, names)).hexdigest() if len(first) else ""
            rows.append(dict(zip(_LINKS.names, (doc_id, len(first), len(second), len(first_ends), digest, links.tobytes()))))
        yield pa.RecordBatch.from_pylist(rows, _LINKS)


def with_links(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, links): links as packed pairs of ids."""
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        lambda batches: _link(_align(batches, ranks_file, model_file)),
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def link_counts(linked: DataFrame) -> DataFrame:
    """(first, second, n): how often two ids are linked in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64), return_counts=True)
            yield pa.record_batch({"pair": pair, "n": n})

    counted = linked.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.select(F.shiftright("pair", 32).cast("int").alias("first"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("second"), "n")


def alignment_report(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Per document: numbers of tokens, groups and links, how many links are the commonest of
    their second id, the sum of the links' counts, and a digest of the groups."""
    linked = stored(with_links(docs, ranks_file, model_file), "links")
    counts = link_counts(linked).toPandas()  # bounded by the vocabularies, see above
    counts["best"] = counts["n"] == counts.groupby("second")["n"].transform("max")
    counts["pair"] = counts["first"].astype("int64") * 2**32 + counts["second"]
    counts = counts.sort_values("pair")
    table = docs.sparkSession.sparkContext.broadcast(tuple(counts[name].to_numpy() for name in ("pair", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = table.value
        for batch in batches:
            links = batch.column("links").to_pylist()
            cuts = np.concatenate([[0], np.cumsum([len(x) // 8 for x in links])]).astype(np.int64)
            at = np.searchsorted(pair, np.frombuffer(b"".join(links), np.int64))
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[cuts])
            kept = batch.select(["doc_id", "n_a", "n_b", "n_groups"])
            yield pa.record_batch([*kept.columns, pa.array(np.diff(cuts)), pa.array(sums(best)), pa.array(sums(n)), batch.column("groups_sha256")],
                                  names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def run_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_report(read(spark, data_dir, "documents"), os.path.join(folder, RANKS), os.path.join(folder, MODEL))
