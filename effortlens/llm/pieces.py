"""SentencePiece encoding and decoding by a streaming Viterbi search.

For a BPE vocabulary every prefix of a text has exactly one last piece: the one that the
merges leave standing after the piece before it. The search goes through the text keeping
that backpointer for each position. A piece reaches back no further than the longest one,
so only a window of that length is open; when the paths from all its positions run into one
boundary, the ids before it are final and are handed out.

No piece continues over a space, so texts are searched word by word and each worker
remembers words it has met. Ids equal those of the sentencepiece library. Decoding gives
the text back exactly, except that the character U+2581, which stands for a space in the
vocabulary, returns as one.

Null texts count as empty and have no ids. Repeated rows are encoded alike. Other columns
are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from effortlens.llm.words import read

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Words a worker remembers before it starts afresh.
REMEMBERED = 700_000
#: Positions searched between two looks for a common boundary.
STRIDE = 256


class Pieces(dict):
    """Ids of words (packed 32-bit), found on first use; and the way back to text."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.ids, self.rank, self.bytes, self.texts = {}, {}, {}, []
        for i in range(model.piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.texts.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.texts.append(b"")
            else:
                self.ids[piece], self.rank[piece] = i, -model.get_score(i)
                self.texts.append(piece.replace(SPACE, " ").encode())
        self.longest = max(map(len, self.ids))
        #: Neighbouring characters that some piece holds; no piece continues over others.
        self.joined = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.inner: dict[str, bytes] = {}
        self.fits = lru_cache(400_000)(self._fits)

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters leaves just these two pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])

    def search(self, text: str) -> Iterator[int]:
        """The ids of `text`, handed out as soon as they are final."""
        last, start = [""], 0  # last[i] is the piece that ends at start + i
        ids, fits, longest = self.ids, self.fits, self.longest
        for end in range(1, len(text) + 1):
            for begin in range(end - 1, max(-1, end - 1 - longest), -1):
                piece = text[begin:end]
                if (piece in ids or begin == end - 1) and fits(last[begin - start], piece):
                    last.append(piece)
                    break
            if end % STRIDE == 0 or end == len(text):
                open_ = {end} if end == len(text) else set(range(end - self.longest, end + 1))
                while len(open_) > 1:
                    far = max(open_)
                    open_ = open_ - {far} | {max(start, far - len(last[far - start]))}
                boundary = at = open_.pop()
                path = []
                while at > start:
                    path.append(last[at - start])
                    at -= len(path[-1])
                for piece in reversed(path):
                    if piece in self.ids:
                        yield self.ids[piece]
                    else:
                        yield from (self.bytes[b] for b in piece.encode("utf-8", "replace"))
                last, start = last[boundary - start:], boundary

    def __missing__(self, word: str) -> bytes:
        """The ids of a space and `word`, joined from the parts that no piece connects."""
        if len(self) + len(self.inner) >= REMEMBERED:
            self.clear()
            self.inner.clear()
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        if cuts:
            parts = [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)])]
            found = self[word[:cuts[0]]] + b"".join([self._part(part) for part in parts])
        else:
            found = np.array(list(self.search(SPACE + word)), np.int32).tobytes()
        if len(word) <= 100:
            self[word] = found
        return found

    def _part(self, part: str) -> bytes:
        found = self.inner.get(part)
        if found is None:
            found = np.array(list(self.search(part)), np.int32).tobytes()
            if len(part) <= 100:
                self.inner[part] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            # Runs of spaces belong to the word after them.
            words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
            return np.frombuffer(b"".join([self[w[1:]] for w in words]), np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, text.split(" "))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(1)
def pieces(model_file: str) -> Pieces:
    """The vocabulary, loaded once per worker."""
    return Pieces(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids, round_trip): the ids, and whether they decode to the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model_file)
        for whole in batches:
            for i in range(0, len(whole), 500):
                batch = whole.slice(i, 500)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                ids = [vocabulary.encode(t) for t in texts]
                sizes = np.array([len(x) for x in ids])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column(0), "n_tokens": pa.array(sizes, pa.int64()),
                    "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                    "round_trip": [vocabulary.decode(x) == t for x, t in zip(ids, texts)],
                })

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, round_trip boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model_file)
        for batch in batches:
            texts = [vocabulary.decode(np.array(ids or [], np.int32)) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return encoded.select(encoded["doc_id"].cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def run_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
