"""Alignment of two tokenizers against a plain walk over the bytes."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from effortlens.llm import alignment

TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "Über  allen Gipfeln\nist Ruh", "don't <|endoftext|> </s> <0x41>", "😀 日本語 x　y \x0b\x00 z",
         "a b", "▁under_score▁", "ﬁne ① Ⅷ", "trailing  ", "x" * 3000, "naïve " * 400, "123 4567\t\t8", "The cat sat on the mat."]


def brute(texts, folder):
    """Groups by comparing the running byte offsets of both tokenizers."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.MODEL))
    known = alignment.vocabularies(os.path.join(folder, alignment.RANKS), os.path.join(folder, alignment.MODEL))
    tokens = [known.first.decode_single_token_bytes(i) for i in range(known.first.n_vocab)]
    aligned = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        ends = [np.cumsum([len(names[i]) for i in ids]).tolist() for ids, names in ((a, tokens), (b, known.second_bytes))]
        if text and any(b"".join(names[i] for i in ids) != (" " + text).encode() for ids, names in ((a, tokens), (b, known.second_bytes))):
            a, b, ends = [], [], [[], []]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [tuple([i for i, end in zip(ids, e) if low < end <= high] for ids, e in ((a, ends[0]), (b, ends[1]))) for low, high in zip([0, *cuts], cuts)]
        aligned.append((a, b, groups))
    return aligned


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in (alignment.RANKS, alignment.MODEL)]


def test_report_equals_comparing_offsets(spark, files):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    aligned = brute(TEXTS, os.environ["TOKENIZER_DIR"])
    count = Counter((a[-1], b[-1]) for _, _, groups in aligned for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    written = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    want = {(i, len(a), len(b), len(groups), len(groups), sum(count[x[-1], y[-1]] == most[y[-1]] for x, y in groups), sum(count[x[-1], y[-1]] for x, y in groups),
             hashlib.sha256(written(groups).encode()).hexdigest() if a else "") for i, (a, b, groups) in enumerate(aligned)}
    assert {tuple(r) for r in alignment.alignment_report(docs, *files).collect()} == want
    assert sum(len(a) > 0 for a, _, _ in aligned) >= 10
    for row in alignment.align(docs, *files).collect():
        _, _, groups = aligned[row.doc_id]
        cut = lambda ids, ends: [ids[a:b] for a, b in zip([0, *ends], ends)]
        assert list(zip(cut(row.first, row.first_ends), cut(row.second, row.second_ends))) == groups


def test_no_documents(spark, files):
    assert alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_groups_of_random_cuts():
    random = np.random.default_rng(7)
    for size in (1, 2, 30, 500):
        first, second = (np.union1d(random.choice(size, random.integers(0, size), replace=False) + 1, [size]) for _ in range(2))
        common = np.intersect1d(first, second)
        for ends, found in zip((first, second), alignment.groups(first, second)):
            assert found.tolist() == np.searchsorted(common, ends).tolist()
