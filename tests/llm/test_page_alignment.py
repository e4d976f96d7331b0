"""Page differencing against the textbook table, and on pages that repeat themselves."""

import time

import numpy as np

from effortlens.llm import html


def longest(own, other):
    table = np.zeros((len(own) + 1, len(other) + 1), int)
    for i, a in enumerate(own):
        for j, b in enumerate(other):
            table[i + 1, j + 1] = table[i, j] + 1 if a == b else max(table[i, j + 1], table[i + 1, j])
    return table[-1, -1]


def test_shared_lines_are_a_longest_common_subsequence():
    random = np.random.default_rng(8)
    for _ in range(300):
        own, other = (random.integers(0, 4, random.integers(0, 14)).tolist() for _ in range(2))
        if own != other:
            left = html.without_shared(own, other)
            shared, rest = [line for i, line in enumerate(own) if i not in left], iter(other)
            assert len(shared) == longest(own, other) and all(line in rest for line in shared)


def test_long_repetitive_pages_take_seconds():
    started = time.process_time()
    zeros = ["0"] * 50_000
    assert html.without_shared([*zeros, "own"], [*zeros[1:], "other"]) == {49_999, 50_000}
    assert html.lines("<div>" * 50_000 + "text" + "</span></section>" * 50_000) == [(False, "text")]
    assert time.process_time() - started < 20
