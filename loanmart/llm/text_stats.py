"""Surface measures of a text: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

import numpy as np

SYMBOLS = "#*$%&|<>"
PASSAGE_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_MIX = np.uint64(0x9E3779B97F4A7C15)


def in_repeated_passages(words: list[str]) -> np.ndarray:
    """For each word whether it is inside a passage of five words that occurs twice or more, the first included."""
    if len(words) <= PASSAGE_WORDS:
        return np.zeros(len(words), bool)
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    n = len(ids) - PASSAGE_WORDS + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(PASSAGE_WORDS):
        mixed = (mixed + ids[i : i + n] + np.uint64(1)) * _MIX
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    again = np.zeros(n + 1, np.int64)
    again[order[1:][same]] = again[order[:-1][same]] = 1
    return np.convolve(again[:n], np.ones(PASSAGE_WORDS, np.int64)) > 0


def measure_lines(text: str) -> list[tuple[str, tuple[int, int, int, int, int]]]:
    """Each line that has a word, with what it adds to the MEASURES of the text."""
    words = [w.decode() for w in text.encode().split()]
    repeated = in_repeated_passages(words)
    repeated = repeated if repeated.any() else None
    symbols = [s for s in SYMBOLS if s in text]
    seen: set[str] = set()
    found, at = [], 0
    for line in text.split("\n"):
        if n := len(line.encode().split()):
            again = 0 if repeated is None else int(np.count_nonzero(repeated[at : at + n]))
            found.append((line, (n, sum(map(len, words[at : at + n])), sum(map(line.count, symbols)), int(line in seen), again)))
            seen.add(line)
            at += n
    return found


def measure(text: str) -> tuple[int, int, int, int, int]:
    """The MEASURES of a text. Words are runs without ASCII white space; word_chars counts code points."""
    return tuple(map(sum, zip(*(adds for _, adds in measure_lines(text))))) or (0,) * len(MEASURES)
