"""Token alignment against the libraries' own tokens, compared byte by byte."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loanmart.llm.token_alignment import Csr, align_tokenizers, multiply, transpose

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
VOCABULARY, MODEL = TOKENIZERS / "byte_bpe_50k.json", TOKENIZERS / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(str(VOCABULARY))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=str(MODEL))


def _tokens(text, libraries):
    """(id, first byte, end) of both libraries' tokens; none where they lose bytes."""
    first, second = libraries
    encoded = first.encode(" " + text, add_special_tokens=False)
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    sides = [[(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)], []]
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", piece)
        sides[1].append((i, bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()))
    placed = []
    for side in sides:
        if b"".join(t for _, t in side) != f" {text}".encode():
            return [], []
        ends = np.cumsum([len(t) for _, t in side]).tolist()
        placed.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
    return placed


def _expected(texts, libraries):
    rows, counts = [], Counter()
    for text in texts:
        a, b = _tokens(text, libraries) if text else ([], [])
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append([[i for i, s, e in side if start <= s and e <= end] for side in (a, b)])
            start = end
        rows.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (
            n_a, n_b, len(groups), len(links), sum(len(x) * len(y) for x, y in groups),
            sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
            ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
        )
        for n_a, n_b, groups, links in rows
    ]


def test_alignment_equals_overlaps_of_the_libraries_tokens(spark, libraries):
    pick = random.Random(5)
    parts = ["token", "izer", "Straße", " ", "  ", "\n", "日本語", "😀", "it's", "<|endoftext|>", "</s>", "12345", "!!", " ", "é", "\x1f", "=" * 9]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 30))) for _ in range(150)]
    texts += ["", None, " ", "▁ is lost by one of them", "a b c", "a b c"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    found = align_tokenizers(docs, VOCABULARY.read_text(), MODEL.read_bytes(), block_units=40)
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert got == dict(enumerate(_expected(texts, libraries)))


def test_alignment_of_odd_and_empty_tables(odd_docs, no_docs):
    found = align_tokenizers(odd_docs, VOCABULARY.read_text(), MODEL.read_bytes()).collect()
    assert len(found) == odd_docs.count()
    assert all((r.n_a, r.groups) == (0, "") for r in found if r.doc_id in (3, 4))
    assert align_tokenizers(no_docs, VOCABULARY.read_text(), MODEL.read_bytes()).count() == 0


def test_products_of_sparse_matrices():
    pick = np.random.default_rng(2)
    left, right = pick.integers(-1, 2, (7, 9)), pick.integers(-1, 2, (9, 5))
    sparse = lambda m: Csr(np.append(0, np.cumsum((m != 0).sum(1))), np.nonzero(m)[1], m[m != 0])
    product, dense = multiply(sparse(left), sparse(right), 5), np.zeros((7, 5), int)
    dense[product.rows, product.columns] = product.values
    assert (dense == left @ right).all()
    turned, dense = transpose(sparse(left), 9), np.zeros((9, 7), int)
    dense[turned.rows, turned.columns] = turned.values
    assert (dense == left.T).all()
