"""Aligned tokens against a plain loop over whole texts."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from estatelens.llm import token_alignment as T

TEXTS = [
    "The tokenizers cut words differently.", "", None, "the the  the\n\nthe", " leading and trailing ", " leading", "trailing ", "two  spaces", "line\n end", "line \nend", "Größe – naïve 東京 🙂",
    "a▁b can't be given back", "<|endoftext|> is </s> plain text", "x" * 3000, "tab\tand\x1cseparators\x85here   and", "a", " ", "\n",
    "The tokenizers cut words differently.", "don't we'll 123 4567 3.14 a_b_c https://example.org/?q=1", " " * 700_000 + "far",
]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


def expected(texts, vocabulary, model):
    """Token by token, without cutting texts into pieces."""
    a = Tokenizer.from_str(vocabulary)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    tools = T.Aligner(vocabulary, model)
    docs = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if text and (b"".join(tools.bytes_b[i] for i in ids_b) != (" " + text).encode() or b"".join(tools.bytes_a[i] for i in ids_a) != (" " + text).encode()):
            ids_a, ids_b = [], []
        links, groups, i, j, end_a, end_b, start = [], [], 0, 0, 0, 0, (0, 0)
        while i < len(ids_a):
            links.append((ids_a[i], ids_b[j]))
            next_a, next_b = end_a + len(tools.bytes_a[ids_a[i]]), end_b + len(tools.bytes_b[ids_b[j]])
            if next_a <= next_b:
                i, end_a = i + 1, next_a
            if next_b <= next_a:
                j, end_b = j + 1, next_b
            if next_a == next_b:
                groups.append(",".join(map(str, ids_a[start[0] : i])) + "|" + ",".join(map(str, ids_b[start[1] : j])))
                start = i, j
        docs.append((ids_a, ids_b, groups, links))
    count = Counter(p for *_, links in docs for p in set(links))
    highest = Counter()
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    return [
        (i, len(x), len(y), len(g), len(l), sum(count[p] == highest[p[0]] for p in l), sum(count[p] for p in l), ";".join(g))
        for i, (x, y, g, l) in enumerate(docs)
    ]


@pytest.mark.parametrize("at_once", [1 << 22, 40])
def test_alignment(spark, files, monkeypatch, at_once):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(5)
    want = expected(TEXTS, *files)
    if at_once < 100:  # several lookup tables
        monkeypatch.setattr(T, "PAIRS_AT_ONCE", at_once)
        monkeypatch.setattr(T, "token_parts", lambda tools: 50)
    got = sorted(tuple(r) for r in T.token_alignments(docs, *files).collect())
    assert got == want


def test_empty_table(spark, files):
    assert T.token_alignments(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


@pytest.mark.parametrize("n", [0, 1, 7, 20_000])
def test_hash_is_minimal_and_perfect(n):
    keys = np.random.default_rng(1).choice(1 << 40, n, replace=False)
    function = T.PairHash.over(keys)
    assert sorted(function(keys).tolist()) == list(range(n))
    again = T.PairHash(function.n, function.marks)
    assert (again(keys) == function(keys)).all()
