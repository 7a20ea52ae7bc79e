"""Packing: every token in exactly one piece, sequences gapless and nearly full (texts made up for the test)."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from estatelens.llm import packing

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeiourstlnéß") for _ in range(rng.randint(1, 9)))
    texts = [None, "", " ", "a  b\n\n c\t", "it's 12345 　 x", "before<|endoftext|>after", "x" * 3000, "far" + " " * 700_000 + "away"]
    return texts + [" ".join(word() for _ in range(int(rng.paretovariate(0.9) * 20) % 4000)) for _ in range(300)]


def test_round_trip(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = packing.pack(packing.token_pieces(docs, VOCABULARY.read_text(), 2048)).collect()
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048
    assert sum(r["length"] for r in rows) > 0.93 * 2048 * len(by_sequence)


def first_fit_decreasing(sizes, counts, room):
    free = defaultdict(int)
    for size, count in sorted(zip(sizes, counts), reverse=True):
        for space in sorted(s for s in free if s >= size):
            while count and free[space]:
                bins = min(free[space], max(1, count // (space // size)))
                each = min(space // size, count)
                free[space] -= bins
                free[space - each * size] += bins
                count -= bins * each
        each = room // size
        free[room - each * size] += count // each
        if count % each:
            free[room - count % each * size] += 1
    return sum(free.values())


@pytest.mark.parametrize("seed", range(6))
def test_patterns_place_every_piece(seed):
    rng = random.Random(seed)
    sizes = sorted(rng.sample(range(1, 65), rng.randint(1, 40)))
    counts = [rng.choice([1, 2, 50, 1000, 20000]) for _ in sizes]
    plan = packing.cutting_patterns(sizes, counts, 64)
    placed = defaultdict(int)
    for pattern, copies in plan:
        assert copies > 0 and sum(s * n for s, n in pattern.items()) <= 64
        for s, n in pattern.items():
            placed[s] += n * copies
    assert placed == dict(zip(sizes, counts))
    assert sum(c for _, c in plan) <= first_fit_decreasing(sizes, counts, 64)


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, VOCABULARY.read_text())).count() == 0
