"""How two tokenizers cut the same documents: aligned tokens, and which pairs belong together.

Tokens of both tokenizers that share bytes are linked.  A pair of token ids that is
linked in many documents is a translation between the vocabularies; one that is
linked in few is an accident of spelling.  That takes two passes over the texts:

1. Every task aligns its documents and counts in how many of them each pair occurs.
   The distinct pairs get a minimal perfect hash function: it gives each pair a place
   of its own in a dense vector of counts, so the tasks' vectors can be added
   place by place, a few at a time in a tree.
2. The documents are aligned again and each link looks up its pair's count.  The
   pair's ids stand beside the count, so a pair that was never counted isn't mistaken.

Pairs are parted by the first tokenizer's id, so that vocabularies, not documents,
bound what one task holds and what one lookup table weighs.

Neither tokenizer joins characters across a single space between two words.  So a text
is cut there, and each different piece of a batch is tokenised and aligned once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelens.llm.columns import slices_of
from estatelens.llm.packing import byte_level_encoding, has_long_space
from estatelens.session import stored

BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
WIDE_SPACE = re.compile(r"\s\s")
TEXT_AT_ONCE = 4 << 20
#: Pairs that a part can have at most, and that one lookup table holds.  A pair takes about 20 bytes.
PAIRS_AT_ONCE = 1 << 22
#: Vectors that one task adds up.
FAN_IN = 16


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers, different for each level."""
    x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(text: str) -> list[str]:
    """The text without the single spaces between its words, cut there."""
    single = text[0] != " " and text[-1] != " " and not WIDE_SPACE.search(text)
    return text.split(" ") if single else BETWEEN_WORDS.split(text)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


class PairHash:
    """A minimal perfect hash function: n distinct keys to the numbers 0 to n - 1.

    Keys that have a hash of their own on a level are placed there; the others go
    on to the next.  A key's number is its place among the marked ones.
    """

    def __init__(self, n: int, marks: bytes):
        self.n, self.marks, self.levels = n, marks, []
        bits, left, at = np.unpackbits(np.frombuffer(marks, np.uint8)).astype(bool), n, 0
        while left:
            level = bits[at : at + self.room(left)]
            self.levels.append((level, np.cumsum(level, dtype=np.int32) - np.int32(1 - n + left)))
            at, left = at + len(level), left - int(level.sum())

    @staticmethod
    def room(n: int) -> int:
        """Places of a level for n keys: two for each, in whole bytes."""
        return -(-n // 4) * 8

    @classmethod
    def over(cls, keys: np.ndarray) -> PairHash:
        marks, left, level = [], keys, 0
        while len(left):
            room = cls.room(len(left))
            place = (_mixed(left, level) % np.uint64(room)).astype(np.int64)
            alone = np.bincount(place, minlength=room) == 1
            marks.append(np.packbits(alone))
            left, level = left[~alone[place]], level + 1
        return cls(len(keys), np.concatenate(marks).tobytes() if marks else b"")

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that the function was not made for gets any number."""
        found, open_ = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for i, (level, rank) in enumerate(self.levels):
            place = (_mixed(keys[open_], i) % np.uint64(len(level))).astype(np.int64)
            hit = level[place]
            found[open_[hit]] = rank[place[hit]]
            open_ = open_[~hit]
        return found


@dataclass
class Aligned:
    """Texts as runs of pieces, and the aligned tokens of each different piece."""

    piece: np.ndarray  # of all texts, one after another
    text_of: np.ndarray  # the text of each of them
    known: np.ndarray  # by text: whether both tokenizers give its bytes back
    n_a: np.ndarray  # by piece, as all that follow
    n_b: np.ndarray
    n_groups: np.ndarray
    link_ends: np.ndarray
    pairs: np.ndarray  # of all links, piece after piece: id of A * size of B + id of B
    groups: list[str]  # if asked for


class Aligner:
    """Aligns a byte-level BPE (A, JSON text of its file) with a sentencepiece model (B, its bytes)."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, self.b = byte_level_encoding(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.vocabulary = vocabulary
        self.bytes_a = [self._bytes_a(i) for i in range(self.a.n_vocab)]
        self.bytes_b = [self._bytes_b(i) for i in range(self.b.get_piece_size())]
        self.n_a, self.n_b = len(self.bytes_a), len(self.bytes_b)
        self.size_a, self.size_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        # Ids as text, each with the sign that follows it inside a group and at its end.
        self.signs = np.array([f"{i}{s}" for n, signs in ((self.n_a, ",|"), (self.n_b, ",;")) for s in signs for i in range(n)], dtype=object)

    def _bytes_a(self, i: int) -> bytes:
        try:
            return self.a.decode_single_token_bytes(i)
        except KeyError:
            return b""

    def _bytes_b(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    @cached_property
    def patient(self) -> Tokenizer:
        """The slower encoder, for pieces of any length."""
        tokenizer = Tokenizer.from_str(self.vocabulary)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _tokens(self, pieces: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of A and B of all pieces, one after another, and each piece's bytes and whether both encode it.

        Several pieces must begin and end with other characters than white space: joined
        by spaces, they are then read as each on its own.
        """
        text = " " + " ".join(pieces)
        a = self.patient.encode(text, add_special_tokens=False).ids if has_long_space(text) else self.a.encode_ordinary(text)
        b, whole = list(chain.from_iterable(self.b.encode(pieces, num_threads=1))), text.encode()
        if b"".join(map(self.bytes_b.__getitem__, b)) == whole == b"".join(map(self.bytes_a.__getitem__, a)):
            size = np.fromiter(map(len, map(str.encode, pieces)), np.int64, len(pieces)) + 1
            return [(np.array(a, np.int64), np.array(b, np.int64), size, np.ones(len(pieces), bool))]
        if len(pieces) == 1:
            return [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(1, bool))]
        return self._tokens(pieces[: len(pieces) // 2]) + self._tokens(pieces[len(pieces) // 2 :])

    def align(self, texts: list[str | None], write: bool = False) -> Aligned:
        cut = [_pieces(t) if t else [] for t in texts]
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        piece = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64, sum(map(len, cut)))
        pieces = list(number)
        odd = [i for i, p in enumerate(pieces) if p[0].isspace() or p[-1].isspace()]
        if odd:  # they come last
            place = np.concatenate([np.delete(np.arange(len(pieces)), odd), odd])
            piece = np.argsort(place)[piece]
            pieces, odd = [pieces[i] for i in place[: -len(odd)]], [pieces[i] for i in odd]
        text_of = np.repeat(np.arange(len(texts)), [len(p) for p in cut])
        encoded = [t for some in ([pieces] if pieces else []) + [[p] for p in odd] for t in self._tokens(some)]
        a, b, size, ok = (np.concatenate(c) for c in zip(*encoded)) if encoded else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]
        piece_end = np.cumsum(size)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # Each stretch between neighbouring ends lies in one token of A and one of B: a link.
        every = np.sort(np.concatenate([end_a, end_b]))
        ends, both = _distinct(every), every[1:][every[1:] == every[:-1]]
        link_a, link_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        stops_a, stops_b = (np.searchsorted(e, piece_end, side="right") for e in (end_a, end_b))
        known = np.ones(len(texts), bool)
        known[text_of[~ok[piece]]] = False
        return Aligned(
            piece, text_of, known, np.diff(stops_a, prepend=0), np.diff(stops_b, prepend=0),
            np.diff(np.searchsorted(both, piece_end, side="right"), prepend=0),
            np.searchsorted(ends, piece_end, side="right"),
            a[link_a] * self.n_b + b[link_b],
            self._written(a, b, end_a, end_b, both, stops_a + stops_b) if write else [],
        )

    def _written(self, a, b, end_a, end_b, both, stops) -> list[str]:
        """Each piece's groups as text."""
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        last_a, last_b = both[group_a] == end_a, both[group_b] == end_b
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        sign = np.concatenate([a + self.n_a * last_a, 2 * self.n_a + b + self.n_b * last_b])[order]
        signs, stops = self.signs[sign].tolist(), stops.tolist()
        return ["".join(signs[i:j]) for i, j in zip([0, *stops], stops)]


def _document_counts(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of some texts, and how many of the texts have each."""
    use = found.known[found.text_of]
    n_pieces = max(len(found.n_a), 1)
    text, piece = np.divmod(_distinct(found.text_of[use] * n_pieces + found.piece[use]), n_pieces)
    n_links = np.diff(found.link_ends, prepend=0)[piece]
    first = np.repeat(found.link_ends[piece] - np.cumsum(n_links), n_links)
    pairs, number = np.unique(found.pairs, return_inverse=True)
    once = _distinct(np.repeat(text, n_links) * max(len(pairs), 1) + number[first + np.arange(len(first))])
    counts = np.bincount(once % max(len(pairs), 1), minlength=len(pairs))
    return pairs[counts > 0], counts[counts > 0]


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, number = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, number, np.concatenate(counts))
    return keys, total


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _count_in_tasks(docs: DataFrame, aligner: Callable[[], Aligner], parts: int) -> DataFrame:
    """Per task and part of the pairs: the distinct ones, ascending, and their document counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner()
        pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for rows in slices_of(batch, "text", TEXT_AT_ONCE):
                more, n = _document_counts(tools.align(rows.column("text").to_pylist()))
                pairs.append(more)
                counts.append(n)
                if sum(map(len, pairs[1:])) > max(PAIRS_AT_ONCE // 4, len(pairs[0])):
                    pairs, counts = ([x] for x in _added(pairs, counts))
        keys, total = _added(pairs, counts)
        part = keys // tools.n_b % parts
        for p in np.unique(part):
            mine = part == p
            columns = {"part": [int(p)], "branch": [TaskContext.get().partitionId()], "pairs": [keys[mine]], "counts": [total[mine]]}
            yield pa.RecordBatch.from_pydict(columns, pa.schema([("part", pa.int32()), ("branch", pa.int32()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]))

    return _texts(docs).mapInArrow(run, "part int, branch int, pairs array<long>, counts array<long>")


def _hash_part(rows: pd.DataFrame) -> pd.DataFrame:
    """The hash function of one part, and its pairs in the order of their numbers."""
    keys = np.sort(rows["pair"].to_numpy(np.int64))
    function = PairHash.over(keys)
    placed = np.empty_like(keys)
    placed[function(keys)] = keys
    return pd.DataFrame({"part": [rows["part"].iloc[0]], "n": [len(keys)], "marks": [function.marks], "keys": [placed.tobytes()]})


def _vectors(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's counts as a dense vector, indexed by the hash function."""
    for frame in rows:
        out = []
        for n, marks, pairs, counts in zip(frame["n"], frame["marks"], frame["pairs"], frame["counts"]):
            vector = np.zeros(n, np.int64)
            vector[PairHash(n, marks)(np.asarray(pairs, np.int64))] = counts
            out.append(pa.compress(vector.tobytes(), "zstd", asbytes=True))
        yield pd.DataFrame({"part": frame["part"], "branch": frame["branch"], "n": frame["n"], "vector": out})


def _sum_vectors(rows: pd.DataFrame) -> pd.DataFrame:
    n = int(rows["n"].iloc[0])
    total = np.zeros(n, np.int64)
    for vector in rows["vector"]:
        total += np.frombuffer(pa.decompress(vector, 8 * n, "zstd", asbytes=True), np.int64)
    return pd.DataFrame({"part": [rows["part"].iloc[0]], "branch": [rows["branch"].iloc[0] // FAN_IN], "n": [n], "vector": [pa.compress(total.tobytes(), "zstd", asbytes=True)]})


def pair_counts(docs: DataFrame, aligner: Callable[[], Aligner], parts: int) -> DataFrame:
    """In how many documents each pair of ids is linked: a row for each part, with its
    hash function (n, marks), keys by number and, in the same order, the vector of counts."""
    local = stored(_count_in_tasks(docs, aligner, parts))
    distinct = local.select("part", F.explode("pairs").alias("pair")).distinct()
    functions = stored(distinct.groupBy("part").applyInPandas(_hash_part, "part int, n long, marks binary, keys binary"))
    shape = "part int, branch int, n long, vector binary"
    vectors = stored(local.join(functions.drop("keys"), "part").mapInPandas(_vectors, shape))
    branches = local.agg(F.max("branch")).first()[0] or 0
    while True:
        vectors = vectors.groupBy("part", F.floor(F.col("branch") / FAN_IN).alias("_b")).applyInPandas(_sum_vectors, shape)
        branches //= FAN_IN
        if not branches:
            return functions.join(vectors.select("part", "vector"), "part")


class PairTable:
    """Counts of pairs, and whether a pair has the highest count of its A id, for some parts."""

    def __init__(self, rows: list, n_b: int, parts: int):
        self.n_b, self.parts, self.by_part = n_b, parts, {}
        for part, n, marks, keys, vector in rows:
            keys = np.frombuffer(keys, np.int64)
            counts = np.frombuffer(pa.decompress(vector, 8 * n, "zstd", asbytes=True), np.int64)
            ids, number = np.unique(keys // n_b, return_inverse=True)
            highest = np.zeros(len(ids), np.int64)
            np.maximum.at(highest, number, counts)
            self.by_part[part] = PairHash(n, marks), keys, counts, counts == highest[number]

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and best mark of each pair; zero for pairs of other parts."""
        distinct, number = np.unique(pairs, return_inverse=True)
        count, best = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        part = distinct // self.n_b % self.parts
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        for p, mine in zip(found.tolist(), np.split(order, starts[1:])):
            if p in self.by_part:
                function, keys, counts, marks = self.by_part[p]
                place = function(distinct[mine])
                same = keys[place] == distinct[mine]
                count[mine], best[mine] = counts[place] * same, marks[place] & same
        return count[number], best[number]


def token_parts(tools: Aligner) -> int:
    """Parts of the pairs, so many that none can outgrow a lookup table whatever the documents are."""
    return -(-tools.n_a * tools.n_b // PAIRS_AT_ONCE)


FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _look_up(docs: DataFrame, aligner: Callable[[], Aligner], table: Callable[[], PairTable], last: bool) -> DataFrame:
    """Adds what one table knows to n_best and count_sum; the last lookup gives all figures and the groups."""
    sums = lambda values, ends: np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, counts_of = aligner(), table()
        for batch in batches:
            for rows in slices_of(batch, "text", TEXT_AT_ONCE):
                found = tools.align(rows.column("text").to_pylist(), last)
                count, best = counts_of(found.pairs)
                n_links = np.diff(found.link_ends, prepend=0)
                of_piece = [found.n_a, found.n_b, found.n_groups, n_links, sums(best, found.link_ends), sums(count, found.link_ends)]
                ends = np.searchsorted(found.text_of, np.arange(rows.num_rows), side="right")
                figures = dict(zip(FIGURES, (sums(v[found.piece], ends) * found.known for v in of_piece)))
                for name in ("n_best", "count_sum"):
                    figures[name] = figures[name] + rows.column(name).to_numpy()
                columns = {"doc_id": rows.column("doc_id"), **{k: pa.array(v, pa.int64()) for k, v in figures.items()}}
                if last:
                    numbers, starts = found.piece.tolist(), [0, *ends.tolist()]
                    written = ["".join(map(found.groups.__getitem__, numbers[i:j]))[:-1] if ok else "" for i, j, ok in zip(starts, starts[1:], found.known)]
                    columns["groups"] = pa.array(written, pa.string())
                else:
                    columns = {k: columns[k] for k in ("doc_id", "n_best", "count_sum")} | {"text": rows.column("text")}
                yield pa.RecordBatch.from_pydict(columns)

    figures = ", ".join(f"{c} long" for c in FIGURES)
    return docs.mapInArrow(run, f"doc_id long, {figures}, groups string" if last else "doc_id long, n_best long, count_sum long, text string")


def token_alignments(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """How the tokens of A and B line up in every document of ``docs`` (doc_id, text).

    ``vocabulary`` is the JSON text of A's byte-level BPE, ``model`` B's sentencepiece
    file.  Both read a space and then the text; special tokens don't exist.  Returns
    doc_id, n_a and n_b (tokens), n_groups (stretches between the places where tokens of
    both end), n_links (pairs of tokens that share bytes), n_best (links whose pair is
    linked in at least as many documents as any other pair of its A id), count_sum (those
    numbers of documents, added up over the links) and groups: ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that a tokenizer can't give back byte for byte, has no
    tokens: its figures are zero and its groups empty.  Each row counts as a document.
    """
    sc = docs.sparkSession.sparkContext
    shipped = sc.broadcast((vocabulary, model))
    aligner = lambda: Aligner(*shipped.value)
    tools = Aligner(vocabulary, model)
    n_b = tools.n_b
    parts = token_parts(tools)
    counts = stored(pair_counts(docs, aligner, parts))
    tables, room = [[]], PAIRS_AT_ONCE
    for part, n in counts.select("part", "n").orderBy("part").collect():
        if n > room:
            tables.append([])
            room = PAIRS_AT_ONCE
        tables[-1].append(part)
        room -= n
    rows = _texts(docs).withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i, chosen in enumerate(tables):
        found = counts.where(F.col("part").isin(chosen)).select("part", "n", "marks", "keys", "vector")
        sent = sc.broadcast([tuple(r) for r in found.collect()])
        last = i == len(tables) - 1
        rows = _look_up(rows, aligner, lambda sent=sent: PairTable(sent.value, n_b, parts), last)
        if not last:
            rows = stored(rows)
            sent.unpersist()
    return rows
