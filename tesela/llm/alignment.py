"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, so a token of one overlaps a run of tokens
of the other.  Wherever tokens of both end at the same byte, the text is cut
into groups.  A merge finds overlaps and cuts: two pointers, one into each
token sequence, and the one whose token ends first moves on.  NumPy advances
the pointers of all documents of a batch together; long documents are walked
from many places at once, and finished walks drop out.

How many documents link a pair of ids is counted over the whole corpus.  The
pair counts stay distributed: each block of documents gets those of its own
pairs only.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.corpus import narrow, saved
from tesela.llm.words import batches_of, utf8
from tesela.sources.tables import read_table

BATCH_BYTES = 2_000_000
WALK = 512  # tokens of the first tokenizer that one walk covers
ID_BITS = 20            # a pair of ids is first << ID_BITS | second
CACHED_WORDS = 500_000
SPACES_IN_A_ROW = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}"


# How byte-level tokenizers of this kind cut texts before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """A byte-level tokenizer, and the bytes that each of its ids stands for.

    ``definition`` is its JSON text.  Ids must follow the order of its merges.
    Strings of special tokens inside texts are plain text.
    """

    def __init__(self, definition: str):
        import tiktoken

        model = json.loads(definition)["model"]
        # In its vocabulary a printable Latin-1 byte is itself; the others follow from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        order = [model["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        ranks = {bytes(letters[c] for c in name): model["vocab"][name] for name in [*letters, *merged]}
        self.encoding = tiktoken.Encoding("byte pairs", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        spelling = {i: name for name, i in ranks.items()}
        self.spelling = pa.array([spelling.get(i, b"") for i in range(max(spelling) + 1)], pa.large_binary())

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        return [array("i", ids).tobytes() for ids in map(self.encoding.encode_ordinary, texts)]


class Pieces:
    """A SentencePiece model of merge type, and the bytes that each of its ids stands for.

    No piece reaches over a line break, so text after one is encoded without the
    space that the model puts in front of every text.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.before = 4 * len(self.model.encode("\n"))
        spelling = []
        for i in range(self.model.get_piece_size()):
            name = self.model.id_to_piece(i)
            hidden = self.model.is_control(i) or self.model.is_unknown(i)
            spelling.append(bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else
                            b"" if hidden else name.replace("▁", " ").encode())
        self.spelling = pa.array(spelling, pa.large_binary())

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        return [array("i", ids).tobytes()[self.before:] for ids in self.model.encode(["\n" + t for t in texts], num_threads=1)]


class TwoTokenizers:
    """Encodes texts with both tokenizers, each different word once.

    Neither joins anything over a single space or a line break, so a text's ids
    are those of its words.  Texts with white space in a row are encoded whole.
    """

    def __init__(self, definition: str, model: bytes):
        self.both = BytePairs(definition), Pieces(model)
        self.words: dict[str, tuple[bytes, bytes]] = {}

    def _ids(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        return [*zip(*(t.ids(texts) for t in self.both))]

    def encode(self, texts: pa.Array) -> list[Tokens]:
        """Tokens of " " + text by both tokenizers; none for null and empty texts."""
        empty = pc.equal(pc.fill_null(texts, ""), "")
        texts = pc.if_else(empty, "", pc.binary_join_element_wise(" ", texts, ""))
        whole = pc.match_substring_regex(texts, SPACES_IN_A_ROW)
        parts = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n"), " ")
        bounds = parts.offsets.to_numpy()
        words = parts.values.dictionary_encode()
        # Words are without the space before them, but keep a line break; the first of a text is always empty.
        names = words.dictionary.to_pylist()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = [w for w in names if w not in self.words]
        self.words.update(zip(new, self._ids([w if w[:1] == "\n" else f" {w}" for w in new])))
        known = [self.words[w] for w in names]
        which = words.indices.to_numpy().copy()
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        which[bounds[:-1]] = len(known)
        which[bounds[rows]] = len(known) + 1 + np.arange(len(rows))
        known += [(b"", b""), *self._ids(texts.take(pa.array(rows)).to_pylist())]
        return [Tokens.of(tokenizer, ids, which, bounds) for tokenizer, ids in zip(self.both, zip(*known))]


@lru_cache(maxsize=1)
def worker_tokenizers(definition: str, model: bytes) -> TwoTokenizers:
    """One pair of tokenizers for each Python worker, so that its tasks share the words it knows."""
    return TwoTokenizers(definition, model)


@dataclass(frozen=True)
class Tokens:
    """Token ids of a batch of texts: those of text i are ids[bounds[i]:bounds[i + 1]]."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray  # where each token ends in joined
    joined: bytes     # what the tokens of the whole batch stand for

    @staticmethod
    def of(tokenizer: BytePairs | Pieces, words: tuple[bytes, ...], which: np.ndarray, texts: np.ndarray) -> Tokens:
        """Put texts together from the ids of words; text i is which[texts[i]:texts[i + 1]]."""
        _, ends, joined = pa.array(words, pa.large_binary()).take(pa.array(which)).buffers()
        bounds = np.frombuffer(ends, np.int64)[texts] // 4
        ids = np.frombuffer(joined or b"", np.int32)[:bounds[-1]]
        _, ends, joined = tokenizer.spelling.take(pa.array(ids)).buffers()
        ends = np.frombuffer(ends, np.int64)[1:len(ids) + 1]
        return Tokens(ids, bounds, ends, bytes(joined or b"")[:ends[-1] if len(ends) else 0])

    def spelled(self) -> list[bytes]:
        """What the tokens of each text stand for."""
        at = np.concatenate([[0], self.ends])[self.bounds].tolist()
        return [self.joined[x:y] for x, y in zip(at, at[1:])]

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def walk(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two tokenizers, as positions in a and b, and those that end together."""
    first = np.concatenate([np.arange(x, y, WALK) for x, y in zip(a.bounds[:-1], a.bounds[1:])] or [np.zeros(0, np.int64)])
    last = np.minimum(first + WALK, a.bounds[np.searchsorted(a.bounds, first, "right")])
    at_a, at_b = first, np.searchsorted(b.ends, np.where(first, a.ends[first - 1], 0), "right")
    links_a, links_b = np.empty((2, len(a.ids) + len(b.ids)), np.int32)
    cuts, size = [], 0
    while len(at_a):
        end_a, end_b = a.ends[at_a], b.ends[at_b]
        links_a[size:size + len(at_a)], links_b[size:size + len(at_a)] = at_a, at_b
        size += len(at_a)
        both = end_a == end_b
        cuts.append((at_a[both], at_b[both]))
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < last
        if not going.all():
            at_a, at_b, last = at_a[going], at_b[going], last[going]
    cut_a, cut_b = (np.concatenate(x) for x in zip(*cuts)) if cuts else (np.zeros(0, np.int64),) * 2
    return links_a[:size], links_b[:size], np.sort(cut_a), np.sort(cut_b)


@lru_cache(maxsize=1)
def decimals(top: int) -> pa.Array:
    """The numbers below ``top`` in decimal, once with each mark that can follow: , | and ;"""
    return pa.array([b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(top)], pa.large_binary())


@dataclass(frozen=True)
class Alignment:
    """Aligned tokens of a batch: links (positions in a and b) and the last tokens of each group."""

    a: Tokens
    b: Tokens
    links_a: np.ndarray
    links_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray

    @staticmethod
    def of(texts: pa.Array, tokenizers: TwoTokenizers) -> Alignment:
        """Align " " + text.  Null and empty texts, and those that a tokenizer changes, have no tokens."""
        a, b = tokenizers.encode(texts)
        bodies = [b" " + t if t else b"" for t in utf8(texts)]
        if a.joined == b.joined == b"".join(bodies):
            return Alignment(a, b, *walk(a, b))
        kept = [body == x == y for body, x, y in zip(bodies, a.spelled(), b.spelled())]
        return Alignment.of(pc.if_else(pa.array(kept), texts, None), tokenizers)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of linked ids of each text, in order of texts: text, pair and how often."""
        code = self.a.owner[self.links_a] << 2 * ID_BITS | self.a.ids[self.links_a].astype(np.int64) << ID_BITS | self.b.ids[self.links_b]
        code.sort()
        new = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[:len(code)])
        return code[new] >> 2 * ID_BITS, code[new] & (1 << 2 * ID_BITS) - 1, np.diff(np.append(new, len(code)))

    def group_texts(self) -> list[bytes]:
        """For each text its groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
        top = 1 << int(max(self.a.ids.max(initial=0), self.b.ids.max(initial=0))).bit_length()
        # The group of each token.
        groups_a, groups_b = (np.repeat(np.arange(len(cuts)), np.diff(cuts, prepend=-1)) for cuts in (self.cuts_a, self.cuts_b))
        upto_a = self.cuts_a + 1  # tokens up to the end of each group
        before_b = np.concatenate([[0], self.cuts_b + 1])
        written = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        marks_a, marks_b = np.zeros(len(self.a.ids), np.int32), np.zeros(len(self.b.ids), np.int32)
        marks_a[self.cuts_a], marks_b[self.cuts_b] = top, 2 * top
        written[np.arange(len(self.a.ids)) + before_b[groups_a]] = self.a.ids + marks_a
        written[np.arange(len(self.b.ids)) + upto_a[groups_b]] = self.b.ids + marks_b
        _, ends, joined = decimals(top).take(pa.array(written)).buffers()
        ends, joined = np.frombuffer(ends, np.int64)[self.a.bounds + self.b.bounds].tolist(), memoryview(joined or b"")
        return [bytes(joined[x:max(x, y - 1)]) for x, y in zip(ends, ends[1:])]


def _tokenizers(spark: SparkSession, definition: str, model: str):
    """Both tokenizer files' contents, as a broadcast."""
    with open(definition, encoding="utf-8") as one, open(model, "rb") as two:
        return spark.sparkContext.broadcast((one.read(), two.read()))


def aligned_tokens(docs: DataFrame, definition: str, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, the ids of both tokenizers (a, b), and how many of them each group ends after.

    Group g holds a[a_ends[g - 1]:a_ends[g]] and b[b_ends[g - 1]:b_ends[g]].
    ``definition`` is the path of a byte-level tokenizer's JSON file and
    ``model`` that of a SentencePiece model.  Texts that are null, empty or
    changed by a tokenizer have no tokens.
    """
    shared = _tokenizers(docs.sparkSession, definition, model)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = worker_tokenizers(*shared.value)
        for batch in batches_of(batches, 1, BATCH_BYTES):
            found = Alignment.of(batch.column(1), tokenizers)
            columns = []
            for tokens, cuts in ((found.a, found.cuts_a), (found.b, found.cuts_b)):
                columns.append((tokens.ids, tokens.bounds))
                own = tokens.owner[cuts]
                columns.append((cuts + 1 - tokens.bounds[own], np.searchsorted(own, np.arange(batch.num_rows + 1))))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.astype(np.int32))) for x, ends in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["key", "a", "a_ends", "b", "b_ends"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(align, f"key {kind}, a array<int>, a_ends array<int>, b array<int>, b_ends array<int>"
                           ).withColumnRenamed("key", key)


BLOCK = ("block long, keys array<{key}>, n_a array<long>, n_b array<long>, n_groups array<long>, digests array<string>, "
         "pairs array<long>, held array<int>, sizes array<int>, which array<int>, times array<int>")


def _blocks(rows: DataFrame, shared) -> DataFrame:
    """Blocks of aligned documents: their counts, their different id pairs (pairs, and in how many
    documents: held), and for each document which of these it links how often."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = worker_tokenizers(*shared.value)
        number = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches_of(batches, 1, BATCH_BYTES), number):
            found = Alignment.of(batch.column(1), tokenizers)
            a, b, n = found.a, found.b, batch.num_rows
            owner, own, times = found.pairs()
            pairs, which = np.unique(own, return_inverse=True)
            digests = [hashlib.sha256(t).hexdigest() if t else "" for t in found.group_texts()]
            lists = [batch.column(0), np.diff(a.bounds), np.diff(b.bounds), np.bincount(a.owner[found.cuts_a], minlength=n), digests,
                     pairs, np.bincount(which, minlength=len(pairs)).astype(np.int32),
                     np.bincount(owner, minlength=n).astype(np.int32), which.astype(np.int32), times.astype(np.int32)]
            arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in lists]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in arrays)],
                ["block", "keys", "n_a", "n_b", "n_groups", "digests", "pairs", "held", "sizes", "which", "times"])

    return rows.mapInArrow(align, BLOCK.format(key=rows.schema["key"].dataType.simpleString()))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and the most that any pair with the same first id has."""
    counts = blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(
        F.sum("x.held").alias("n"))
    first = F.shiftright("pair", ID_BITS)
    best = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.join(best, first == F.col("first")).select("pair", "n", "most")


def link_statistics(docs: DataFrame, definition: str, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, n_a and n_b (tokens), n_groups, n_links (overlapping tokens), n_best,
    count_sum and groups_sha256.

    A pair's count is the number of documents that link it.  n_best counts the
    links whose pair has the highest count of all with the same first id, ties
    included, and count_sum adds up the counts of all links.  The digest is
    that of the groups as decimal ids, and empty without tokens.  Arguments and
    texts without tokens are as in :func:`aligned_tokens`; rows with equal keys
    are documents of their own.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    blocks = saved(_blocks(rows, _tokenizers(docs.sparkSession, definition, model)), "alignment-blocks")
    counts = saved(pair_counts(blocks), "pair-counts")
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    known = asked.join(counts, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("at", "n", (F.col("n") == F.col("most")).alias("best")))).alias("known"))
    told = blocks.drop("pairs", "held").join(known, "block", "left")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values for name in batch.schema.names if name != "block"}
                which, times = row["which"].to_numpy(), row["times"].to_numpy().astype(np.int64)
                n, best = (row["known"].field(name).to_numpy(zero_copy_only=False) if len(which) else np.zeros(0, np.int64)
                           for name in ("n", "best"))
                ends = np.cumsum([0, *row["sizes"].to_numpy()])
                sums = [np.diff(np.concatenate([[0], np.cumsum(times * x)])[ends])
                        for x in (np.ones(len(times), np.int64), best[which], n[which])]
                yield pa.RecordBatch.from_arrays(
                    [row["keys"], row["n_a"], row["n_b"], row["n_groups"], *(pa.array(x.astype(np.int64)) for x in sums), row["digests"]],
                    ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = rows.schema["key"].dataType.simpleString()
    return told.mapInArrow(add, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                "groups_sha256 string").withColumnRenamed("key", key)


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Aligned tokens of every document, as counts and a digest.

    The tokenizers are byte_bpe_50k.json and piece_bpe_32k.model in ``folder``,
    which defaults to the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = narrow(read_table(spark, root, "documents"), "doc_id", "text")
    return link_statistics(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
