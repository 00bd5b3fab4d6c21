"""SentencePiece segmentation with seeded merge-dropout.

A merge-type vocabulary joins the best-scoring pair of neighbours first.  With
dropout, a hash of the seed, the document's key, the word's position and the
number of the candidate decides whether a merge is skipped when its turn comes.
A word that occurs again, in the same document or another, is thus segmented
anew; the same seed always gives the same pieces.  Every segmentation decodes to
the original text.

All words of a batch go through their agendas together: in each turn NumPy
takes the best candidate of every word, skips or merges it, and lets finished
words drop out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.corpus import narrow
from tesela.llm.words import batches_of
from tesela.sources.tables import read_table

DROPOUT = 0.1
BATCH_BYTES = 250_000
LONG_WORD = 40  # characters; longer words go through their agendas one by one
SPACE = "▁"     # stands for a space in pieces
NONE = np.int32(2**31 - 1)


def mixed(bits: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


class PieceModel:
    """Encoder and decoder over the vocabulary of a SentencePiece model file with byte fallback."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = 0):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids: dict[str, int] = {}
        spelling, self.fallback = [], np.zeros(256, np.int32)
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.fallback[int(piece[3:5], 16)] = i
                spelling.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i):
                spelling.append(b"")
            else:
                ids[piece] = i
                spelling.append(piece.replace(SPACE, " ").encode())
        self.spelling = pa.array(spelling, pa.large_binary())
        # Characters of pieces that are no pieces themselves get numbers after those.
        alone = sorted({c for piece in ids for c in piece}.difference(ids))
        self.pieces = len(spelling)
        numbers = ids | {c: self.pieces + i for i, c in enumerate(alone)}
        self.characters = np.full(0x110000, -1, np.int32)
        for c, i in numbers.items():
            if len(c) == 1 and c != SPACE:  # one of the text itself is spelled in bytes
                self.characters[ord(c)] = i
        self.characters[ord(" ")] = numbers[SPACE]
        # The better a piece's score, the lower its rank and the sooner it is merged.
        order = sorted((p for p in ids if len(p) > 1), key=lambda p: -source.get_score(ids[p]))
        self.ranked = np.array([ids[p] for p in order], np.int32)
        pairs = sorted((numbers[p[:k]] << 32 | numbers[p[k:]], rank) for rank, p in enumerate(order)
                       for k in range(1, len(p)) if p[:k] in numbers and p[k:] in numbers)
        self.pairs, self.ranks = np.array([p for p, _ in pairs]), np.array([r for _, r in pairs], np.int32)
        self.limit, self.seed = np.uint64(int(dropout * (2**64 - 1))), seed

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two neighbours make, or NONE."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NONE)

    def _skipped(self, draws: np.ndarray, turn: int) -> np.ndarray:
        """Whether words with these random bits skip their candidate number ``turn``."""
        return mixed(draws + np.uint64(turn * 0x9E3779B97F4A7C15 & 2**64 - 1)) < self.limit

    def _merge_together(self, symbols: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Segment words of equally many characters, one a row: the symbol where each piece starts, and -2 elsewhere."""
        count, length = symbols.shape
        done = symbols.copy()
        if length < 2:
            return done
        rows = np.arange(count)
        after = np.tile(np.arange(1, length + 1), (count, 1))
        before = np.tile(np.arange(-1, length - 1), (count, 1))
        agenda = np.full((count, length), NONE)
        agenda[:, :-1] = self._rank(symbols[:, :-1], symbols[:, 1:])
        turn = 0
        while len(rows):
            left = agenda[rows, :].argmin(1) if len(rows) < count else agenda.argmin(1)
            rank = agenda[rows, left]
            going = rank < NONE
            rows, left, rank = rows[going], left[going], rank[going]
            agenda[rows, left] = NONE
            merging = ~self._skipped(draws[rows], turn)
            turn += 1
            at, left, rank = rows[merging], left[merging], rank[merging]
            right = after[at, left]
            follower, previous = after[at, right], before[at, left]
            done[at, left], done[at, right] = self.ranked[rank], -2
            agenda[at, right] = NONE
            after[at, left] = follower
            inside = follower < length
            a, x, y = at[inside], left[inside], follower[inside]
            before[a, y] = x
            agenda[a, x] = self._rank(done[a, x], done[a, y])
            inside = previous >= 0
            a, x, y = at[inside], previous[inside], left[inside]
            agenda[a, x] = self._rank(done[a, x], done[a, y])
        return done

    def _merge_alone(self, symbols: np.ndarray, draw: np.uint64) -> np.ndarray:
        """The same for a single word of any length."""
        done, n, turn = symbols.tolist(), len(symbols), 0
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._rank(symbols[:-1], symbols[1:])
        agenda = [(int(ranks[i]), i, i + 1, done[i], done[i + 1]) for i in np.flatnonzero(ranks < NONE).tolist()]
        heapify(agenda)

        def consider(left: int, right: int) -> None:
            rank = int(self._rank(np.array([done[left]]), np.array([done[right]]))[0])
            if rank < NONE:
                heappush(agenda, (rank, left, right, done[left], done[right]))

        draws = np.array([draw])
        while agenda:
            rank, left, right, *both = heappop(agenda)
            if [done[left], done[right]] != both:
                continue  # one side has merged with another neighbour meanwhile
            turn += 1
            if self._skipped(draws, turn - 1)[0]:
                continue
            done[left], done[right] = int(self.ranked[rank]), -2
            follower, previous = after[right], before[left]
            after[left] = follower
            if follower < n:
                before[follower] = left
                consider(left, follower)
            if previous >= 0:
                consider(previous, left)
        return np.array(done, np.int32)

    def encode_all(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and where those of each text begin and end.

        No piece reaches over the border of two words.  A word is a line break,
        or anything else up to the next one or the next space, with the spaces
        before it.
        """
        bodies = [" " + t if t else "" for t in texts]
        raw = "".join(bodies).encode("utf-8", "replace")
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        bounds = np.cumsum([0, *map(len, bodies)])
        symbols = self.characters[codes]
        ahead = np.concatenate([[10], codes[:-1]])[:len(codes)]
        new = (codes == 10) | (ahead == 10) | ((codes == 32) & (ahead != 32))
        new[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(codes)))
        # 64 random bits for each word, by the document's key and its position in the document.
        first = np.searchsorted(starts, bounds)
        salts = np.array([xxhash.xxh64_intdigest((k & 2**64 - 1).to_bytes(8, "little"), self.seed) for k in keys], np.uint64)
        place = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first)) + 1
        draws = mixed(place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.repeat(salts, np.diff(first)))

        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order], prepend=0, append=0))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            own, length = order[a:b], int(lengths[order[a]])
            if length > LONG_WORD:
                for word in own.tolist():
                    at = slice(int(starts[word]), int(starts[word]) + length)
                    symbols[at] = self._merge_alone(symbols[at], draws[word])
            elif length > 1:
                at = starts[own][:, None] + np.arange(length)
                symbols[at] = self._merge_together(symbols[at], draws[own])

        # Characters without a piece are spelled in bytes.
        widths = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        spelled = (symbols == -1) | (symbols >= self.pieces)
        counts = np.where(spelled, widths, symbols >= 0)
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.repeat(symbols, counts)
        wide = np.flatnonzero(spelled)
        if len(wide):
            within = np.arange(counts[wide].sum()) - np.repeat(np.cumsum(counts[wide]) - counts[wide], counts[wide])
            byte = np.repeat((np.cumsum(widths) - widths)[wide], counts[wide]) + within
            ids[np.repeat(ends[wide], counts[wide]) + within] = self.fallback[np.frombuffer(raw, np.uint8)[byte]]
        return ids, ends[bounds]

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """Piece ids of a whole text; none if it is empty."""
        return self.encode_all([text], [key])[0]

    def decode_all(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The texts that pieces stand for."""
        _, ends, joined = self.spelling.take(pa.array(ids)).buffers()
        ends, joined = np.frombuffer(ends, np.int64)[bounds].tolist(), memoryview(joined or b"")
        return [bytes(joined[a + 1:b]) for a, b in zip(ends, ends[1:])]

    def decode(self, pieces: np.ndarray) -> str:
        return self.decode_all(pieces, np.array([0, len(pieces)]))[0].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def worker_model(model: bytes, dropout: float, seed: int) -> PieceModel:
    """One model for each Python worker, so that its tasks share the tables made from it."""
    return PieceModel(model, dropout, seed)


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", dropout: float = DROPOUT,
                  seed: int = 0) -> DataFrame:
    """For each row: key, n_pieces, pieces (ids) and lossless (they decode to the text).

    ``model`` is the path of a SentencePiece model file of merge type.  Null
    and empty texts have no pieces.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), dropout, seed))
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"),
                       F.xxhash64(docs[key]).alias("draw"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = worker_model(*shared.value)
        for batch in batches_of(batches, 1, BATCH_BYTES):
            texts = batch.column(1).to_pylist()
            ids, bounds = pieces.encode_all(texts, batch.column(2).to_pylist())
            same = [found == t.encode() for found, t in zip(pieces.decode_all(ids, bounds), texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                 pa.array(same)], ["key", "n_pieces", "pieces", "lossless"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, n_pieces long, pieces array<int>, lossless boolean").withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Pieces of every document: doc_id, n_pieces, pieces and lossless.

    ``model`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    docs = narrow(read_table(spark, root, "documents"), "doc_id", "text")
    return encode_pieces(docs, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
