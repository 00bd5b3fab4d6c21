"""Token ids of a corpus in a compressed archive that decodes in parallel.

Ids are coded with a range variant of asymmetric numeral systems (rANS).  One
static table of frequencies, counted over the whole corpus, serves all blocks.
A block holds whole documents and needs no other block.  Inside it, ids are
dealt in turn to many interleaved coder states, which NumPy advances together;
checkpoints every few steps keep all states, so that decoding can also start
in the middle of a block.  Every block carries a checksum of its ids.

An archive is a folder with ``table`` (id, frequency) and ``blocks``, both in
Parquet, so any file system that Spark reaches will do.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesela.llm.corpus import narrow, saved
from tesela.session import scratch_path
from tesela.sources.tables import read_table

SCALE = 20             # frequencies add up to 2**SCALE
LOW = np.uint64(31)    # coder states lie between 2**LOW and 2**(LOW + 32)
LANES = 4096
BLOCK_IDS = 1 << 20
CHECKPOINT_STEPS = 128
CACHED_WORDS = 1_500_000
SPACES_IN_A_ROW = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}"


class WordTokenizer:
    """Encodes whole texts, asking the tokenizer only once for each different word.

    Byte-level tokenizers split texts in front of single spaces and line breaks
    before they merge anything, so a text's ids are those of its words, each
    with the space or break before it.  Texts with white space in a row are
    encoded as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.kind.char, x.ids).tobytes() for x in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of different words that follow a space, or bring their own line break."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        known = [*map(self.words.get, words)]
        new = [i for i, ids in enumerate(known) if ids is None]
        for i, ids in zip(new, self._ids([words[i] if words[i][:1] == "\n" else f" {words[i]}" for i in new])):
            known[i] = self.words[words[i]] = ids
        return known

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Ids of each text; none for a null.  Arrow finds the different words of all texts together."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, SPACES_IN_A_ROW)
        parts = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n"), " ")
        bounds = parts.offsets.to_numpy()
        words = parts.values.dictionary_encode()
        known = self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = words.indices.to_numpy().copy()
        which[bounds[:-1]] = np.arange(len(texts)) + len(known)  # no space before the first word of a text
        known += self._ids(parts.values.take(parts.offsets[:-1]).to_pylist())
        _, ends, joined = pa.array(known, pa.large_binary()).take(pa.array(which)).buffers()
        ends, joined = np.frombuffer(ends, np.int64)[bounds].tolist(), memoryview(joined or b"")
        found = [bytes(joined[a:b]) for a, b in zip(ends, ends[1:])]
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        for row, ids in zip(rows.tolist(), self._ids(texts.take(pa.array(rows)).to_pylist())):
            found[row] = ids
        return found


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that its tasks share the words it knows."""
    return WordTokenizer(definition)


def token_ids(docs: DataFrame, definition: str, end_id: int = 0) -> DataFrame:
    """(key, ids) for each row of (key, text): little-endian ids with ``end_id`` after the last.

    ``definition`` is the JSON text of a byte-level tokenizer.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(shared.value)
        end = np.array([end_id], tokenizer.kind).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                ids = [found + end for found in tokenizer.encode(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    return docs.mapInArrow(encode, f"key {docs.schema['key'].dataType.simpleString()}, ids binary")


@dataclass(frozen=True)
class Frequencies:
    """A static coding table: frequency and first slot of every id, and the id of every slot."""

    size: np.ndarray
    first: np.ndarray
    slots: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> Frequencies:
        """Scale counts to a sum of 2**SCALE.  An id that occurs keeps one slot at least."""
        used = counts > 0
        share = np.where(used, np.maximum(1, counts / max(1, counts.sum()) * ((1 << SCALE) - used.sum())), 0)
        size = np.floor(share).astype(np.int64)
        size[size.argmax()] += (1 << SCALE) - size.sum()
        return Frequencies.table(size)

    @staticmethod
    def table(size: np.ndarray) -> Frequencies:
        first = np.cumsum(size) - size
        slots = np.repeat(np.arange(len(size), dtype=np.uint32), size)
        return Frequencies(size.astype(np.uint64), first.astype(np.uint64), slots)


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[int, bytes, bytes, list[int]]:
    """Lanes, code words, the states at every checkpoint, and how many words come before each."""
    lanes = int(min(LANES, len(ids) // 64 + 1))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, 1 << int(LOW), np.uint64)
    words, states, sizes = [], [], []
    for step in range(steps - 1, -1, -1):  # the decoder goes the other way
        part = ids[step * lanes:(step + 1) * lanes]
        size, x = table.size[part], state[:len(part)]
        full = x >= size << (LOW + np.uint64(32) - np.uint64(SCALE))
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        whole, rest = np.divmod(x, size)
        state[:len(part)] = (whole << np.uint64(SCALE)) + rest + table.first[part]
        sizes.append(len(words[-1]))
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    before = np.concatenate([[0], np.cumsum(sizes[::-1])]).astype(int)
    return (lanes, np.concatenate(words[::-1]).tobytes(), np.concatenate(states[::-1]).tobytes(),
            before[:-1:CHECKPOINT_STEPS].tolist())


def decode_block(n: int, lanes: int, words: bytes, states: bytes, before: list[int], table: Frequencies,
                 checkpoint: int = 0) -> np.ndarray:
    """The ids of a block from a checkpoint on; checkpoint 0 is its start."""
    code = np.frombuffer(words, np.uint32)
    state = np.frombuffer(states, np.uint64).reshape(-1, lanes)[checkpoint].copy()
    at, start = before[checkpoint], checkpoint * CHECKPOINT_STEPS * lanes
    ids = np.empty(n - start, np.uint32)
    for i in range(0, len(ids), lanes):
        x = state[:len(ids) - i]
        slot = x & np.uint64((1 << SCALE) - 1)
        found = ids[i:i + lanes] = table.slots[slot]
        x = table.size[found] * (x >> np.uint64(SCALE)) + slot - table.first[found]
        low = np.flatnonzero(x < 1 << int(LOW))
        x[low] = (x[low] << np.uint64(32)) | code[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
    return ids


BLOCK = ("part int, behind long, keys array<{key}>, sizes array<long>, n long, lanes int, words binary, "
         "states binary, word_offsets array<int>, crc32 long")


def write_archive(ids: DataFrame, kind: np.dtype, path: str) -> None:
    """Write (key, ids) as an archive in ascending order of key, nulls first."""
    spark = ids.sparkSession
    width = kind.itemsize

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind))
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[:len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    table = Frequencies.of(counts)
    used = np.flatnonzero(table.size)
    spark.createDataFrame([(int(i), int(table.size[i])) for i in used], "id long, frequency long").coalesce(1).write.parquet(
        f"{path}/table")
    shared = spark.sparkContext.broadcast(table)
    key = ids.schema["key"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts, held, behind = [], [], 0, 0

        def block() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(parts), kind)
            lanes, words, states, before = encode_block(values, shared.value)
            row = {"part": TaskContext.get().partitionId(), "behind": behind, "keys": names,
                   "sizes": [len(p) // width for p in parts], "n": len(values), "lanes": lanes, "words": words,
                   "states": states, "word_offsets": before, "crc32": zlib.crc32(values.astype("<u4").tobytes())}
            return pa.RecordBatch.from_pylist([row], schema)

        name = pa.int64() if key.simpleString() == "bigint" else pa.int32() if key.simpleString() == "int" else pa.string()
        schema = pa.schema([("part", pa.int32()), ("behind", pa.int64()), ("keys", pa.list_(name)), ("sizes", pa.list_(pa.int64())),
                            ("n", pa.int64()), ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()),
                            ("word_offsets", pa.list_(pa.int32())), ("crc32", pa.int64())])
        for batch in batches:
            for document, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names.append(document)
                parts.append(own)
                held += len(own) // width
                if held >= BLOCK_IDS:
                    yield block()
                    names, parts, held, behind = [], [], 0, behind + held
        if parts:
            yield block()

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ids.repartitionByRange(tasks, "key").sortWithinPartitions("key", "ids")
    ordered.mapInArrow(pack, BLOCK.format(key=key.simpleString())).write.option("compression", "none").parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Decode an archive: (key, start, ids) with little-endian 32-bit ids.

    start counts the ids of all documents before this one.  A block whose ids
    do not match its checksum stops the job.
    """
    sizes = spark.read.parquet(f"{path}/table").toPandas()
    size = np.zeros(int(sizes["id"].max()) + 1 if len(sizes) else 1, np.int64)
    size[sizes["id"]] = sizes["frequency"]
    table = spark.sparkContext.broadcast(Frequencies.table(size))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each task that wrote; blocks know how many ids their task wrote before them.
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("ahead"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("at", F.col("ahead") + F.col("behind"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "keys"}
                ids = decode_block(row["n"], row["lanes"], row["words"], row["states"], row["word_offsets"], table.value)
                if zlib.crc32(ids.tobytes()) != row["crc32"]:
                    raise ValueError(f"the block at id {row['at']} is damaged")
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[i].values, pa.array(starts + row["at"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["key", "start", "ids"])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return placed.mapInArrow(unpack, f"key {kind}, start long, ids binary")


def archive_texts(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize every row with the tokenizer file ``tokenizer`` and write the archive ``path``."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    ids = saved(token_ids(docs.select(docs[key].alias("key"), docs[text].alias("text")), definition), "token-ids")
    write_archive(ids, WordTokenizer(definition).kind, path)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Archive the token ids of all documents and read them back.

    Returns doc_id, start, n_tokens and ids_crc32.  ``tokenizer`` defaults to
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = scratch_path(spark, "token-archive")
    docs = narrow(read_table(spark, root, "documents"), "doc_id", "text")
    archive_texts(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_archive(spark, path).select(F.col("key").alias("doc_id"), "start",
                                            (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                            F.crc32("ids").alias("ids_crc32"))
