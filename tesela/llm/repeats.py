"""Removal of passages that occur earlier in the corpus.

A window is WINDOW words in a row.  Its smallest hash of GRAM words is its
print, so windows whose print occurs once are unique and need no further look.
The others are counted by hash, which confirms the recurring ones and the place
where each comes first.  Recurring windows that follow each other there make up
a passage, and passages are the phrases to search for.

Documents are then read in blocks.  Every block gets the passages that its
documents repeat, compiled into an Aho-Corasick automaton that reads whole
words, and streams its documents past it.  The automaton holds one seed
of SEED words for every SEED + 1 words of a passage; wherever a document has a
seed, the match is extended word by word, so what is removed has been compared
as text, not by hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesela.llm.corpus import lean_shuffles, narrow, saved
from tesela.llm.words import NO_SPACE, SECOND, batches_of, mixed, rolled, utf8, word_hashes
from tesela.sources.tables import read_table

WINDOW = 20
GRAM = 6
SEED = 10              # 2 * SEED <= WINDOW, so that every window of a passage holds a whole seed
BATCH_BYTES = 250_000  # arrays of such batches fit into a processor's cache
BLOCK_BYTES = 6_000_000
SHARD_WORDS = 500_000  # words of passages in one automaton, about
DIGIT_BITS = 6         # 64 digits, and at most four for a word
STARTS = 28            # bits of a place that count words; the others count documents
COMMON = 10_000        # a print found more often is common
PIECE = 8              # passages are handed out in pieces of 2**PIECE windows


def numbered(docs: DataFrame) -> DataFrame:
    """Rows of (key, text) with their position ``row`` in ascending order of key, nulls first.

    Rows with equal keys go by a hash of their text.
    """
    tie = F.xxhash64("text")
    spread = docs.repartitionByRange(F.col("key").asc_nulls_first(), tie).sortWithinPartitions(F.col("key").asc_nulls_first(), tie)
    placed = saved(spread.select("key", "text", F.spark_partition_id().alias("part"),
                                 F.monotonically_increasing_id().alias("id")), "numbered-texts")
    # One row for each task that wrote.
    parts = placed.groupBy("part").agg(F.count("*").alias("n"), F.min("id").alias("least")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("least")).alias("shift"))
    return placed.join(F.broadcast(parts), "part").select((F.col("id") + F.col("shift")).alias("row"), "key", "text")


def prints(texts: DataFrame, window: int = WINDOW, gram: int = GRAM, only: bool = False) -> DataFrame:
    """Windows of (row, text), those in a row with one print together: print, place and marks.

    place is that of the first window; marks has a hash for each of them.  With
    ``only``, the result has the prints alone.
    """

    span = window - gram + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, 1, BATCH_BYTES):
            words, owner = word_hashes(utf8(batch.column(1)), part_of_word=NO_SPACE)
            count = len(words) - window + 1
            if count <= 0:
                continue
            grams = rolled(words, gram)
            least, wide = grams, 1  # the smallest of ``wide`` hashes in a row
            while wide < span:
                step = min(wide, span - wide)
                least = np.minimum(least[:-step], least[step:])
                wide += step
            at = np.flatnonzero(owner[:count] == owner[window - 1:])
            if not len(at):
                continue
            least, own = least[at], owner[at]
            marks = (mixed(rolled(words, window, SECOND)[at]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            new = np.concatenate([[True], (least[1:] != least[:-1]) | (own[1:] != own[:-1])])
            # A print that occurs again right away starts a new row, so that it counts twice.
            since = np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            new |= since % span == 0
            for lag in range(1, span):
                again = np.flatnonzero(marks[lag:] == marks[:-lag]) + lag
                new[again[since[again] >= lag]] = True
            first = np.flatnonzero(new)
            if only:
                yield pa.RecordBatch.from_arrays([pa.array(least[first].view(np.int64))], ["print"])
                continue
            begins = np.searchsorted(owner, np.arange(batch.num_rows))
            rows = batch.column(0).to_numpy()
            places = (rows[own[first]] << STARTS) + at[first] - begins[own[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[first].view(np.int64)), pa.array(places),
                 pa.ListArray.from_arrays(pa.array([*first, len(at)], pa.int32()), pa.array(marks))], ["print", "place", "marks"])

    return texts.mapInArrow(read, "print long" if only else "print long, place long, marks array<int>")


def repeated_windows(suspects: DataFrame, per_block: int) -> DataFrame:
    """Windows that also start earlier: the block that has them, and the first place with the same words.

    Rows of (print, place, marks, common) are dealt by print as they are, which
    takes far less room than their single windows.  The windows of common
    prints would fill a task, so they are summed up by block and dealt one by one.
    """
    single = lambda rows: rows.select("print", "place", F.posexplode("marks").alias("i", "mark")).select(
        "print", "mark", (F.col("place") + F.col("i")).alias("place"))
    block = F.floor(F.shiftright("place", STARTS) / per_block).alias("block")
    tasks = int(suspects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rare = single(suspects.where("not common").select("print", "place", "marks").repartition(tasks, "print")).withColumn(
        "first", F.min("place").over(Window.partitionBy("print", "mark"))).where("place != first").select(block, "first")
    # A struct, so that one frequent print is not dealt to a single task.
    common = single(suspects.where("common")).groupBy(F.struct("print", "mark").alias("window"), block).agg(
        F.min("place").alias("least"), F.max("place").alias("most"))
    firsts = common.groupBy("window").agg(F.min("least").alias("first"), F.max("most").alias("last")).where("first != last")
    return rare.union(common.join(firsts, "window").where("most != first").select("block", "first"))


def passages(texts: DataFrame, firsts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut the windows at ``firsts`` (place, any number of times) out of (row, text): piece, place and text.

    Windows that follow each other come as one text, 2**PIECE of them at most.
    """
    starts = firsts.groupBy(F.shiftright("place", STARTS).alias("row")).agg(
        F.sort_array(F.collect_set("place")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, 1, BATCH_BYTES):
            places, found = [], []
            for text, own in zip(utf8(batch.column(1)), batch.column(2)):
                words, own = text.split(), own.values.to_numpy()
                new = np.flatnonzero((np.diff(own) != 1) | (own[1:] >> PIECE != own[:-1] >> PIECE)) + 1
                for first, last in zip(own[np.r_[0, new]].tolist(), own[np.r_[new, len(own)] - 1].tolist()):
                    at = first & (1 << STARTS) - 1
                    places.append(first)
                    found.append(b" ".join(words[at:at + last - first + window]))
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(found, pa.binary())], ["place", "words"])

    held = texts.join(starts, "row").select("row", "text", "places")
    return held.mapInArrow(cut, "place long, words binary").withColumn("piece", F.shiftright("place", PIECE))


class Phrases:
    """An automaton over some passages that reads whole words.

    Each word is a number, spelled in as many digits for all words.  Few
    different digits keep the automaton fast, and each place of a number has
    digits of its own, so that no match begins inside a word.
    """

    def __init__(self, texts: list[bytes], places: list[int]):
        import ahocorasick

        passages = [t.split() for t in texts]
        self.numbers = {word: i for i, word in enumerate({w for p in passages for w in p}, 1)}
        self.digits = -(-len(self.numbers).bit_length() // DIGIT_BITS)
        self.passages, self.places = [self.spell(p) for p in passages], places
        self.texts = [self._text(p) for p in self.passages]
        seeds = defaultdict(list)
        d = self.digits
        for i, text in enumerate(self.texts):
            for at in range(0, len(text) // d - SEED + 1, SEED + 1):
                seeds[text[at * d:(at + SEED) * d]].append((i, at))
        self.automaton = ahocorasick.Automaton()
        for seed, found in seeds.items():
            self.automaton.add_word(seed, found)
        self.automaton.make_automaton()

    def spell(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; 0 if no passage has it."""
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))

    def _text(self, numbers: np.ndarray) -> str:
        places = np.arange(self.digits)
        digits = numbers[:, None] >> DIGIT_BITS * places & (1 << DIGIT_BITS) - 1
        return (digits + (places << DIGIT_BITS)).astype(np.uint8).tobytes().decode("latin-1")

    def repeated(self, words: list[bytes], place: int, window: int) -> Iterator[tuple[int, int]]:
        """Stretches (start, end) of a text whose windows all occur earlier; ``place`` is where it starts."""
        numbers = self.spell(words)
        # Words that no passage has cut the text; only stretches that hold a window are read on.
        cuts = np.concatenate([[-1], np.flatnonzero(numbers == 0), [len(numbers)]])
        wide = np.flatnonzero(np.diff(cuts) > window)
        if not len(wide):
            return
        text, d = self._text(numbers), self.digits
        side = (window - SEED) // 2 * d
        reached: dict[tuple[int, int], int] = {}
        stretches = zip((cuts[wide] + 1).tolist(), cuts[wide + 1].tolist())
        for end, found in chain.from_iterable(self.automaton.iter(text, a * d, b * d) for a, b in stretches):
            end //= d
            start = end - SEED + 1
            for i, at in found:
                shift = start - at
                if reached.get((i, shift), -1) > end:
                    continue  # inside a match that another seed has found
                # A window around the seed has half of its other words at least on one side of it.
                passage, phrase = self.passages[i], self.texts[i]
                right, left = phrase[(at + SEED) * d:(at + SEED) * d + side], phrase[max(0, at * d - side):at * d]
                if not (len(right) == side and text.startswith(right, (end + 1) * d)
                        or len(left) == side and start * d >= side and text.startswith(left, start * d - side)):
                    continue
                first, last = 0, len(passage)
                if shift < 0 or not text.startswith(phrase, shift * d):  # not the whole passage
                    low, high = max(0, -shift), min(len(passage), len(numbers) - shift)
                    differ = np.flatnonzero(passage[low:high] != numbers[low + shift:high + shift]) + low
                    turn = np.searchsorted(differ, at)
                    first = int(differ[turn - 1]) + 1 if turn else low
                    last = int(differ[turn]) if turn < len(differ) else high
                reached[i, shift] = last + shift
                moved = place + shift - self.places[i]  # how much later the text has it
                if last - first >= window and moved:
                    late = shift if moved > 0 else shift - moved
                    yield first + late, last + late


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """For each row: key, n_words, n_removed and kept, its text without passages that occur earlier.

    Every word goes that lies in ``window`` consecutive words which also start
    earlier: in a row with a smaller key, or before in the same text.  Words are
    runs of anything but ASCII white space, and the kept ones are joined by one
    space.  What recurs is judged on the whole input, not on what is left of it.

    Null and empty texts have no words.  Null keys come first, and rows with
    equal keys go by a hash of their text, so of repeated rows one stays whole.
    """
    spark = docs.sparkSession
    with lean_shuffles(spark):
        texts = numbered(docs.select(docs[key].alias("key"), docs[text].alias("text")))
        # Texts are read twice, because all windows of a corpus take more room than they do.
        recurring = saved(prints(texts.select("row", "text"), window, only=True).groupBy("print").count().where("count > 1")
                          .select("print", (F.col("count") > COMMON).alias("common")), "recurring-prints")
        suspects = saved(prints(texts.select("row", "text"), window).join(recurring, "print"), "suspects")
        size, rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
        per_block = max(1, int(BLOCK_BYTES * rows / max(1, size or 0)))
        again = saved(repeated_windows(suspects, per_block), "repeated-windows")
        asked = saved(again.select("block", F.shiftright("first", PIECE).alias("piece")).distinct(), "asked-passages")
        found = passages(texts.select("row", "text"), again.select(F.col("first").alias("place")), window)
        handed = saved(asked.join(found, "piece").select("block", "place", "words"), "passages")
        return _scan(texts.withColumn("block", F.floor(F.col("row") / per_block)), handed, window).withColumnRenamed("key", key)


def _scan(texts: DataFrame, handed: DataFrame, window: int) -> DataFrame:
    """Stream the documents of each block past the automata of its passages."""

    def scan(rows: pa.Table, phrases: pa.Table) -> pa.Table:
        bodies = [t.split() for t in utf8(rows["text"].combine_chunks())]
        places = [row << STARTS for row in rows["row"].to_pylist()]
        edges = [np.zeros(len(b) + 1, np.int32) for b in bodies]
        own, at = phrases["words"].to_pylist(), phrases["place"].to_pylist()
        shards = np.cumsum([len(p) for p in own]) // (8 * SHARD_WORDS) if own else np.zeros(0, int)
        for a, b in zip(*(np.searchsorted(shards, np.unique(shards), side) for side in ("left", "right"))):
            automaton = Phrases(own[a:b], at[a:b])
            for body, place, edge in zip(bodies, places, edges):
                for start, end in automaton.repeated(body, place, window):
                    edge[start] += 1
                    edge[end] -= 1
        left = [np.cumsum(edge[:-1]) == 0 for edge in edges]
        kept = [b" ".join(body if stay.all() else [body[i] for i in np.flatnonzero(stay)]) for body, stay in zip(bodies, left)]
        return pa.table({"key": rows["key"], "n_words": pa.array([len(b) for b in bodies], pa.int64()),
                         "n_removed": pa.array([int(len(x) - x.sum()) for x in left], pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    kind = texts.schema["key"].dataType.simpleString()
    return texts.groupBy("block").cogroup(handed.groupBy("block")).applyInArrow(
        scan, f"key {kind}, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document: doc_id, n_words, n_removed and kept_sha256."""
    found = without_repeats(narrow(read_table(spark, root, "documents"), "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
