"""Log-probabilities of texts under an n-gram model learnt from the corpus itself.

Byte sequences of the training documents are counted by Spark, smoothed
(Witten-Bell) and compiled into a weighted backoff automaton: contexts are
states, failure arcs lead to shorter contexts.  One left-to-right pass over a
text carries the state and adds up log-probabilities.  Next to this score each
text gets that of a word-frequency model, for comparison.

Texts are compared as lower-case words: ASCII letters are folded, words are
runs of anything but ASCII white space, and one end token closes each text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.automaton import Automaton, compile_models, count_grams
from tesela.llm.corpus import fold, lean_shuffles, narrow, saved
from tesela.sources.tables import read_table

ORDER = 6                  # a byte is predicted from up to five bytes before it
LEAST = 4                  # contexts seen less often do not become states
BLOCK_BYTES = 24_000_000   # texts scored with one automaton
COUNTED_BYTES = 2_000_000  # texts counted at once, to bound a task's memory
SENT_ROWS = 100_000
END_TOKEN = b""            # no word is empty


def _bodies(texts: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The words of each text in lower case, with one space between them."""
    return [b" ".join((t.as_py() or b"").lower().split()) for t in texts.cast(pa.large_binary())]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first)


def _windows(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of ``ORDER`` bytes and how often each occurs."""
    keys = n = np.zeros(0, np.int64)
    part = np.cumsum([len(body) for body in bodies]) // COUNTED_BYTES
    cuts = [0, *np.flatnonzero(np.diff(part)) + 1, len(bodies)]
    for a, b in zip(cuts, cuts[1:]):
        found, times = count_grams(bodies[a:b], ORDER)
        keys, n = _summed(np.append(keys, found), np.append(n, times))
    return keys, n


def context_table(grams: DataFrame, order: int = ORDER, least: int = LEAST) -> DataFrame:
    """All byte contexts that occur ``least`` times or more, with their arcs, from counted sequences.

    ``grams`` has sequences of ``order`` bytes (gram) and counts (n), where a
    sequence may have several rows.  A context is one number: its bytes below
    a one that marks its length.  ``next`` holds the bytes that followed, each
    in the lowest eight bits of its count, as 64-bit integers in one binary
    value, which Spark moves much faster than an array.  The table grows with
    the corpus and stays distributed.  The empty context is always there
    unless ``grams`` has no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arcs = [np.array(of, np.int64).tobytes() for of in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(arcs, pa.binary())], ["context", "next"])

    # The same counts for every shorter sequence.
    lengths = F.array(*[F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1)).bitwiseOR(F.lit(1 << 8 * k))
                        for k in range(1, order + 1)])
    shorter = (grams.groupBy("gram").agg(F.sum("n").alias("n")).select(F.explode(lengths).alias("gram"), "n")
               .groupBy("gram").agg(F.sum("n").alias("n")))
    arc = F.shiftleft("n", 8).bitwiseOR(F.col("gram").bitwiseAND(F.lit(255)))
    return (shorter.groupBy(F.shiftright("gram", 8).alias("context"))
            .agg(F.sum("n").alias("n"), F.collect_list(arc).alias("next"))  # 256 arcs at most
            .where((F.col("n") >= least) | (F.col("context") == 1)).select("context", "next")
            .mapInArrow(pack, "context long, next binary"))


def block_automaton(contexts: np.ndarray, arcs: pa.ChunkedArray, order: int = ORDER) -> Automaton:
    """The automaton of the contexts that a block of texts passes through."""
    def counted(length: int) -> tuple[np.ndarray, np.ndarray]:
        of = contexts >> 8 * length == 1
        own = arcs.filter(pa.array(of))
        packed = np.frombuffer(b"".join(own.to_pylist()), np.int64)
        bare = contexts[of] & ((1 << 8 * length) - 1)
        grams = np.repeat(bare, pc.binary_length(own).to_numpy() // 8) << 8 | packed & 255
        by_gram = np.argsort(grams)
        return grams[by_gram], (packed >> 8).astype(float)[by_gram, None]

    return compile_models([counted(length) for length in range(order)], 0, interpolate=True)


def _counted(texts: pa.Table) -> pa.Table:
    """What a block adds to the models and what it needs from them.

    A word has its place among the block's sorted words (item) and its count
    in training (n), a byte sequence (item) its count in training, and a
    context that the block needs (item) no count.
    """
    bodies: dict[bool, list[bytes]] = {True: [], False: []}
    for body, taught in zip(_bodies(texts.column("text")), texts.column("training").to_pylist()):
        bodies[taught].append(body)
    (keys, n), (others, _) = _windows(bodies[True]), _windows(bodies[False])
    passed, longest = [], np.append(keys, others) >> 8
    for length in range(ORDER - 1, -1, -1):
        longest = np.unique(longest & ((1 << 8 * length) - 1))
        passed.append(longest | 1 << 8 * length)
    learnt, words = Counter({END_TOKEN: len(bodies[True])}), {END_TOKEN: 0}
    for body in bodies[True]:
        learnt.update(body.split())
    for body in bodies[False]:
        words.update(dict.fromkeys(body.split(), 0))
    words.update(learnt)
    del bodies, learnt  # the rows need the room
    names = sorted(words)
    block = texts.column("block")[0].as_py()
    rows = []
    for word, item, count in ((names, np.arange(len(names)), [words[name] for name in names]),
                              (None, keys, n), (None, np.concatenate(passed), None)):
        nulls = pa.nulls(len(item))
        rows += pa.table({"block": pa.array(np.full(len(item), block, np.int32)),
                          "word": nulls.cast(pa.binary()) if word is None else pa.array(word, pa.binary()),
                          "item": pa.array(item, pa.int64()),
                          "n": nulls.cast(pa.int64()) if count is None else pa.array(count, pa.int64())}).to_batches(SENT_ROWS)
    return pa.Table.from_batches(rows)


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs`` with models learnt from the rows whose column ``training`` is true.

    Returns key, training, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score and score; scores are log10 probabilities.  Null
    texts count as empty, so they hold the end token only.

    Word frequencies and byte contexts grow with the corpus, so they are never
    broadcast.  Documents are dealt into blocks of about ``BLOCK_BYTES``, which
    are counted one by one.  Each block then gets the counts of its own words
    and contexts over all blocks beside its texts, and compiles its own part
    of the automaton.  Words come back as their place among the block's words.
    """
    spark: SparkSession = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = docs.select(F.pmod(F.xxhash64(docs[key], docs[text]), F.lit(blocks)).cast("int").alias("block"),
                       docs[key].alias("key"), docs[training].alias("training"), docs[text].alias("text"))
    rows = rows.repartitionById(blocks, "block")  # a task for each block; hashes would put several into one
    with lean_shuffles(spark):
        counted = saved(rows.select("block", "training", "text").groupBy("block").applyInArrow(
            _counted, "block int, word binary, item long, n long"), "counted")
        states = saved(context_table(counted.where("word IS NULL AND n IS NOT NULL").select(F.col("item").alias("gram"), "n")),
                       "contexts")
        # A word has one row for each block at most; the first one stands for it in the totals.
        words = saved(counted.where("word IS NOT NULL").selectExpr(
            "block", "item", "sum(n) OVER (PARTITION BY word) AS n",
            "block = min(block) OVER (PARTITION BY word) AS first"), "words")
    totals = words.where("first AND n > 0").agg(
        F.struct(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).alias("of"))
    contexts = (counted.where("word IS NULL AND n IS NULL").select("block", "item")
                .join(states, F.col("item") == F.col("context")).select("block", "item", "next"))
    known = words.select("block", "item", "n").unionByName(contexts, allowMissingColumns=True).repartitionById(blocks, "block")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        is_word = known.column("next").is_null()
        words, contexts = known.filter(is_word), known.filter(pc.invert(is_word))
        bodies = _bodies(texts.column("text"))
        names = {END_TOKEN}
        for body in bodies:
            names.update(body.split())
        by_place = np.argsort(words.column("item").to_numpy())
        logs = dict(zip(sorted(names), np.log10(words.column("n").to_numpy()[by_place] + 1).tolist(), strict=True))
        out = []
        for body in bodies:
            values = [logs[token] for token in (*body.split(), END_TOKEN)]
            out.append((len(values), len(values) - values.count(0.0), sum(values)))
        n, hits, base = zip(*out)
        del names, logs, values  # the automaton needs the room
        automaton = block_automaton(contexts.column("item").to_numpy(), contexts.column("next"))
        return pa.table({"key": texts.column("key"), "training": texts.column("training"),
                         "n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(hits, pa.int64()),
                         "base": pa.array(base, pa.float64()),
                         "score": pa.array(automaton.score(bodies)[:, 0] / np.log(10))})

    kind = docs.schema[key].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"key {kind}, training boolean, n_tokens long, n_known long, base double, score double")
    return (scored.withColumn("of", totals.scalar())
            .select(F.col("key").alias(key), F.col("training").alias(training), "n_tokens", "n_known",
                    F.col("of.tokens").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * F.log10(F.col("of.tokens") + F.col("of.kinds") + 1))
                    .alias("base_score"), "score"))


def document_scores(spark: SparkSession, root: str, folds: int = 7) -> DataFrame:
    """Log-probability of every document, learnt from all but the documents of fold 2.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    docs = narrow(read_table(spark, root, "documents"), "doc_id", "text")
    found = score_texts(docs.withColumn("training", fold(F.col("doc_id"), folds) != 2), "training")
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
