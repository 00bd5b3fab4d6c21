"""Corpus operators against brute-force versions, round trips and held-out rows.

All texts, labels and credentials here are made up for the tests.
"""

import glob
import math
import os
import random
import re
import tempfile
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tesela.llm import automaton, components, embeddings, language, language_model, pieces, quality, secrets, simhash
from tesela.llm import small_world, token_archive, toxicity, winnowing

VOCABULARY = ["red", "Blue", "é9", "stone", "river", "1", "of", "the", "ñu", "cloud"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sentences(count, words, seed=0):
    draw = random.Random(seed)
    return [" ".join(draw.choice(VOCABULARY) for _ in range(draw.randint(0, words))) for _ in range(count)]


def documents(spark, texts):
    """Documents with an extra column whose name operators also use."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_automaton_probabilities_sum_to_one():
    keys, counts = automaton.count_grams([b"the cat sat", b"", b"a cat"], 4)
    model = automaton.compile_models(automaton.by_length(keys, counts[:, None], 4), 1, interpolate=True)
    shares = np.exp(model.weights.reshape(-1, model.width))
    assert np.allclose(shares[:, :-1].sum(1) + shares[:, -1] * (256 - model.width + 1), 1, atol=1e-4)
    texts = [b"the cat", b"", b"zzz \xff"] * 300
    assert np.allclose(model.score(texts)[:3, 0], [model.score([t])[0, 0] for t in texts[:3]])


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ein", "ung"]}
    rows = [(i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)] + [(500, None, "aa"), (501, "12 !", None), (502, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 80"))
    found = {r.doc_id: r.found for r in docs.select("doc_id", language.identify(spark, model, F.col("text")).alias("found")).collect()}
    assert all(found[i]["lang"] == lang for i, _, lang in rows[:120])
    assert all(found[i]["lang"] == "und" and found[i]["score"] == 0 for i in (500, 501, 502))
    empty = language.learn_languages(docs.where("false"))
    assert docs.select(language.identify(spark, empty, F.col("text"))["lang"].alias("l")).distinct().collect()[0].l == "und"


def test_documents_stay_when_no_language_is_known(spark):
    import corpus_pipeline
    docs = spark.createDataFrame([(0, "some words", None), (1, "12 !", None), (2, None, None), (3, "é", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()) == [0, 3]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    found = components.connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[1000 + i] for i in range(200)}) == 1
    assert roots[0] != roots[1000]


def test_simhash_groups_equal_brute_force(spark):
    texts = sentences(300, 6) + [None, "", "one", "One", " one "]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts), radius=8).collect()}
    prints = [simhash.simhash(t) & (2**64 - 1) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[i].component for i in range(len(texts))] == group
    assert simhash.near_duplicates(documents(spark, texts).where("false")).count() == 0


@pytest.mark.parametrize("radius", [0, 4, 8, 70])
def test_similar_fingerprints_equal_brute_force(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "CELL", 8)
    monkeypatch.setattr(simhash, "PART", 20)  # cuts the cells of the close ones below
    rng = np.random.default_rng(radius)
    far, close = rng.integers(-2**63, 2**63 - 1, 300), 5 ^ 1 << rng.integers(0, 64, 90)
    changed = far[:100] ^ 1 << rng.integers(0, 64, 100) ^ 1 << rng.integers(0, 64, 100) ^ 1 << rng.integers(0, 64, 100)
    prints = np.unique(np.concatenate([far, changed, close, [0, -1]]))
    found = simhash.similar_fingerprints(spark.createDataFrame([(int(p),) for p in prints], "print long"), radius).toPandas()
    a, b = np.nonzero(np.bitwise_count(prints[:, None].view(np.uint64) ^ prints.view(np.uint64)) <= radius)
    for got, wanted in zip(components.spanning_links(found["a"].to_numpy(np.int64), found["b"].to_numpy(np.int64)),
                           components.spanning_links(prints[a], prints[b])):
        assert np.array_equal(got, wanted)


def test_few_fingerprints_are_compared(spark):
    prints = spark.range(40_000).select(F.xxhash64("id").alias("print"))
    met = simhash._cells(prints, simhash.RADIUS).groupBy("band", "value", "low", "high").count()
    assert met.agg(F.sum(F.col("count") * F.col("count"))).first()[0] < 40_000**2 / 10


def test_simhash_of_one_text():
    words = "One  two\tTHREE four five".lower().split()
    for text, shingles in {"One  two\tTHREE four five": [words[:4], words[1:]], " one TWO": [["one", "two"]], "É": [["É"]]}.items():
        hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), simhash.SEED) for s in shingles]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) & 2**64 - 1 == wanted
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_benchmark_hits_equal_brute_force(spark):
    docs, items = sentences(150, 40, 2) + [None, ""], sentences(40, 13, 3) + [None, "the", "of the red stone"]
    hits = winnowing.benchmark_hits(documents(spark, docs), documents(spark, items).withColumnRenamed("doc_id", "item_id"))
    words = lambda t: WORD.findall((t or "").lower())
    windows = {}
    for item, text in enumerate(items):
        own = words(text)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at:at + size]), set()).add(str(item))
    for row in hits.collect():
        own, hit, found = words(docs[row.doc_id]), set(), set()
        for window, names in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= names
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))


def test_secret_spans_equal_a_sequential_scan(spark):
    draw = random.Random(4)
    bits = ["password", "Token", "api_key", "=", ": ", '"', "12345678", "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "é", "😀", "\n"]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 40))) for _ in range(200)] + [None, "", "token=abcdefgh12 " * 700]
    docs = documents(spark, texts)
    ledger = secrets.scan_unseen(docs, rules=secrets.BASE_RULES).cache()
    for row in secrets.with_findings(docs, ledger).collect():
        want = sorted((m.start(), k, m.end()) for k, rule in enumerate(secrets.BASE_RULES)
                      for m in re.finditer(rule.pattern, texts[row.doc_id] or "") if len(m[rule.group]) >= rule.least)
        assert [(s.start, s.rank, s.end) for s in row.found] == want
    assert secrets.scan_unseen(docs, ledger, secrets.BASE_RULES).count() == 0
    later = secrets.scan_unseen(docs, ledger, secrets.RULES)
    assert {len(r.versions) for r in later.collect()} == {len(secrets.RULES) - len(secrets.BASE_RULES)}


def test_secrets_are_redacted(spark):
    docs = documents(spark, ["see token=abcdefgh12 now", "clean"])
    found = secrets.with_findings(docs, secrets.scan_unseen(docs))
    texts = [r[0] for r in found.orderBy("doc_id").select(secrets.redacted(F.col("text"), F.col("found"))).collect()]
    assert texts == ["see [assign] now", "clean"]


def test_private_keys_are_redacted_with_their_body(spark):
    # Made-up keys: random base64 without any meaning.
    draw = random.Random(12)
    line = lambda size: "".join(draw.choices("ABCDEFabcdef0123456789+/", k=size))
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join([*(line(64) for _ in range(20)), line(10) + "=="])
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    long = "\n".join(line(64) for _ in range(5000))
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\n{headers}{body}\n{end}", f"{begin}\n{long}\n{end}",
            f"{begin}\n{body}\n{end}".replace("\n", "\\n"), f"{begin}\n{body}", f"{begin}\n{headers}{body}", f"{begin}\n{long}",
            f"{begin}\n{body}".replace("\n", "\\n")]
    texts = [f"before {key}\n, after - it" for key in keys] + [f"cut {begin}\nMIIE", f"{begin} is how a key starts"]
    docs = documents(spark, texts)
    found = secrets.with_findings(docs, secrets.scan_unseen(docs)).orderBy("doc_id")
    clean = [r[0] for r in found.select(secrets.redacted(F.col("text"), F.col("found"))).collect()]
    assert clean == ["before [private_key]\n, after - it"] * len(keys) + ["cut [private_key]", "[private_key] is how a key starts"]


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:80] + draw.normal(scale=0.03, size=(80, 16)), np.repeat(base[:1], 5, 0)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    assert [found[i].n_links for i in range(len(unit))] == (same.sum(1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (900, 901, 902, 903))
    few_in_a_shard = embeddings.similar_vectors(
        table.where("vec_id < 900").toDF("id", "vector", "label"), 0.98, shard=60).groupBy().sum("n").first()[0]
    assert few_in_a_shard == same.sum() - len(unit)


def test_vector_links_that_the_graph_misses_are_found():
    # A third of the vectors are copies of one; fifty others have a twin each, to which no path leads.
    draw = np.random.default_rng(13)
    base = draw.normal(size=(2000, 16))
    vectors = small_world.unit(np.concatenate([np.repeat(base[:1], 1000, 0), base[1:], base[1:51]]))
    world = small_world.SmallWorld(vectors)
    twins = np.r_[1000:1050, len(vectors) - 50:len(vectors)]
    world.layers[0][np.isin(world.layers[0], twins)] = -1
    world.layers[0][twins] = -1
    same = vectors @ vectors.T >= 0.98
    for own in (True, False):
        i, j = world.within(vectors, 0.98, own)
        assert len(i) == len(set(zip(i.tolist(), j.tolist()))) == same.sum() - own * len(vectors)


def test_token_archive_round_trip(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    direct = tokenizers.Tokenizer.from_file(path)
    texts = sentences(80, 60, 6) + [None, "", "a\nb  c", " x ", "tab\tand\n\nlines"]
    token_archive.archive_texts(documents(spark, texts), f"{tmp_path}/archive", path)
    start = 0
    for row in token_archive.read_archive(spark, f"{tmp_path}/archive").orderBy("key").collect():
        want = [*direct.encode(texts[row.key] or "", add_special_tokens=False).ids, 0]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)


def test_archive_block_decodes_from_a_checkpoint():
    ids = np.random.default_rng(7).zipf(1.3, 600_000) % 5000
    table = token_archive.Frequencies.of(np.bincount(ids))
    block = token_archive.encode_block(ids, table)
    assert np.array_equal(token_archive.decode_block(len(ids), *block, table), ids)
    skipped = token_archive.CHECKPOINT_STEPS * block[0]
    assert np.array_equal(token_archive.decode_block(len(ids), *block, table, checkpoint=1), ids[skipped:])


def test_pieces_equal_the_library_without_dropout_and_decode_with_it():
    sentencepiece = pytest.importorskip("sentencepiece")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    direct, plain = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceModel(model, dropout=0)
    varied = [pieces.PieceModel(model, 0.3, seed) for seed in range(3)]
    for text in sentences(200, 20, 8) + ["", "a  b", " x\n\ny ", "𝕏 \0"]:
        assert plain.encode(text).tolist() == direct.encode(text)
        assert all(v.decode(v.encode(text + "▁")) == text + "▁" for v in varied)
    assert len({tuple(v.encode("international understanding").tolist()) for v in varied}) > 1


def test_pieces_of_a_repeated_word_vary_within_and_between_documents(spark):
    pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, [" international" * 400] * 2 + ["international" * 300])
    found = [r.pieces for r in pieces.encode_pieces(docs, path).orderBy("doc_id").collect()]
    again = [r.pieces for r in pieces.encode_pieces(docs.repartition(3), path).orderBy("doc_id").collect()]
    assert found == again and found[0] != found[1]
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    assert len({model.encode("international", key).tobytes() for key in range(2000)}) > 5


def test_long_words_are_segmented_like_others():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = pieces.PieceModel(file.read(), dropout=0.2)
    text = "".join(random.Random(14).choices("abcdefghij", k=30))
    symbols, draws = model.characters[[ord(c) for c in text]], np.arange(50, dtype=np.uint64)
    together = model._merge_together(np.tile(symbols, (50, 1)), draws)
    assert all(np.array_equal(row, model._merge_alone(symbols, draw)) for row, draw in zip(together, draws))
    assert model.decode(model.encode(text * 40)) == text * 40


def test_model_scores_and_base_scores(spark):
    texts = sentences(200, 30, 9) + [None, ""]
    docs = documents(spark, texts).withColumn("training", F.col("doc_id") % 5 != 0)
    tokens = [[*(t or "").lower().encode().split(), b""] for t in texts]
    counts = {}
    for i, own in enumerate(tokens):
        for token in own if i % 5 else ():
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for row in language_model.score_texts(docs, "training").collect():
        want = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens[row.doc_id])
        assert row.train_tokens == total and row.n_tokens == len(tokens[row.doc_id])
        assert abs(row.base_score - want) < 1e-6 and row.score < 0


def test_classifiers_on_held_out_texts(spark):
    draw = random.Random(10)
    clean = sentences(300, 60, 11)
    toxic = [f"{t} blockhead {draw.choice(VOCABULARY)} nitwit" for t in clean[:150]]
    junk = [t.upper() + " !!! %%%" * 20 for t in clean[:150]]
    for module, learn, score, bad, label in ((toxicity, toxicity.learn_toxicity, toxicity.toxicity, toxic, 1),
                                             (quality, quality.learn_quality, quality.quality, junk, 0)):
        docs = documents(spark, clean[150:] + bad + [None, ""])
        labels = spark.createDataFrame([(i, label if i >= 150 else 1 - label) for i in range(300)], "doc_id long, toxic int")
        labels = labels.withColumn("quality", F.col("toxic"))
        model = learn(docs, labels.where("doc_id % 3 > 0"))
        found = {r.doc_id: r.p for r in docs.select("doc_id", score(spark, model, F.col("text")).alias("p")).collect()}
        right = [(found[i] >= 0.5) == ((i >= 150) == bool(label)) for i in range(0, 300, 3)]
        assert np.mean(right) > 0.9 and all(0 <= p <= 1 for p in found.values())


def test_folds_follow_the_checksum(spark):
    from tesela.llm.corpus import fold
    assert spark.range(20).select(fold(F.col("id"), 5)).toPandas().iloc[:, 0].tolist() == [
        zlib.crc32(str(i).encode()) % 5 for i in range(20)]


def test_language_model_equals_plain_recursion(spark):
    """Witten-Bell smoothing written out: every context seen four times or more, whatever its share of the corpus."""
    words = ["uno", "dos", "tres", "cuatro", "Árbol"]
    texts = [" ".join(words[(i * k + k) % 5] for k in range(1, 3 + i % 7)) for i in range(40)] + ["", None, "zzz q"]
    docs = spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "doc_id long, text string, training boolean")
    body = lambda t: b"\0" * 5 + " ".join((t or "").split()).encode().lower() + b"\0"
    seen = {}
    for i, t in enumerate(texts):
        for at in range(5, len(body(t))) if i % 5 else ():
            for length in range(6):
                after = seen.setdefault(body(t)[at - length:at], {})
                after[body(t)[at]] = after.get(body(t)[at], 0) + 1

    def chance(context, byte, length):
        if length < 0:
            return 1 / 256
        lower, after = chance(context, byte, length - 1), seen.get(context[5 - length:], {})
        total = sum(after.values())
        return (after.get(byte, 0) + len(after) * lower) / (total + len(after)) if total >= 4 or not length else lower

    expected = [sum(math.log10(chance(body(t)[at - 5:at], body(t)[at], 5)) for at in range(5, len(body(t)))) for t in texts]
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, "training").collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(expected, rel=1e-5)


def test_language_model_sends_no_words_back_to_its_blocks(spark, monkeypatch):
    """Many blocks score as one does, and what they need to know takes less room than their texts."""
    draw = random.Random(15)
    texts = [" ".join("".join(draw.choices("ab", k=60)) for _ in range(40)) for _ in range(600)] + sentences(50, 30, 16)
    docs = documents(spark, texts).withColumn("training", F.col("doc_id") % 5 != 0)
    files = os.path.join(spark.conf.get("spark.local.dir", tempfile.gettempdir()), "blockmgr-*", "*", "shuffle_*.data")
    one = {r.doc_id: r for r in language_model.score_texts(docs, "training").collect()}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 300_000)
    before = set(glob.glob(files))
    many = language_model.score_texts(docs, "training").collect()
    moved = sum(os.path.getsize(f) for f in set(glob.glob(files)) - before)
    assert len(many) == len(texts)
    for row in many:
        assert row[1:5] == one[row.doc_id][1:5]
        assert row[5:] == pytest.approx(one[row.doc_id][5:], rel=1e-5)
    assert 0 < moved < 1.5 * sum(map(len, texts))


def test_language_model_scores_each_block_in_its_own_task(spark, monkeypatch):
    texts = sentences(400, 30, 18)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 + sum(len(t.encode()) for t in texts) // 12)
    docs = documents(spark, texts).withColumn("training", F.lit(True))
    found = language_model.score_texts(docs, "training").select("doc_id", F.spark_partition_id().alias("task")).collect()
    assert len(found) == len(texts) and len({r.task for r in found}) == 12


def test_automaton_is_built_in_the_room_it_takes():
    """Compiling never needs more than one weight and one arc for every state and kind of byte."""
    draw = np.random.default_rng(17)
    words = draw.integers(50, 250, (500, 6), dtype=np.uint8)
    texts = [words[draw.integers(0, 500, 500)].tobytes() for _ in range(30)]
    keys, counts = automaton.count_grams(texts, 6)
    tables = automaton.by_length(keys, counts[:, None], 6)
    tracemalloc.start()
    try:
        model = automaton.compile_models(tables, 1, interpolate=True)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    cells = len(model.weights)
    assert cells > 2_000_000 and peak < 8 * cells


def test_long_texts_score_the_same_in_runs():
    draw = np.random.default_rng(4)
    model = quality.QualityModel(draw.normal(size=(quality.WIDTH, 256, quality.FILTERS)).astype(np.float32),
                                 draw.normal(size=3 * quality.FILTERS).astype(np.float32), 0.0)
    for size in (quality.LONG + 1, 3 * quality.LONG // quality.HALF * quality.HALF, 450_003):
        text = draw.integers(97, 120, size, dtype=np.uint8).tobytes()
        assert model._pool_long(text)[0] == pytest.approx(model._combine(*model._respond([text]))[0], rel=1e-4)


def test_signs_that_are_no_letters(spark):
    model = language.LanguageModel([], None)
    texts = ["½ ² Ⅷ _ 7", "ñ", "字", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in docs.select(language.has_letter(F.col("text"))).collect()] == [False, True, True, False, False]
    assert [language._has_letter(t) for t in texts] == [False, True, True, False, False]
    assert {r[0] for r in docs.select(language.identify(spark, model, F.col("text"))["lang"]).collect()} == {"und"}


def test_redacting_thousands_of_findings(spark):
    """Made-up findings, some of which overlap, in one text."""
    draw, text, spans, at = random.Random(2), "año " * 30_000, [], 0
    while at < 119_000:
        at += draw.randint(0, 9)
        spans.append((at, 0, at + draw.randint(1, 12), "hex"))
    want, done = "", 0
    for start, _, end, _ in spans:
        want += text[done:start] + "[hex]" if start >= done else ""
        done = max(done, end)
    docs = spark.createDataFrame([(text, spans), ("clean", []), (None, [])], f"text string, found {secrets.SPANS}")
    assert [r[0] for r in docs.select(secrets.redacted(F.col("text"), F.col("found"))).collect()] == [want + text[done:], "clean", None]
