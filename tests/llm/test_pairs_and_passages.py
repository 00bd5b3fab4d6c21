"""Alignment, ranked search and repeated passages against brute-force versions.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from tesela.llm import alignment, ranking, repeats

VOCABULARY = ["red", "Blue", "é9", "stone", "river", "1", "of", "the", "ñu", "cloud", "international", "<|endoftext|>"]
ODD = [None, "", " ", "a  b", " x\n\ny ", "one", "one", "a▁b", "tab\tand 😀 <s>", "-- !"]


def sentences(count, words, seed=0):
    draw = random.Random(seed)
    return [" ".join(draw.choice(VOCABULARY) for _ in range(draw.randint(0, words))) for _ in range(count)]


def documents(spark, texts, key="doc_id"):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], f"{key} long, text string, words string, n int")


def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_one_by_one(a, b):
    """Links and groups of two token lists, each token as (id, bytes)."""
    ends = lambda tokens: [sum(len(t) for _, t in tokens[:i + 1]) for i in range(len(tokens))]
    ends_a, ends_b = ends(a), ends(b)
    links = [(x, y) for x in range(len(a)) for y in range(len(b))
             if max(ends_a[x] - len(a[x][1]), ends_b[y] - len(b[y][1])) < min(ends_a[x], ends_b[y])]
    groups, low = [], 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        groups.append(tuple([t[0] for t, e in zip(own, found) if low < e <= cut] for own, found in ((a, ends_a), (b, ends_b))))
        low = cut
    return [(a[x][0], b[y][0]) for x, y in links], groups


def test_alignment_equals_brute_force(spark, monkeypatch):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    monkeypatch.setattr(alignment, "WALK", 7)  # so that texts are walked from several places
    texts = sentences(60, 25, 1) + ODD
    definition, model = tokenizer_files()
    first, second = tokenizers.Tokenizer.from_file(definition), sentencepiece.SentencePieceProcessor(model_file=model)
    first.encode_special_tokens = True
    spell = alignment.TwoTokenizers(open(definition, encoding="utf-8").read(), open(model, "rb").read()).both
    spell = [t.spelling.to_pylist() for t in spell]
    want = {}
    for i, text in enumerate(texts):
        a = [(t, spell[0][t]) for t in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(t, spell[1][t]) for t in second.encode(text)] if text else []
        if any(b"".join(t for _, t in own) != f" {text}".encode() for own in (a, b)):
            a = b = []
        want[i] = len(a), len(b), *aligned_one_by_one(a, b)
    documents_with = Counter(pair for *_, links, _ in want.values() for pair in set(links))
    best = Counter()
    for (a, _), n in documents_with.items():
        best[a] = max(best[a], n)
    found = alignment.link_statistics(documents(spark, texts), definition, model).collect()
    assert len(found) == len(texts) and want[texts.index("a▁b")][:2] == (0, 0)
    for row in found:
        n_a, n_b, links, groups = want[row.doc_id]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert tuple(row)[1:] == (
            n_a, n_b, len(groups), len(links), sum(documents_with[p] == best[p[0]] for p in links),
            sum(documents_with[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
    for row in alignment.aligned_tokens(documents(spark, texts), definition, model).collect():
        cut = lambda ids, ends: [ids[x:y] for x, y in zip([0, *ends], ends)]
        assert [*zip(cut(row.a, row.a_ends), cut(row.b, row.b_ends))] == want[row.doc_id][3]
    assert alignment.link_statistics(documents(spark, texts).where("false"), definition, model).count() == 0


def test_search_equals_brute_force(spark):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda text: Counter(word.findall((text or "").translate(lower)))
    many = " ".join(f"w{i}" for i in range(80))  # more terms than a mask has bits for at once
    texts, asked = sentences(300, 12, 2) + ODD + [many, many + " red"], sentences(20, 6, 3) + [None, "", many + " the", "unheard"]
    held = [*map(terms, texts)]
    count, total = sum(map(bool, held)), sum(sum(c.values()) for c in held)
    want = []
    for item, own in enumerate(map(terms, asked)):
        scores = []
        for doc, c in enumerate(held):
            m = 10 + 90 * sum(c.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in h for h in held) + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            scores.append((-score, doc))
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1) if score]
    found = ranking.best_documents(documents(spark, texts), documents(spark, asked, "item_id"))
    assert sorted(tuple(r) for r in found.collect()) == want
    assert ranking.best_documents(documents(spark, texts).where("false"), documents(spark, asked, "item_id")).count() == 0
    assert ranking.best_documents(documents(spark, texts), documents(spark, asked, "item_id").where("false")).count() == 0


@pytest.mark.parametrize("common", [3, repeats.COMMON])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    draw = random.Random(4)
    base = sentences(60, 70, 5)
    passages = [" ".join(draw.choices(VOCABULARY, k=k)) for k in (19, 20, 21, 35, 60)]
    texts = [" ".join([a[:draw.randint(0, len(a))], draw.choice(passages), b]) for a, b in zip(base, reversed(base))]
    texts += [texts[3], texts[3], "la " * 50, "la " * 24, "x y " * 30, *ODD, passages[4] + " " + passages[4]]
    seen, want = set(), []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        want.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    assert sum(w[2] for w in want) > 500
    found = repeats.without_repeats(documents(spark, texts)).collect()
    assert sorted(tuple(r) for r in found) == want
    assert repeats.without_repeats(documents(spark, texts).where("false")).count() == 0


def test_windows_are_dealt_once_by_print(spark):
    at = lambda row, word: (row << repeats.STARTS) + word
    rows = [(1, at(0, 10), [7, 8], False), (1, at(1, 50), [8], False), (1, at(4, 0), [7, 9], False), (2, at(4, 9), [7], False),
            (3, at(0, 20), [5, 6], True), (3, at(1, 30), [5, 4], True), (3, at(2, 0), [5], True), (3, at(3, 0), [5], True)]
    found = repeats.repeated_windows(spark.createDataFrame(rows, "print long, place long, marks array<int>, common boolean"), 2)
    # Rows 2 and 3 are in one block, which a common print reports once.
    assert sorted(tuple(r) for r in found.collect()) == [(0, 11), (0, 20), (1, 20), (2, 10)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(print#\d+L?, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(print#\d+L?, mark", plan)


def test_repeated_and_null_keys(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, "short")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in repeats.without_repeats(docs).collect())
    assert found == [(0, 30, 0), (1, 1, 0), (1, 30, 30), (1, 30, 30)]
