"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of what followed
them.  A text's code length under a language is the number of bits that an
arithmetic coder with these frozen counts would need; the language with the
shortest code wins.  All trees are compiled into one automaton, so a text is
read once for all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.automaton import Automaton, by_length, compile_models, count_grams
from tesela.llm.corpus import fold, labelled_texts, narrow
from tesela.sources.tables import read_table

UNDETERMINED = "und"
ORDER = 5              # a byte is predicted from up to four bytes before it
SAMPLE_PER_LANGUAGE = 1000
# ASCII letters stay; every other ASCII byte becomes a space.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    automaton: Automaton | None


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _letters(text: str) -> bytes:
    words = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()
    return b" ".join(words)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the context trees on about ``per_language`` whole texts of each language.

    Rows without text or language teach nothing.  The sample is the only data
    that reaches the driver, and its size does not depend on the table's.
    """
    sample = labelled_texts(docs, docs, lang, per_language, key, text).toPandas()
    texts: dict[str, list[bytes]] = {}
    for name, body in zip(sample["label"], sample["text"]):
        if _has_letter(body):
            texts.setdefault(name, []).append(_letters(body))
    languages = sorted(texts)
    if not languages:
        return LanguageModel([], None)
    found = [count_grams(texts[name], ORDER) for name in languages]
    keys = np.unique(np.concatenate([k for k, _ in found]))
    counts = np.zeros((len(keys), len(languages)))
    for m, (own, n) in enumerate(found):
        counts[np.searchsorted(keys, own), m] = n
    automaton = compile_models(by_length(keys, counts, ORDER), max(4.0, counts.sum() * 1e-5), interpolate=False)
    return LanguageModel(languages, automaton)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score) for each text.

    ``und`` with score 0 stands for a text that is null or has no letter, and
    for every text if the model knows no language.  Otherwise the score is the
    share of the best language when code lengths are turned back into
    probabilities, counting at most 40 bytes' worth of evidence: a clear text
    scores near 1, one that fits two languages alike near a half.
    Ties go to the language that comes first by name.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            names = np.full(len(batch), UNDETERMINED, object)
            scores = np.zeros(len(batch))
            rows = [i for i, t in enumerate(batch) if _has_letter(t)]
            if rows and known.automaton is not None:
                texts = [_letters(batch.iat[i]) for i in rows]
                logs = known.automaton.score(texts)
                sizes = np.array([len(t) + 1 for t in texts])
                logs = (logs - logs.max(1, keepdims=True)) * (np.minimum(sizes, 40) / sizes)[:, None]
                names[rows] = np.array(known.languages, object)[logs.argmax(1)]
                scores[rows] = 1 / np.exp(logs).sum(1)
            yield pd.DataFrame({"lang": names, "score": scores})

    return predict(text)


def document_languages(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Predicted language of every document, with the documents of fold 0 held out from learning.

    Returns doc_id, held_out, lang_pred and score.
    """
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.where(fold(docs["doc_id"], folds) != 0))
    found = narrow(docs, "doc_id", "text").withColumn("found", identify(spark, model, F.col("text")))
    return found.select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
