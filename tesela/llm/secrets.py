"""Secret scans over a ledger of blobs.

A blob is one distinct text, addressed by its SHA-256.  The ledger records
which versions of which rules have read a blob and what they found.  A scan
reads only blobs that some current rule version has not seen, and only with
those rules; findings are then joined to every document that holds the blob.
All of it is plain SQL expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.corpus import narrow, saved
from tesela.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right, none overlapping the one before.

    A candidate counts if its ``group`` has at least ``least`` characters.
    ``hint`` is text that every candidate contains; it spares most texts the pattern.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str = ""

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
# A key reaches to its END line.  Without one it takes the headers and base64 lines that follow and the shorter
# line after them; line breaks may be escaped.  Possessive loops need no stack, however long the key.
_BREAK = r"(?:\s|\\[nr])*+"
_KEY_BODY = (r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
             rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)*+"
             rf"(?:{_BREAK}(?:[A-Za-z0-9+/=]{{16,}}+|[A-Za-z0-9+/=]++(?=\s*\z)))*+"
             rf"(?:(?<=[A-Za-z0-9+/=]{{16}}){_BREAK}[A-Za-z0-9+/=]++)?)")
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY, 0, 0, "PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 0, "eyJ"),
)
RUN = 256
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, rule: Rule, rank: int = 0) -> Column:
    """Spans of one rule's findings in a non-null text: start and end in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    # What lies between the candidates gives their positions.
    candidates = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))

    length = lambda part: part["gap"] + F.coalesce(part["size"], F.lit(0))

    def step(state: Column, part: Column) -> Column:
        start, end = state["at"] + part["gap"], state["at"] + length(part)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(part["value"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def located(part: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(SPANS).alias("found"))
        return F.aggregate(part, start, step, lambda state: state["found"])

    # Arrays grow by copying, so runs of RUN candidates are located one by one, each from its own offset.
    def all_located(runs: Column) -> Column:
        sizes = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda total, part: total + length(part)))
        offsets = F.aggregate(sizes, F.array(F.lit(0)), lambda so_far, size: F.concat(
            so_far, F.array(F.element_at(so_far, -1) + size)))
        return F.flatten(F.zip_with(runs, F.slice(offsets, 1, F.size(runs)), located))

    spans = _once(_once(candidates, _runs), all_located)
    hinted = text.contains(rule.hint) & text.rlike(rule.pattern) if rule.hint else text.rlike(rule.pattern)
    return F.when(hinted, spans).otherwise(F.array().cast(SPANS))


def blob_address(text: Column) -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_unseen(texts: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (blob, versions, spans) for the distinct texts in column ``text``.

    ``ledger`` holds the rows of earlier scans.  A blob that all current rule
    versions have read is skipped; any other is read by the missing ones only.
    Append the result to the ledger.
    """
    text = F.coalesce(texts["text"], F.lit(""))
    blobs = texts.select(blob_address(text).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if ledger is None:
        return blobs.select("blob", F.array(*[F.lit(r.version) for r in rules]).alias("versions"),
                            F.sort_array(F.concat(*[find_spans(F.col("text"), r, i) for i, r in enumerate(rules)]))
                            .alias("spans"))
    done = ledger.select("blob", F.explode("versions").alias("version")).groupBy("blob").agg(
        F.collect_set("version").alias("seen"))
    todo = blobs.join(done, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    missing = [~F.array_contains("seen", r.version) for r in rules]
    todo = todo.withColumn("versions", F.array_compact(F.array(*[F.when(m, r.version) for m, r in zip(missing, rules)])))
    spans = [F.when(m, find_spans(F.col("text"), r, i)).otherwise(F.array().cast(SPANS))
             for i, (m, r) in enumerate(zip(missing, rules))]
    return todo.where(F.size("versions") > 0).select("blob", "versions", F.sort_array(F.concat(*spans)).alias("spans"))


def blob_findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Blobs in which a current rule version found something: (blob, found), spans in order of their start.

    Findings of a rule's older versions stay in the ledger but no longer count.
    """
    kinds = {r.kind: r.version for r in rules}
    current = F.filter("spans", lambda s: F.array_contains(
        "versions", F.element_at(F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair]), s["kind"])))
    rows = ledger.select("blob", current.alias("spans")).where(F.size("spans") > 0)
    return rows.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("found"))


def with_findings(docs: DataFrame, ledger: DataFrame, text: str = "text", to: str = "found") -> DataFrame:
    """``docs`` with a column ``to`` of findings, empty for clean, empty and null texts."""
    findings = blob_findings(ledger).select(F.col("blob").alias("_blob"), F.col("found").alias("_found"))
    joined = docs.withColumn("_address", blob_address(docs[text])).join(findings, F.col("_address") == F.col("_blob"), "left")
    return joined.withColumn(to, F.coalesce("_found", F.array().cast(SPANS))).drop("_address", "_blob", "_found")


def redacted(text: Column, found: Column) -> Column:
    """The text with every finding replaced by its kind in brackets; overlapping findings become one.

    Looking up a place in a text takes time in line with its length, so the
    text is first cut at every ``RUN`` findings.
    """

    def filled(run: Column, at: Column) -> Column:

        def fill(part: Column) -> Column:
            def step(state: Column, span: Column) -> Column:
                gap = F.substring(part, state["at"] - at + 1, span["start"] - state["at"])
                mark = F.concat(F.lit("["), span["kind"], F.lit("]"))
                cut = F.struct(F.concat(state["out"], gap, mark).alias("out"), span["end"].alias("at"))
                longer = F.struct(state["out"].alias("out"), F.greatest(state["at"], span["end"]).alias("at"))
                return F.when(span["start"] >= state["at"], cut).otherwise(longer)

            return F.aggregate(run, F.struct(F.lit("").alias("out"), at.alias("at")), step, lambda state: state["out"])

        return _once(F.substring(text, at + 1, F.greatest(at, _last_end(run)) - at), fill)

    def joined(runs: Column) -> Column:
        ends = F.aggregate(runs, F.array(F.lit(0)), lambda so_far, run: F.concat(
            so_far, F.array(F.greatest(F.element_at(so_far, -1), _last_end(run)))))
        return _once(ends, lambda at: F.concat(F.array_join(F.zip_with(runs, F.slice(at, 1, F.size(runs)), filled), ""),
                                               F.substring(text, F.element_at(at, -1) + 1, F.length(text))))

    return F.when(F.size(found) > 0, _once(_runs(found), joined)).otherwise(text)


def _runs(items: Column) -> Column:
    """A non-empty array cut into arrays of ``RUN`` elements."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / RUN).cast("int")),
                       lambda i: F.slice(items, i * RUN + 1, RUN))


def _last_end(spans: Column) -> Column:
    return F.array_max(F.transform(spans, lambda span: span["end"]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, from a first scan with an empty ledger.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the
    spans of these three kinds) and spans (all kinds, kind:start:end).
    """
    docs = narrow(read_table(spark, root, "documents"), "doc_id", "text")
    ledger = saved(scan_unseen(docs), "blob-ledger")
    addressed = docs.select("doc_id", "text")
    found = with_findings(addressed, ledger).select("doc_id", "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
