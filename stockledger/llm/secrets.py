"""Secret scanning over an incremental ledger of text versions.

Every text is addressed by the SHA-256 of its content. A ledger table holds
one row per content and rule version that was ever scanned, with the spans
found. A run scans only pairs the ledger lacks, so copies and texts of earlier
runs cost a hash, and joins the findings back to every document that holds the
content. Changing a rule changes its version and rescans for that rule alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.rows import id_and_text, written, whole_text
from stockledger.plans.storage import read_or_none


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if their ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.kind}:{self.group}:{self.least}:{self.pattern}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
_LEDGER = "blob binary, rule string, starts array<int>, ends array<int>"


def find_spans(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches as code-point ranges, end exclusive."""
    matches = re.compile(rule.pattern, re.ASCII).finditer(text)
    return [m.span() for m in matches if m.end(rule.group) - m.start(rule.group) >= rule.least]


def scan_secrets(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, blob, spans`` for every row of ``docs(doc_id, text)``, bringing the ledger up to date.

    ``blob`` is the text's SHA-256. ``spans`` is an array of ``(start, end, kind)`` by start, then by the order
    of ``rules``; it is empty for clean, empty and null texts. Rows repeated
    with one id keep their number. An interrupted run leaves the ledger as it
    was or with whole rows; the next run scans what is missing.
    """
    spark = docs.sparkSession
    versions = written(id_and_text(docs).select("doc_id", F.unhex(F.sha2("text", 256)).alias("blob")), "blobs")
    # One row per content is scanned: that of its smallest id, any id (here -1) standing for null.
    some_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("at")
    wanted = versions.groupBy("blob").agg(F.min(some_id).alias("at")).withColumn("rule", F.explode(F.array(*[F.lit(r.version) for r in rules])))
    known = read_or_none(spark, ledger_dir)
    if known is not None:
        wanted = wanted.join(known.select("blob", "rule"), ["blob", "rule"], "left_anti")
    unseen = wanted.groupBy("blob", "at").agg(F.collect_set("rule").alias("rules"))

    @F.arrow_udf("array<struct<rule:string,starts:array<int>,ends:array<int>>>")
    def scan(text: pa.Array, todo: pa.Array) -> pa.Array:
        found = []
        for t, names in zip(text.to_pylist(), todo.to_pylist(), strict=True):
            spans = [(r.version, find_spans(t, r)) for r in rules if r.version in names]
            found.append([{"rule": v, "starts": [a for a, _ in s], "ends": [b for _, b in s]} for v, s in spans])
        return pa.array(found, scan_type)

    scan_type = pa.list_(pa.struct([("rule", pa.string()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))]))
    texts = docs.select(some_id, F.unhex(F.sha2(whole_text(), 256)).alias("blob"), whole_text().alias("text"))
    rows = texts.join(unseen, ["blob", "at"]).dropDuplicates(["blob", "at"])
    rows.select("blob", F.explode(scan("text", "rules")).alias("f")).select("blob", "f.*").write.mode("append").parquet(ledger_dir)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.lit(i))])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = (
        spark.read.schema(_LEDGER).parquet(ledger_dir)
        .where(F.col("rule").isin([r.version for r in rules]) & (F.size("starts") > 0))
        .groupBy("blob", order[F.col("rule")].alias("k")).agg(F.first("starts").alias("starts"), F.first("ends").alias("ends"))
        .select("blob", F.expr("transform(arrays_zip(starts, ends), s -> struct(s.starts AS start, k, s.ends AS end))").alias("s"))
        .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("s"))).alias("s"))
        .select("blob", F.transform("s", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), kinds[x["k"]].alias("kind"))).alias("spans"))
    )
    return versions.join(written(found, "blob_findings"), "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int,kind:string>>")).alias("spans")
    )


def redact_secrets(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the spans in ``found`` (from :func:`scan_secrets`) cut out of ``text``; other columns stay."""

    @F.arrow_udf("string")
    def redact(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(text.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)
        return pa.array([t if t is None else redacted(t, list(zip(a, b, strict=True))) for t, a, b in rows], pa.string())

    hits = found.where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("_spans")).withColumnRenamed("blob", "_blob")
    joined = docs.join(hits, F.unhex(F.sha2("text", 256)) == F.col("_blob"), "left")
    clean = redact(F.when(F.col("_blob").isNotNull(), F.col("text")), "_spans.start", "_spans.end")
    return joined.withColumn("text", F.coalesce(clean, "text")).select(docs.columns)


def redacted(text: str, spans: list[tuple[int, int]], mark: str = "[REDACTED]") -> str:
    """``text`` with each run of overlapping or touching spans replaced by ``mark``."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start > at or not out:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]
