"""How quality filters interact: what each removes in every order of applying them.

A document is known by the set of filters it fails. In a given order it goes at
the first step whose filter is in the set. Orders that start alike have
neighbouring ranks in alphabetical order (their Lehmer codes share the first
digits), so a set's documents go at a step in a few intervals of ranks. Counts
are added where an interval starts and taken off where it ends; running sums
over the ranks then give every order at once.
"""

from __future__ import annotations

import string
from itertools import permutations
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from stockledger.llm.rows import whole_text, written

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKS = "#$%&*|"
# In the order of their bits in a set of failed filters: too short, repetitive, loud, odd marks, a copy.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_COUNTS = ("n", "good", "toxic")


def removal_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """``(failed, step, start, end)``: documents failing the set ``failed`` go at ``step`` in orders of rank ``start`` to ``end - 1``."""
    out, n = [], len(filters)
    for step in range(1, n + 1):
        for first in permutations(range(n), step):
            # The rank of the first order that starts so: each Lehmer digit counts the smaller filters still to come.
            start = sum(sum(x < f for x in range(n) if x not in first[:i]) * factorial(n - 1 - i) for i, f in enumerate(first))
            earlier = sum(1 << f for f in first[:-1])
            out += [(failed, step, start, start + factorial(n - step)) for failed in range(1 << n) if failed >> first[-1] & 1 and not failed & earlier]
    return out


@F.arrow_udf(IntegerType())
def failed_alone(text: pa.Array) -> pa.Array:
    """The set of filters that a text fails by itself, as bits; being a copy is not known here."""
    out = []
    for t, chars in zip(text.cast(pa.binary()), pc.utf8_length(text).to_pylist(), strict=True):
        t = t.as_py()
        words = t.split()  # of bytes: at ASCII white space alone
        capitals = len(t) - len(t.translate(None, string.ascii_uppercase.encode()))
        fails = (
            len(words) < MIN_WORDS,
            100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
            100 * capitals > MAX_CAPITALS_PERCENT * chars,
            len(t.translate(None, MARKS.encode())) < len(t),
        )
        out.append(sum(f << i for i, f in enumerate(fails)))
    return pa.array(out, pa.int32())


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents of each source by the set of filters they fail.

    A text is a copy if a smaller ``doc_id`` has the same; of rows with the
    smallest id one is not. Copies are counted before they meet, so a text
    that a third of all rows share is no large group anywhere.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = docs.select("doc_id", part.alias("part"), failed_alone(whole_text()).alias("failed"), F.unhex(F.sha2(whole_text(), 256)).alias("content"))
    kind = ["part", "failed", "good", "toxic"]
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = written(rows.groupBy("content", *kind).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")), "equal_texts")
    first = alike.groupBy("content").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    as_copy = F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed")
    signed = (
        alike.select("part", as_copy, "good", "toxic", "n")
        .union(first.select("part", as_copy, "good", "toxic", F.lit(-1)))
        .union(first.select(*kind, F.lit(1)))
    )
    return signed.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_filters(sets: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of every filter at every step of every order, for ``sets`` as :func:`failed_sets` returns them.

    One row per ``part, filter_order, step``: documents ``kept`` after the
    step and ``removed`` by it, ``redundant`` ones that its filter would remove
    had they not gone before, ``unique_fails`` that fail no other filter, good
    and toxic ones lost, and ``shapley``, what the filter removes over all
    orders. An empty table gives no rows.
    """
    spark, orders = sets.sparkSession, ["".join(p) for p in permutations(filters)]
    intervals = F.broadcast(spark.createDataFrame(removal_intervals(filters), "failed int, step int, start int, end int"))
    ends = [F.struct(F.col(at).alias("rank"), *[(sign * F.col(c)).alias(c) for c in _COUNTS]) for at, sign in (("start", 1), ("end", -1))]
    changes = sets.join(intervals, "failed").select("part", "step", F.inline(F.array(*ends)))
    steps, ranks = (F.explode(F.sequence(F.lit(a), F.lit(b))) for a, b in ((1, len(filters)), (0, len(orders) - 1)))
    every = sets.select("part").distinct().select("part", steps.alias("step")).select("*", ranks.alias("rank"), *[F.lit(0).alias(c) for c in _COUNTS])
    changes = changes.union(every).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    removed = changes.select("part", "step", "rank", *[F.sum(c).over(so_far).alias(c) for c in _COUNTS]).where(F.col("rank") < len(orders))

    def documents(chosen: Column) -> Column:
        return F.sum(F.when(chosen, F.col("n")).otherwise(0))

    bits = [F.lit(1 << i) for i in range(len(filters))]
    totals = sets.groupBy("part").agg(
        F.sum("n").alias("docs"),
        F.array(*[documents(F.col("failed").bitwiseAND(b) > 0) for b in bits]).alias("fails"),
        F.array(*[documents(F.col("failed") == b) for b in bits]).alias("only"),
    )
    order = F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1)
    rows = removed.join(totals, "part").withColumn("filter_order", order).withColumn("filter", F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))))
    earlier = Window.partitionBy("part", "rank").orderBy("step")
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("docs") - F.sum("n").over(earlier)).alias("kept"),
        F.col("n").alias("removed"),
        (F.element_at("fails", F.col("filter")) - F.col("n")).alias("redundant"),
        F.element_at("only", F.col("filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
