"""Credentials in texts: known shapes, and strings that are too random to be words.

Three patterns catch assignments, access keys and long hexadecimal strings. Besides
these, every long run of key characters is read through a sliding window. The window
keeps one count for each character; a step changes two counts, which gives the new
Shannon entropy without counting again. Where it reaches the bound of the window's
character class, the stretch that such windows cover is a finding. Parts of a run that an allow-list
pattern explains count as zeros, so that they neither are findings nor hide one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_table, text_or_empty

#: Kind, pattern, and the group that must have at least so many characters. Only ASCII letters ignore case.
KNOWN = [
    ("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
#: Windows of a run that are read in one go, and numbers that are summed in one.
STRETCH = 2048
BLOCK = 64
CANDIDATE = r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW
#: Character class of a window, tried in order, and the bits a character from which it counts as random.
CLASSES = [("0-9", 3.1), ("0-9A-Fa-f", 3.2), ("0-9a-z", 3.7), ("0-9A-Z", 3.7)]
MIXED_BITS = 3.9
#: Parts of runs that may look random but are harmless: UUIDs, and words or keys with a placeholder in them.
ALLOWED = (r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])"
           r"|[A-Za-z0-9]*(?i:abcdefgh|01234567|example|placeholder|changeme)[A-Za-z0-9]*)")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often `use` needs it."""
    return F.transform(F.array(value), use)[0]


def totals_before(numbers: Column) -> Column:
    """For each number the sum of all before it.

    Gathering results in a fold copies them at every step. Sums of blocks keep long arrays cheap.
    """
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, n: a + n)

    def by_block(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        sums = F.transform(starts, lambda at: total(F.slice(numbers, at, BLOCK)))
        return bound(sums, lambda sums: F.flatten(F.transform(starts, lambda at, block: bound(
            total(F.slice(sums, F.lit(1), block)), lambda base: F.transform(
                F.slice(numbers, at, BLOCK), lambda n, i: base + total(F.slice(numbers, at, i)))))))

    return bound(numbers, by_block)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost, non-overlapping matches as (start, end, value), in code points; value is `group`'s text."""
    found = F.transform(
        F.arrays_zip(F.split(text, pattern).alias("before"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")),
        lambda m: F.struct(F.char_length(m["before"]).alias("gap"), F.char_length(m["all"]).alias("size"), m["value"].alias("value")))

    def spot(m: Column, before: Column) -> Column:
        start = before + m["gap"]
        return F.struct(start.alias("start"), (start + m["size"]).alias("end"), m["value"].alias("value"))

    # The text after the last match has no match of its own.
    every = bound(found, lambda found: F.filter(
        F.zip_with(found, totals_before(F.transform(found, lambda m: m["gap"] + F.coalesce(m["size"], F.lit(0)))), spot),
        lambda m: m["end"].isNotNull()))
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def random_extents(run: Column) -> Column:
    """(first, last) of each part of `run` covered by windows that are random for their class."""
    starts = F.sequence(F.lit(0), F.greatest(F.char_length(run) - WINDOW, F.lit(0)), F.lit(STRETCH))
    found = F.flatten(F.transform(starts, lambda at: F.transform(
        stretch_extents(F.substring(run, at + 1, F.lit(STRETCH + WINDOW - 1))),
        lambda e: F.struct((at + e["first"]).alias("first"), (at + e["last"]).alias("last")))))

    def joined(found: Column) -> Column:
        """Parts that touch across the end of a stretch are one."""
        begins = F.filter(found, lambda e, i: (i == 0) | (e["first"] > F.get(found, i - 1)["last"]))
        ends = F.filter(found, lambda e, i: (i == F.size(found) - 1) | (F.get(found, i + 1)["first"] > e["last"]))
        return F.zip_with(begins, ends, lambda b, e: F.struct(b["first"].alias("first"), e["last"].alias("last")))

    return bound(found, joined)


def stretch_extents(run: Column) -> Column:
    """random_extents of a short run, in one fold."""
    cost = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)])
    codes = F.transform(F.split(run, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    # The character that enters the window beside the one that leaves it.
    left = F.slice(F.concat(F.array_repeat(F.lit(-1), WINDOW), codes), F.lit(1), F.char_length(run))
    pairs = F.transform(F.arrays_zip(codes.alias("new"), left.alias("old")), lambda p, i: F.struct(
        p["new"].alias("new"), p["old"].alias("old"), i.alias("i")))

    inside = [F.array(*[F.lit(re.match(f"[{members}]", c) is not None) for c in ALPHABET]) for members, _ in CLASSES]

    def extent(state: Column) -> Column:
        return F.struct(state["first"].alias("first"), state["last"].alias("last"))

    def slide(state: Column, p: Column) -> Column:
        more, less = F.get(state["counts"], p["new"]), F.get(state["counts"], p["old"])
        same = p["new"] == p["old"]
        change = F.get(cost, more + 1) - F.get(cost, more) + F.when(
            p["old"] >= 0, F.get(cost, less - 1) - F.get(cost, less)).otherwise(0.0)
        total = state["total"] + F.when(same, 0.0).otherwise(change)
        # A window is of a class if the last character outside it lies before the window.
        others = [F.when(F.get(members, p["new"]), state[f"other_{k}"]).otherwise(p["i"]) for k, members in enumerate(inside)]
        bound = F.lit(MIXED_BITS)
        for other, (_, bits) in reversed(list(zip(others, CLASSES))):
            bound = F.when(other <= p["i"] - WINDOW, F.lit(bits)).otherwise(bound)
        hot = (p["i"] >= WINDOW - 1) & (math.log2(WINDOW) - total / WINDOW >= bound)
        counts = F.when(same, state["counts"]).otherwise(F.transform(
            state["counts"], lambda n, k: n + (k == p["new"]).cast("int") - (k == p["old"]).cast("int")))
        begin = p["i"] - WINDOW + 1
        apart = hot & (begin > state["last"])
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(apart, F.concat(state["extents"], F.array(extent(state)))).otherwise(state["extents"]).alias("extents"),
                        F.when(hot & (state["first"].isNull() | apart), begin).otherwise(state["first"]).alias("first"),
                        F.when(hot, p["i"] + 1).otherwise(state["last"]).alias("last"),
                        *[other.alias(f"other_{k}") for k, other in enumerate(others)])

    nothing = F.lit(None).cast("int")
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     F.array().cast("array<struct<first:int,last:int>>").alias("extents"), nothing.alias("first"), nothing.alias("last"),
                     *[F.lit(-WINDOW).alias(f"other_{k}") for k in range(len(CLASSES))])
    return F.aggregate(pairs, start, slide, lambda s: F.when(
        s["first"].isNull(), s["extents"]).otherwise(F.concat(s["extents"], F.array(extent(s)))))


def without_allowed(run: Column) -> Column:
    """`run` with zeros, which are in every class, in place of its allowed parts."""
    parts = F.arrays_zip(F.split(run, ALLOWED).alias("before"), F.regexp_extract_all(run, F.lit(ALLOWED), F.lit(0)).alias("all"))
    return F.when(run.rlike(ALLOWED), F.array_join(F.transform(parts, lambda p: F.concat(
        p["before"], F.repeat(F.lit("0"), F.coalesce(F.char_length(p["all"]), F.lit(0))))), "")).otherwise(run)


def random_runs(text: Column) -> Column:
    """(start, end, value) of every part of the text that is random for its character class."""
    return F.flatten(F.transform(matches(text, CANDIDATE), lambda m: F.transform(
        random_extents(without_allowed(m["value"])), lambda e: F.struct(
            (m["start"] + e["first"]).alias("start"), (m["start"] + e["last"]).alias("end"),
            F.substring(m["value"], e["first"] + 1, e["last"] - e["first"]).alias("value")))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with `secrets`: kind, start, end and value of each finding, by start and kind.

    Positions are code points, end exclusive. Kinds are those of KNOWN, then
    "entropy", which may cover the same place as a known kind. Null texts count as
    empty; a row without findings has an empty array. A column named secrets is replaced.
    """
    text = text_or_empty()

    def marked(found: Column, kind: str, order: int, least: int = 0) -> Column:
        long = F.filter(found, lambda m: F.char_length(m["value"]) >= least)
        return F.transform(long, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"),
            F.lit(kind).alias("kind"), m["value"].alias("value")))

    every = F.concat(*[marked(matches(text, pattern, group), kind, order, least)
                       for order, (kind, pattern, group, least) in enumerate(KNOWN)],
                     marked(random_runs(text), "entropy", len(KNOWN)))
    return docs.withColumn("secrets", F.transform(F.array_sort(every), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))))


def span_list(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of each known kind, a digest of their places, and the places of all findings; one row for each row."""
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind))

    return found.select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind, *_ in KNOWN],
        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for credentials."""
    return secret_report(read_table(spark, folder, "documents"))
