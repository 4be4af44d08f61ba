"""Secrets in text: credentials by pattern, and random-looking strings by entropy.

Everything is an expression on the text column, so a scan is one pass without a
shuffle. Positions count characters, and ends are exclusive.

Random strings are found by the Shannon entropy of a window that slides over
each candidate string. The window keeps a count per character of its class;
moving it by one character changes two counts, and with them the entropy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Pattern:
    """A kind of secret: what to search for, and the least length of the match or of the group that holds the value."""

    kind: str
    find: str
    least: int
    group: int = 0


PATTERNS = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Pattern("access", r"AKIA[A-Z0-9]+", 20),
    # A run of 24 digits is found as such: shorter runs need no judging.
    Pattern("hex", r"[0-9a-f]{24,}", 24),
)


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings over one alphabet, and the entropy in bits a character from which a window counts as random."""

    candidate: str
    alphabet: str
    window: int
    bits: float


_ALONE = r"(?<![0-9A-Za-z+/_=-])"
CLASSES = (
    CharacterClass(_ALONE + r"(?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{24,}(?![0-9A-Za-z+/_=-])", "0123456789ABCDEF", 24, 3.0),
    CharacterClass(
        _ALONE + r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9A-Z+/_=-]*[a-z])(?=[0-9a-z+/_=-]*[A-Z])[0-9A-Za-z+/_=-]{24,}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-",
        24,
        3.9,
    ),
)
# Letters of one case with digits, beyond hexadecimal ones. They may follow or precede "=", as in assignments and padding.
_APART, _END = r"(?<![0-9A-Za-z+/_-])", r"(?![0-9A-Za-z+/_-])"
ONE_CASE = (
    CharacterClass(_APART + r"(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{24,}" + _END, "abcdefghijklmnopqrstuvwxyz0123456789", 24, 3.7),
    CharacterClass(_APART + r"(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[0-9A-Z]{24,}" + _END, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 24, 3.6),
)
# Strings that look random but are no secrets: UUIDs, counting digits, keys named as examples, and paths that
# consist of words and numbers alone, so that no letter follows a digit.
ALLOWED = r"(?i)^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$|example|^(?!.*[0-9+=][a-z]).*([a-z]+[/_-]){3}|0123456789"

_MATCHES = "array<struct<start:int,match:string>>"


def located(text: Column, pattern: str) -> Column:
    """Every leftmost, non-overlapping match with the number of characters before it: a text is gaps and matches in turn."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    none = F.array().cast(_MATCHES)

    def add(state: Column, piece: Column) -> Column:
        at = state["at"] + piece["gap"]
        return F.struct((at + F.length(piece["match"])).alias("at"), F.concat(state["matches"], F.array(F.struct(at.alias("start"), piece["match"].alias("match")))).alias("matches"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("matches")), add, lambda s: s["matches"])
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(none)


def _span(start: Column, end: Column, rank: int, kind: str) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"), F.lit(kind).alias("kind"))


def pattern_spans(text: Column, rank: int) -> Column:
    """Matches of one pattern. They are judged after they are found, so a failing match still takes up its characters."""
    p = PATTERNS[rank]
    kept = F.filter(located(text, p.find), lambda m: F.length(F.regexp_extract(m["match"], p.find, p.group)) >= p.least)
    return F.transform(kept, lambda m: _span(m["start"], m["start"] + F.length(m["match"]), rank, p.kind))


def _weight(count: Column) -> Column:
    """count * log2(count), the part of one character in a window's entropy."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def random_part(string: Column, kind: CharacterClass) -> Column:
    """(first, end) from the first to the last window with enough entropy; nulls if there is none."""
    window, size = kind.window, len(kind.alphabet)
    places = F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(kind.alphabet)))
    head = F.slice(places, 1, window)
    counts = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda c: F.size(F.filter(head, lambda x: x == c)))
    total = F.aggregate(counts, F.lit(0.0), lambda t, c: t + _weight(c))
    # Entropy is log2(window) - total / window.
    most = F.lit((math.log2(window) - kind.bits) * window)
    none = F.lit(None).cast("int")
    start = F.struct(places.alias("places"), counts.alias("counts"), total.alias("total"), F.when(total <= most, 0).otherwise(none).alias("first"), F.when(total <= most, window).otherwise(none).alias("end"))

    def move(state: Column, i: Column) -> Column:
        comes, goes = F.get(state["places"], i + window - 1), F.get(state["places"], i - 1)
        more, less = F.get(state["counts"], comes - 1), F.get(state["counts"], goes - 1)
        changed = state["total"] + _weight(more + 1) - _weight(more) + _weight(less - 1) - _weight(less)
        total = F.when(comes == goes, state["total"]).otherwise(changed)
        counts = F.transform(state["counts"], lambda n, k: n + (k == comes - 1).cast("int") - (k == goes - 1).cast("int"))
        return F.struct(
            state["places"].alias("places"),
            counts.alias("counts"),
            total.alias("total"),
            F.when(total <= most, F.coalesce(state["first"], i)).otherwise(state["first"]).alias("first"),
            F.when(total <= most, i + window).otherwise(state["end"]).alias("end"),
        )

    moves = F.length(string) - window
    steps = F.when(moves > 0, F.sequence(F.lit(1), F.greatest(moves, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, start, move, lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end")))


def random_spans(text: Column, kind: CharacterClass, rank: int) -> Column:
    """Random-looking parts of candidate strings that aren't on the allow-list."""
    candidates = F.filter(located(text, kind.candidate), lambda m: ~F.regexp_like(m["match"], F.lit(ALLOWED)))
    parts = F.transform(candidates, lambda m: F.struct(m["start"].alias("start"), random_part(m["match"], kind).alias("part")))
    found = F.filter(parts, lambda p: p["part"]["first"].isNotNull())
    return F.transform(found, lambda p: _span(p["start"] + p["part"]["first"], p["start"] + p["part"]["end"], rank, "random"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every text: a row (``id_col``, ``base``, ``spans``) per row of ``docs``.

    ``base`` holds the matches of ``PATTERNS`` and ``spans`` also the random
    strings that don't overlap one of these; both are arrays of (start, rank,
    end, kind), in order of start and then of pattern. A null text counts as
    empty and has no spans. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.array_sort(F.concat(*(pattern_spans(F.col("text"), rank) for rank in range(len(PATTERNS)))))
    more, one_case = (F.concat(*(random_spans(F.col("text"), kind, len(PATTERNS)) for kind in kinds)) for kinds in (CLASSES, ONE_CASE))
    found = docs.select(F.col(id_col), text.alias("text")).select(id_col, base.alias("base"), more.alias("more"), one_case.alias("one_case"))
    found = found.withColumn("spans", F.concat("base", _apart("more", "base")))
    return found.select(id_col, "base", F.array_sort(F.concat("spans", _apart("one_case", "spans"))).alias("spans"))


def _apart(spans: str, others: str) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda m: ~F.exists(others, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
