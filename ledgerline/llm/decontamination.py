"""Finding and removing benchmark text in documents with a generalised suffix automaton.

The automaton accepts every run of words of every test item. Documents stream
through it word by word; its state and the current match length say at each
word how many of the last words stand together in some item. Stretches of a
document whose words don't all occur in the items at all, or that are too short
for a match, are skipped with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from ledgerline.llm.text_arrays import U64, find_words, text_chunks
from ledgerline.sources.shared import stored

# Letters of any alphabet and digits: ASCII digits and letters, and every byte of other characters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# Item words per automaton. Larger item sets are held in several automata, sent one by one.
AUTOMATON_WORDS = 500_000


class SuffixAutomaton:
    """Generalised suffix automaton over sequences of word numbers.

    ``matched`` lists, by state, the items to report there: the items that
    hold a window of ``window`` words, and the shorter items with their length.
    """

    def __init__(self, items: dict, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends: list[tuple[int, object, int]] = []
        for item, words in items.items():
            last = 0
            for word in words:
                last = self._extend(last, word)
                ends.append((last, item, len(words)))
        self._collect(ends, {item: len(words) for item, words in items.items()})

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the strings of ``target`` that are at most one word longer than ``state``'s."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _collect(self, ends, sizes) -> None:
        windows: list[set] = [set() for _ in self.next]
        short: list[set] = [set() for _ in self.next]
        at: dict = {}
        for state, item, size in ends:
            at[item] = at.get(item, 0) + 1
            if size >= self.window:
                if at[item] >= self.window:
                    while self.length[self.link[state]] >= self.window:
                        state = self.link[state]
                    windows[state].add(item)
            elif at[item] == size:
                short[state].add((size, item))
        # A state's match also ends with the strings of the states it links to.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            short[state] |= short[self.link[state]]
        self.windows = [frozenset(x) for x in windows]
        self.short = [tuple(x) for x in short]
        self.shortest = min([self.window, *(s for s in sizes.values() if s)])

    def stream(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Spans (first, end) of words inside any occurrence of a window, and the items they come from."""
        following, link, length, window = self.next, self.link, self.length, self.window
        state = size = 0
        spans, items = [], set()
        for place, word in enumerate(words, 1):
            while word not in following[state] and state:
                state = link[state]
                size = length[state]
            state = following[state].get(word, 0)
            size = size + 1 if state else 0
            if size >= window:
                top = state
                while length[link[top]] >= window:
                    top = link[top]
                items |= self.windows[top]
                spans.append((place - window, place))
            for short, item in self.short[state]:
                if short <= size:
                    items.add(item)
                    spans.append((place - short, place))
        return spans, items


class ItemMatcher:
    """An automaton together with the vocabulary that numbers its words."""

    def __init__(self, items: dict[object, np.ndarray], window: int):
        self.vocabulary = np.unique(np.concatenate(list(items.values()))) if items else np.zeros(0, U64)
        self.automaton = SuffixAutomaton({k: np.searchsorted(self.vocabulary, v).tolist() for k, v in items.items()}, window)

    def match(self, hashes: np.ndarray, bounds: np.ndarray, hit: np.ndarray) -> dict[int, set]:
        """Marks words inside windows in ``hit``; returns the items found by text."""
        found: dict[int, set] = {}
        if not len(self.vocabulary) or not len(hashes):
            return found
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        cut = np.zeros(len(hashes) + 1, bool)
        cut[bounds] = True
        first = np.flatnonzero(known & (np.r_[True, ~known[:-1]] | cut[:-1]))
        end = np.flatnonzero(known & (np.r_[~known[1:], True] | cut[1:])) + 1
        long = end - first >= self.automaton.shortest
        texts = np.searchsorted(bounds, first[long], "right") - 1
        for text, a, b in zip(texts.tolist(), first[long].tolist(), end[long].tolist(), strict=True):
            spans, items = self.automaton.stream(number[a:b].tolist())
            for x, y in spans:
                hit[a + x : a + y] = True
            if items:
                found.setdefault(text, set()).update(items)
        return found


def _item_blocks(items: DataFrame, window: int) -> Iterator[ItemMatcher]:
    """Matchers over runs of items of bounded size, read from the cluster piece by piece."""
    block: dict[object, np.ndarray] = {}
    size = 0
    for row in items.toLocalIterator():
        words = find_words(next(text_chunks(pa.array([row["text"]], pa.string()))), WORD_BYTES, lower=True)
        if len(words.hashes):
            key = row["item"] if row["item"] not in block else (row["item"], len(block))
            block[key] = words.hashes
            size += len(words.hashes)
        if size > AUTOMATON_WORDS:
            yield ItemMatcher(block, window)
            block, size = {}, 0
    yield ItemMatcher(block, window)


def _match(matcher):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = matcher.value
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                words = find_words(texts, WORD_BYTES, lower=True)
                hit = np.zeros(len(words.start), bool)
                found = items.match(words.hashes, words.bounds, hit)
                edge = np.diff(np.r_[0, hit.view(np.int8), 0])
                owner = words.owner()
                spans: list[list[dict]] = [[] for _ in range(len(texts))]
                for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist(), strict=True):
                    while a < b:
                        text = int(owner[a])
                        stop = min(b, int(words.bounds[text + 1]))
                        base = int(words.bounds[text])
                        spans[text].append({"first": a - base, "end": stop - base, "from_byte": int(words.start[a] - texts.offsets[text]), "to_byte": int(words.end[stop - 1] - texts.offsets[text])})
                        a = stop
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array(np.diff(words.bounds), pa.int64()),
                        pa.array([sorted({str(i[0] if isinstance(i, tuple) else i) for i in found.get(t, ())}) for t in range(len(texts))], pa.list_(pa.string())),
                        pa.array(spans, pa.list_(_SPAN)),
                    ],
                    names=["id", "n_words", "items", "spans"],
                )

    return run


_SPAN = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("from_byte", pa.int64()), ("to_byte", pa.int64())])
_FOUND = "n_words long, items array<string>, spans array<struct<first:long,end:long,from_byte:long,to_byte:long>>"


def _matchers(items: DataFrame, window: int) -> list[Broadcast]:
    """Matchers for rows (item, text), sent to the executors."""
    return [items.sparkSession.sparkContext.broadcast(m) for m in _item_blocks(items, window)]


def _matches(rows: DataFrame, matchers: list[Broadcast]) -> DataFrame:
    """Rows (id, n_words, items, spans), one for each of ``rows`` (id, text); ``id`` is any value and may repeat or be null."""
    if len(matchers) == 1:
        return rows.mapInArrow(_match(matchers[0]), _match_schema(rows.schema["id"].dataType))
    numbered = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    texts = numbered.select(F.col("row").alias("id"), "text")
    merged = _merged([texts.mapInArrow(_match(m), _match_schema(LongType())) for m in matchers])
    return merged.withColumnRenamed("id", "row").join(numbered.select("row", "id"), "row").select("id", "n_words", "items", "spans")


def _match_schema(id_type: DataType) -> StructType:
    return StructType([StructField("id", id_type), *StructType.fromDDL(_FOUND)])


def _words_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def match_benchmark(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """Where documents hold benchmark text.

    A window is a run of ``window`` words of an item; an item with fewer words
    is one window. Words are letters and digits of any alphabet, A-Z
    lower-cased. Returns per row of ``docs``: ``id_col``, ``n_words``, ``items``
    (ids of items with windows in the text, as sorted strings), ``spans`` (runs
    of words inside windows: word numbers and UTF-8 byte offsets) and ``n_hit``
    (words in spans). A null text has no words; null or empty items match
    nothing; other columns are ignored.

    Items beyond ``AUTOMATON_WORDS`` words make further automata, each of
    bounded size. The documents are then stored with a row number and read once
    for each; matches are put together by that number.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    return _matches(rows, _matchers(texts, window)).select(F.col("id").alias(id_col), "n_words", "items", "spans", _words_hit().alias("n_hit"))


def _merged(found: list[DataFrame]) -> DataFrame:
    """One row per id, which is a row number here, from the matches of several automata: overlapping spans become one."""
    together = found[0]
    for other in found[1:]:
        together = together.unionByName(other)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    empty = F.lit([]).cast("array<struct<first:bigint,end:bigint,from_byte:bigint,to_byte:bigint>>")

    def add(kept, s):
        last = F.element_at(kept, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], s["end"]).alias("end"), last["from_byte"].alias("from_byte"), F.greatest(last["to_byte"], s["to_byte"]).alias("to_byte"))
        return F.when((F.size(kept) > 0) & (F.try_element_at(kept, F.lit(-1))["end"] >= s["first"]), F.concat(F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(kept, F.array(s)))

    grouped = together.groupBy("id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), spans.alias("found"))
    return grouped.select("id", "n_words", "items", F.aggregate("found", empty, add).alias("spans"))


def is_contaminated(n_hit, n_words, percent: int = 5):
    """Whether hit words make up ``percent`` % of a text's words or more."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the bytes of ``spans``, which are in order and don't overlap."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["to_byte"])
    ends = F.concat(spans["from_byte"], F.array(F.octet_length(text).cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return F.array_join(kept, "")


def remove_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """``docs`` without contaminated documents, and the others without the benchmark text they hold.

    What ``match_benchmark`` calls a span is cut out: ``window`` words of an
    item or more in a row, or a whole shorter item. Where a cut joins words to
    another such span, that goes too, so none is left. Rows without spans stay
    as they are. In the others only the text changes, and ``length_col``, if
    given, becomes its number of characters. Ids aren't used.
    """
    matchers = _matchers(items.select(F.col("item_id").alias("item"), "text"), window)
    clean, rest = None, docs
    while True:
        found = _matches(rest.select(F.struct(*docs.columns).alias("id"), F.col(text_col).alias("text")), matchers)
        if clean is None:
            found = found.where(~is_contaminated(_words_hit(), F.col("n_words"), percent))
        cut = F.size("spans") > 0
        text = F.when(cut, without_spans(F.col("id")[text_col], F.col("spans"))).otherwise(F.col("id")[text_col])
        changed = {text_col: text} | ({length_col: F.when(cut, F.length(text)).otherwise(F.col("id")[length_col]).cast(docs.schema[length_col].dataType)} if length_col else {})
        checked = stored(found.select(*(changed.get(c, F.col("id")[c]).alias(c) for c in docs.columns), cut.alias("was cut")), "benchmark-text-removed")
        done = checked.where(~F.col("was cut")).select(*docs.columns)
        clean = done if clean is None else clean.unionByName(done)
        rest = checked.where("`was cut`").select(*docs.columns)
        if rest.isEmpty():
            return clean
