"""Removing word passages that already occur earlier in the corpus, with an FM-index per shard.

A passage counts from ``window`` words on. Passages are dealt to shards by
content: from every window's short word runs the one with the smallest hash is
its anchor, so equal windows have equal anchors wherever they stand. Anchors
that occur once can't belong to a repeated window. The text around the others
goes to the anchor's shard, where it is indexed and streamed through backward
search; the search gives, window by window, how often it occurs and where first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.few_ids import join_few
from ledgerline.llm.text_arrays import U64, Texts, Words, find_words, least_in_window, rolling_hashes, span_hashes, text_chunks
from ledgerline.sources.shared import stored

# Words per anchor.
ANCHOR = 8
# Anchors of documents per shard; the text around one has some 30 words.
SHARD_ANCHORS = 20_000


class WaveletMatrix:
    """Symbol counts over prefixes of a sequence: a bit vector per bit of the symbols, each with a rank directory."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        rest = symbols
        for shift in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (rest >> shift & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]
            self.levels.append((shift, packed, before, int(len(bits) - bits.sum())))
            rest = np.concatenate([rest[~bits], rest[bits]])
        self.first = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            word = places >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((U64(1) << (places & 63).astype(U64)) - U64(1)))
            places = np.where(symbols >> shift & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._descend(symbols, places) - self.first[symbols]


class FMIndex:
    """Index of a sequence for patterns of up to ``depth`` symbols; equal runs of that length are listed in text order."""

    def __init__(self, symbols: np.ndarray, size: int, depth: int):
        order = symbols.astype(np.int64)
        ranks, width = {1: order}, 1
        while width < depth:
            step = min(width, depth - width)
            # Widths are powers of two until the last one, whose second half is the widest that still fits.
            half = max(w for w in ranks if w <= step)
            second = np.r_[ranks[half][width:], np.full(min(width, len(order)), -1)][: len(order)]
            order = np.unique(ranks[width] * (int(ranks[half].max()) + 2) + second + 1, return_inverse=True)[1]
            width += half
            ranks[width] = order
        self.places = np.argsort(order, kind="stable")
        self.starts = np.r_[0, np.cumsum(np.bincount(symbols, minlength=size))]
        self.matrix = WaveletMatrix(symbols[self.places - 1], size)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the ranges of the patterns with one more symbol in front."""
        base = self.starts[symbols]
        return base + self.matrix.rank(symbols, low), base + self.matrix.rank(symbols, high)


def repeated_windows(sequence: np.ndarray, size: int, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the windows beginning at ``starts``, those that occur more than once, and where each occurs first.

    Symbol 0 separates texts. A window is dropped as soon as the part matched so
    far occurs only once.
    """
    index = FMIndex(sequence, size, window)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(sequence), np.int64)
    for back in reversed(range(window)):
        low, high = index.extend(sequence[starts + back], low, high)
        again = high - low > 1
        starts, low, high = starts[again], low[again], high[again]
    return starts, index.places[low]


def anchored_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: (anchor hash, first word, end word), for all texts."""
    grams = rolling_hashes(words.hashes, ANCHOR)
    if len(words.hashes) < window:
        none = np.zeros(0, np.int64)
        return none.astype(U64), none, none
    keys = (grams >> U64(32) << U64(32)) | (U64(0xFFFFFFFF) - np.arange(len(grams), dtype=U64))
    place = (U64(0xFFFFFFFF) - (least_in_window(keys, window - ANCHOR + 1) & U64(0xFFFFFFFF))).astype(np.int64)
    owner = words.owner()
    inside = np.flatnonzero(owner[: len(place)] == owner[window - 1 :])
    place = place[inside]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(inside) > 1)]) if len(place) else np.zeros(0, np.int64)
    last = np.r_[new[1:], len(place)] - 1
    return grams[place[new]], inside[new], inside[last] + window


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                words = find_words(texts)
                anchors, first, _ = anchored_runs(words, window)
                cut = np.searchsorted(first, words.bounds)
                keys, twice = [], []
                for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
                    distinct, count = np.unique(anchors[a:b], return_counts=True)
                    keys.append(distinct.view(np.int64))
                    twice.append(distinct[count > 1].view(np.int64))
                kept = [hashlib.sha256(b" ".join(texts.data[a:b].tobytes().split())).hexdigest() for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(np.diff(words.bounds), pa.int64()), pa.array(kept), pa.array(keys, pa.list_(pa.int64())), pa.array(twice, pa.list_(pa.int64()))],
                    names=["id", "n_words", "whole_sha256", "anchors", "twice"],
                )

    return run


def _later_copies(content: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which passages have the same content as an earlier one of these."""
    order = np.lexsort((place, ids, content))
    new = np.r_[True, content[order][1:] != content[order][:-1]][: len(order)]
    earliest = order[new][np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = (ids[order] != ids[earliest]) | (place[order] != place[earliest])
    return later


def _passages(window: int):
    """Passages around the wanted anchors; copies of an earlier passage in the same chunk are settled here and carry no text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                words = find_words(texts)
                anchors, first, end = anchored_runs(words, window)
                owner = np.searchsorted(words.bounds, first, "right") - 1
                cut = np.searchsorted(first, words.bounds)
                wanted = np.concatenate([np.isin(anchors[a:b].view(np.int64), batch.column(2)[texts.first_row + i].values.to_numpy()) for i, (a, b) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True))])
                anchors, first, end, owner = anchors[wanted], first[wanted], end[wanted], owner[wanted]
                ids, place = batch.column(0).slice(texts.first_row, len(texts)).to_numpy()[owner], first - words.bounds[owner]
                repeat = _later_copies(span_hashes(words.hashes, first, end), ids, place)
                spans = zip(words.start[first].tolist(), words.end[end - 1].tolist(), repeat.tolist(), strict=True)
                text = [None if known else texts.data[a:b].tobytes().decode() for a, b, known in spans]
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(ids, pa.int64()), pa.array(place, pa.int64()), pa.array(place + end - first, pa.int64()), pa.array(text, pa.string())], names=["anchor", "id", "first", "end", "text"])

    return run


_SPANS = pa.schema([("id", pa.int64()), ("first", pa.int64()), ("end", pa.int64())])


def _search(window: int):
    def run(group: pa.Table) -> pa.Table:
        settled = group.filter(pc.is_null(group["text"])).select(_SPANS.names).cast(_SPANS)
        group = group.filter(pc.is_valid(group["text"])).select(["id", "first", "text"]).sort_by([("id", "ascending"), ("first", "ascending")])
        if not len(group):
            return settled
        ids, firsts = group["id"].to_numpy(), group["first"].to_numpy()
        # A passage that equals an earlier one as a whole needs no search; only different ones are indexed.
        texts = group["text"].combine_chunks().dictionary_encode()
        code = texts.indices.to_numpy()
        earliest_row = np.unique(code, return_index=True)[1]
        parts = [(p.hashes, np.diff(p.bounds)) for t in text_chunks(texts.dictionary) for p in [find_words(t)]]
        hashes, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
        whole = np.flatnonzero(earliest_row[code] != np.arange(len(code)))
        before = earliest_row[code[whole]]
        whole = whole[(ids[whole] != ids[before]) | (firsts[whole] != firsts[before])]

        ends = np.cumsum(lengths)
        # Dictionary entries are numbered by first occurrence, so passages stay in order of id and place.
        ids_of, firsts_of = ids[earliest_row], firsts[earliest_row]
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        begin = np.r_[0, (ends + np.arange(1, len(ends) + 1))[:-1]]
        sequence = np.zeros(int(ends[-1]) + len(ends), np.int64)
        sequence[np.arange(len(numbers)) + np.repeat(np.arange(len(lengths)), lengths)] = numbers + 1
        windows = lengths - window + 1
        starts = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(begin, windows)
        found, earliest = repeated_windows(sequence, len(vocabulary) + 1, starts, window)
        passage = lambda place: np.searchsorted(begin, place, "right") - 1
        own, other = passage(found), passage(earliest)
        at, there = firsts_of[own] + found - begin[own], firsts_of[other] + earliest - begin[other]
        later = (ids_of[own] != ids_of[other]) | (at != there)
        order = np.lexsort((at[later], ids_of[own][later]))
        doc, at = ids_of[own][later][order], at[later][order]
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (np.diff(at) > 1)]) if len(at) else np.zeros(0, np.int64)
        last = np.r_[new[1:], len(at)].astype(np.int64)[: len(new)] - 1
        found = pa.Table.from_arrays(
            [
                pa.array(np.r_[doc[new], ids[whole]]),
                pa.array(np.r_[at[new], firsts[whole]]),
                pa.array(np.r_[at[last] + window, firsts[whole] + lengths[code[whole]]]),
            ],
            schema=_SPANS,
        )
        return pa.concat_tables([found, settled])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            words = text.as_py().encode().split()
            keep = np.ones(len(words), bool)
            for span in spans.as_py():
                keep[span["first"] : span["end"]] = False
            removed.append(int(len(words) - keep.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(keep).tolist()]).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_removed", "kept_text"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> tuple[DataFrame, DataFrame]:
    """Finds words in windows that also start earlier: in a document with a smaller id, or before in the same one.

    Returns two tables. The first has a row per row of ``docs``: ``id``,
    ``n_words`` and ``whole_sha256`` (SHA-256 of all its words joined by one
    blank). The second has the documents that lose words: ``id``, ``n_removed``
    and ``kept_text`` (the words left, joined by one blank). Words are runs of
    characters other than ASCII white space, compared as they are. A null text
    has no words. Rows that repeat an id are one document at one place. Rows
    without an id neither lose words nor make others lose any.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    profiles = stored(rows.mapInArrow(_anchors(window), "id long, n_words long, whole_sha256 string, anchors array<long>, twice array<long>"), "anchors")
    known = profiles.where("id is not null")
    anchors = known.select("id", F.explode("anchors").alias("anchor"))
    by_anchor = Window.partitionBy("anchor")
    met = anchors.withColumn("least", F.min("id").over(by_anchor)).withColumn("most", F.max("id").over(by_anchor)).where("least < most").select("id", "anchor")
    # An anchor that only one document has may still occur in it twice.
    wanted = met.unionByName(known.select("id", F.explode("twice").alias("anchor"))).groupBy("id").agg(F.collect_set("anchor").alias("wanted"))
    candidates = stored(join_few(rows, stored(wanted, "repeated-anchors")), "repeat-candidates")
    passages = candidates.mapInArrow(_passages(window), "anchor long, id long, first long, end long, text string")
    anchors_left = candidates.agg(F.sum(F.size("wanted"))).first()[0] or 0
    place = F.when(F.col("text").isNull(), F.xxhash64("id", "first")).otherwise(F.xxhash64("anchor"))
    shard = F.pmod(place, F.lit(1 + anchors_left // SHARD_ANCHORS))
    spans = passages.groupBy(shard.alias("shard")).applyInArrow(_search(window), "id long, first long, end long")
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    cut = candidates.select("id", "text").join(spans, "id").select("id", "text", "spans").mapInArrow(_cut, "id long, n_removed long, kept_text string")
    return profiles.select("id", "n_words", "whole_sha256"), cut
