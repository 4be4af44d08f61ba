"""Similarity join of documents on word n-grams with exact Jaccard similarity.

The join is a blocked product of the document by n-gram incidence matrix with
its transpose: blocks of documents are multiplied in separate tasks, overlap
counts add up column chunk by column chunk, and pairs whose overlap is below
the bound that their set sizes imply are discarded.

Only blocks that can hold a link are multiplied. Two sets with similarity of
at least t differ in at most (1-t)/t of the smaller one's n-grams, say in d. So
if all possible n-grams are dealt into parts, and more than d parts hold any of a
set's own, the other set agrees with it in one of those. Each document emits a
key per part (a hash of its n-grams there), and documents that share a key form
a family. Equal sets count as one document
throughout, so copies are never compared with each other.

Passages that many documents share make some parts agree by chance, and chains of
those could join unlike documents into one large family. So there are more than
d+1 parts, and each set counts only with the d+1 keys that the fewest sets have:
at most d of a set's keys are missing in a linked one, so the rarest key that
both have is among those of each. A family that still fills more than one block is
split by its rarest n-grams in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.few_ids import join_few, likely_few
from ledgerline.llm.text_arrays import U64, Texts, find_words, mix, ngram_hashes, span_hashes, text_chunks
from ledgerline.sources.shared import stored

# A task multiplies a block of at most about so many documents and n-grams.
BLOCK_DOCUMENTS = 2500
BLOCK_NGRAMS = 1_500_000
# Columns of the dense product computed at once.
_COLUMNS = 2048
# Share of parts beyond those needed, so that a set can do without its most common keys.
SPARE_PARTS = 0.12
# How often n-grams are dealt anew when too few parts hold any, before empty parts count as well.
_DEALS = 4
_SPARE_BITS = 32


def ngram_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, A-Z lower-cased; a text with fewer words has its whole word sequence as one."""
    words = find_words(texts, lower=True)
    hashes, at = ngram_hashes(words, width)
    cut = np.searchsorted(at, words.bounds)
    short = np.flatnonzero((np.diff(cut) == 0) & (np.diff(words.bounds) > 0))
    whole = dict(zip(short.tolist(), span_hashes(words.hashes, words.bounds[short], words.bounds[short + 1]), strict=True)) if len(short) else {}
    return [np.array([whole[i]], U64) if i in whole else np.unique(hashes[a:b]) for i, (a, b) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True))]


class SizeClasses:
    """Ranges of set sizes; a linked pair always meets in the range of its smaller set."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [max(1, (percent - 1) // (100 - percent))]

    def differences(self, top: int) -> int:
        """The most n-grams in which linked sets can differ when the smaller one has up to ``top``."""
        return top * (100 - self.percent) // self.percent

    def parts(self, top: int) -> int:
        """Parts to deal sets of this range into: one more than the differences, some to spare, and as many as will stay empty."""
        least = self.differences(top) + 1
        if least <= 4:
            return least
        wanted = least + math.ceil(least * SPARE_PARTS)
        empty = wanted * math.exp(-0.8 * top / wanted)
        return wanted + math.ceil(1.2 * empty + 2 * math.sqrt(empty))

    def of(self, size: int) -> list[int]:
        """Upper ends of the ranges in which a set of ``size`` can meet a partner; none if only equal sets link."""
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 5 // 4))
        least, own = (int(np.searchsorted(self.tops, n)) for n in (-(-size * self.percent // 100), size))
        return [self.tops[i] for i in range(least, own + 1) if self.differences(self.tops[i])]


def part_keys(grams: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one set and the deal of each: linked sets that aren't equal have at least one key in common.

    A deal's number ends in how many of the set's keys in it can be left out (its last ``_SPARE_BITS`` bits).
    """
    keys, deals = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
    for top in classes.of(len(grams)):
        parts, needed = classes.parts(top), classes.differences(top) + 1
        for deal in range(_DEALS):
            dealt = mix(grams ^ U64(0x51ED270B * (deal + 1)))
            part = (dealt % U64(parts)).astype(np.int64)
            sums = np.zeros(parts, U64)
            np.add.at(sums, part, dealt)
            filled = np.bincount(part, minlength=parts) > 0
            own = mix(sums ^ mix(np.arange(parts, dtype=U64) + U64((top * _DEALS + deal) << 20)))
            # Sets that come to the last deal all count their empty parts there.
            own = own if deal == _DEALS - 1 else own[filled]
            keys.append(own)
            deals.append(np.full(len(own), (top * _DEALS + deal) << _SPARE_BITS | max(0, len(own) - needed)))
            if filled.sum() >= needed:
                break
    return np.concatenate(keys), np.concatenate(deals)


def _digest(grams: np.ndarray) -> int:
    return int(grams.sum(dtype=U64).view(np.int64))


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                sets = ngram_sets(texts, width)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_digest(s) for s in sets], pa.int64()),
                        pa.array([_digest(mix(s ^ U64(0xABCDEF12345))) for s in sets], pa.int64()),
                    ],
                    names=["id", "n_ngrams", "set_1", "set_2"],
                )

    return run


def _keys(width: int, percent: int):
    """Rows (set, key, deal). A task emits each set once, however many copies of it there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, seen = SizeClasses(percent), set()
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                new = {_digest(s): s for s in ngram_sets(texts, width)}
                new = {digest: s for digest, s in new.items() if digest not in seen}
                seen.update(new)
                keys = [part_keys(s, classes) for s in new.values()]
                if keys:
                    owner = np.repeat(np.array(list(new), np.int64), [len(k) for k, _ in keys])
                    key, deal = (np.concatenate(column).view(np.int64) for column in zip(*keys, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(key), pa.array(deal)], names=["set_1", "key", "deal"])

    return run


def _grams(width: int):
    """Rows (id, gram) of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_chunks(batch.column(1)):
                sets = ngram_sets(texts, width)
                owner = np.repeat(ids[texts.first_row : texts.first_row + len(texts)], [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(sets).view(np.int64))], names=["id", "gram"])

    return run


def families_by_rare_keys(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Families (set_1, family) of sets that may be linked; a set without a possible partner is in none."""
    keys = texts.mapInArrow(_keys(width, percent), "set_1 long, key long, deal long")
    same_key = Window.partitionBy("key")
    met = keys.withColumns({"sets": F.count("*").over(same_key), "least": F.min("set_1").over(same_key), "most": F.max("set_1").over(same_key)})
    shared = met.where("least <> most").groupBy("set_1", "deal").agg(F.array_sort(F.collect_set(F.struct("sets", "key"))).alias("shared"))
    # Keys that no other set has are the rarest, so only shared ones are left out.
    counting = F.size("shared") - F.col("deal").bitwiseAND((1 << _SPARE_BITS) - 1).cast("int")
    rare = shared.where(counting > 0).select("set_1", F.explode(F.slice("shared", 1, counting)).alias("k")).select("set_1", "k.key")
    return _families(rare.select(F.col("set_1").alias("node"), "key")).withColumnRenamed("node", "set_1")


def _families(rows: DataFrame) -> DataFrame:
    """Components (node, family) of the nodes in ``rows(node, key)`` that share keys."""
    met = rows.withColumn("least", F.min("node").over(Window.partitionBy("key"))).where("node <> least")
    found = connected_components(met.select(F.col("node").alias("u"), F.col("least").alias("v"))).select("node", F.col("root").alias("family"))
    return found.unionByName(found.select(F.col("family").alias("node"), "family").distinct())


def split_by_rare_grams(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """New families (node, family) of the sets in ``members(node, n)``, which have one row each.

    Sets are ordered by how few others have an n-gram. One that occurs once
    can't be in common, so only shared ones are kept, and a set whose unique
    n-grams are more than a linked one may miss is in no family.
    """
    grams = likely_few(texts, members.select(F.col("node").alias("id")), _grams(width), "id long, gram long")
    # A set has an n-gram once and hundreds of others, so even the most common one is a small share of these rows.
    shared = grams.withColumn("sets", F.count("*").over(Window.partitionBy("gram"))).where("sets > 1")
    per_set = shared.groupBy(F.col("id").alias("node")).agg(F.array_sort(F.collect_list(F.struct("sets", "gram"))).alias("shared"))
    may_miss = F.floor(F.col("n") * (100 - percent) / 100)
    left = (may_miss + 1 - (F.col("n") - F.size("shared"))).cast("int")
    rare = per_set.join(members, "node").withColumn("left", left).where("left > 0").select("node", F.explode(F.slice("shared", 1, F.col("left"))).alias("g")).select("node", F.col("g.gram").alias("key"))
    return _families(rare)


def overlap_links(sets: list[np.ndarray], percent: int, split: np.ndarray | None = None) -> np.ndarray:
    """Matrix of linked sets: the incidence matrix times its transpose, kept where 100 * overlap >= percent * union.

    ``split`` gives each set a side; only pairs on different sides count then.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(n), sizes)
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    start = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    count = np.diff(np.r_[start, len(grams)])
    overlap = np.zeros((n, n), np.float32)
    heavy = count > max(8, n // 12)
    column = np.repeat(np.arange(len(start)), count)
    light_rows = rows[~heavy[column] & (count[column] > 1)]
    light_columns = column[~heavy[column] & (count[column] > 1)]
    for step in range(1, int(count[~heavy].max(initial=1))):
        same = light_columns[step:] == light_columns[:-step]
        a, b = light_rows[:-step][same], light_rows[step:][same]
        for cut in range(0, len(a), 1 << 22):
            np.add.at(overlap, (a[cut : cut + (1 << 22)], b[cut : cut + (1 << 22)]), 1)
    overlap += overlap.T
    wide = np.flatnonzero(heavy)
    for cut in range(0, len(wide), _COLUMNS):
        block = wide[cut : cut + _COLUMNS]
        dense = np.zeros((n, len(block)), np.float32)
        for i, c in enumerate(block.tolist()):
            dense[rows[start[c] : start[c] + count[c]], i] = 1
        overlap += dense @ dense.T
    linked = (100 + percent) * overlap.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, False)
    return linked if split is None else linked & (split[:, None] != split[None, :])


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first row of each row's component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            root[i] = i
            front = np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = i
    return root


def _multiply(width: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        frame = group.select(["id", "family", "side", "copies"]).to_pandas()
        sets = [s for texts in text_chunks(group["text"]) for s in ngram_sets(texts, width)]
        found = []
        for _, rows in frame.groupby("family", sort=False).indices.items():
            rows = rows[np.argsort(frame["id"].to_numpy()[rows], kind="stable")]
            side = frame["side"].to_numpy()[rows]
            linked = overlap_links([sets[i] for i in rows], percent, side if side.min() >= 0 else None)
            ids, copies = frame["id"].to_numpy()[rows], frame["copies"].to_numpy()[rows]
            found.append(pd.DataFrame({"id": ids, "root": ids[_roots(linked)], "n_links": (linked @ copies).astype(np.int64)}))
        return pa.Table.from_pandas(pd.concat(found), schema=pa.schema([("id", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())]), preserve_index=False)

    return run


def ngram_jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 80) -> DataFrame:
    """Links documents whose sets of ``width``-word n-grams have a Jaccard similarity of ``percent`` % or more.

    Returns a row per row of ``docs``: ``id_col``, ``n_ngrams`` (set size),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``n_links`` (other documents linked directly). Words are runs of
    characters other than ASCII white space, with A-Z lower-cased. A text with
    fewer than ``width`` words has its word sequence as its only n-gram; a text
    that is null or without words has none and links with nothing. Rows that
    repeat an id are one document in the graph. Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = stored(source.mapInArrow(_profiles(width), "id long, n_ngrams long, set_1 long, set_2 long"), "ngram-profiles")
    known = profiles.where("n_ngrams > 0 and id is not null")
    distinct = known.groupBy("set_1", "set_2").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.max("n_ngrams").alias("n"))
    families = families_by_rare_keys(source.where("id is not null").select("text"), width, percent)
    members = stored(families.join(distinct, "set_1").select(F.col("first_id").alias("node"), "family", "copies", "n"), "ngram-families")

    sizes = _family_sizes(members)
    wide = stored(members.join(sizes.where("blocks > 1"), "family", "left_semi"), "wide-families")
    if not wide.isEmpty():
        split = split_by_rare_grams(source.where("id is not null"), wide.select("node", "n"), width, percent)
        members = members.join(sizes.where("blocks = 1"), "family", "left_semi").unionByName(wide.drop("family").join(split, "node").select(*members.columns))
        members = stored(members, "ngram-families")
        sizes = _family_sizes(members)
    total = sizes.where("blocks = 1").agg(F.sum("members"), F.sum("grams")).first()
    shared_tasks = 1 + max((total[0] or 0) * 2 // BLOCK_DOCUMENTS, (total[1] or 0) * 2 // BLOCK_NGRAMS)
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    placed = members.join(sizes.select("family", "blocks"), "family").withColumn("block", block)
    # In a family of several blocks, each pair of blocks is a task of its own, and so is each block with itself.
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")))
    tasks = placed.select("node", "family", "copies", "blocks", "block", F.explode(others).alias("t")).select(
        F.col("node").alias("id"),
        "family",
        "copies",
        F.when(F.col("t.i") == F.col("t.j"), -1).otherwise(F.col("block")).alias("side"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(shared_tasks))).otherwise(F.xxhash64("family", "t.i", "t.j")).alias("task"),
    )
    tasks = stored(tasks, "ngram-tasks")
    rows = join_few(source, tasks)
    if _repeats(profiles):
        rows = rows.dropDuplicates(["id", "task"])
    products = stored(rows.groupBy("task").applyInArrow(_multiply(width, percent), "id long, root long, n_links long"), "ngram-links")

    joined = connected_components(products.select(F.col("id").alias("u"), F.col("root").alias("v")))
    linked = products.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(joined.withColumnRenamed("node", "id"), "id", "left")
    classes = distinct.join(linked.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "set_1", "set_2", F.coalesce("root", "first_id").alias("component_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        profiles.select("id", "n_ngrams", "set_1", "set_2")
        .join(classes, ["set_1", "set_2"], "left")
        .select(
            F.col("id").alias(id_col),
            "n_ngrams",
            F.when(F.col("n_ngrams") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id"),
            F.when(F.col("n_ngrams") > 0, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        )
    )


def _family_sizes(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("family").agg(F.count("*").alias("members"), F.sum("n").alias("grams"))
    return sizes.withColumn("blocks", F.greatest(F.ceil(F.col("members") / BLOCK_DOCUMENTS), F.ceil(F.col("grams") / BLOCK_NGRAMS)).cast("int"))


def _repeats(profiles: DataFrame) -> bool:
    """Whether any id occurs more than once."""
    return bool(profiles.groupBy("id").count().where("count > 1 and id is not null").limit(1).count())


def keep_one_of_each_component(docs: DataFrame, components: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each component, that of its smallest id, with all columns.

    ``components`` has a row per row of ``docs``. Rows that repeat an id are one
    document: of a kept id's rows the least stays, compared column by column.
    Rows without an id are in no component, and all stay.
    """
    is_first = F.max(F.col(id_col) == F.col("component_id"))
    kept = components.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count("*").alias("n_rows"), is_first.alias("is_first"))
    kept = stored(kept.where("is_first").select(id_col, "n_rows"), "kept-ids")
    rows = docs.join(kept.where("n_rows = 1"), id_col, "left_semi").select(*docs.columns)
    repeated = kept.where("n_rows > 1")
    if not repeated.isEmpty():
        least = docs.join(repeated, id_col, "left_semi").groupBy(id_col).agg(F.min(F.struct(*docs.columns)).alias("row"))
        rows = rows.unionByName(least.select("row.*"))
    return rows.unionByName(docs.where(F.col(id_col).isNull()))
