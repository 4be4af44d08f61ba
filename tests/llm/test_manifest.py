"""The Merkle manifest against one that is built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from ledgerline.llm.manifest import prove_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, position string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def build(nodes):
    """The root over ``nodes``, and each node's (siblings, way to fold) from the bottom up."""
    paths, at, owners = [[] for _ in nodes], nodes, [[i] for i in range(len(nodes))]
    while len(at) > 1:
        pairs = [at[i : i + 2] for i in range(0, len(at), 2)]
        for i, members in enumerate(owners):
            pair = pairs[i // 2]
            for m in members:
                paths[m].append((i % 2, pair[1 - i % 2] if len(pair) > 1 else None))
        owners = [sum(owners[i : i + 2], []) for i in range(0, len(owners), 2)]
        at = [h(*p) for p in pairs]
    return at[0], paths


def expected(docs):
    langs = {}
    for row in sorted(docs, key=lambda r: (-1 if r[0] is None else r[0], leaf(r))):
        langs.setdefault(row[2], []).append(row)
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: build([leaf(r) for r in langs[x]]) for x in order}
    root, over = build([trees[x][0] for x in order])
    out = []
    for lang, above in zip(order, over, strict=True):
        for row, path in zip(langs[lang], trees[lang][1], strict=True):
            changed = list(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                changed[3] += 1
            folded = leaf(changed)
            for right, other in path + above:
                folded = h(folded) if other is None else h(other, folded) if right else h(folded, other)
            out.append((row[0], leaf(row), trees[lang][0], root, h(*[o for _, o in path + above if o]), folded, folded == root))
    return out


def prove(spark, docs):
    seventh = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = {"n_chars": F.when(seventh, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)
    return sorted((tuple(r) for r in prove_rows(frame, COLUMNS, "lang", presented=changed).collect()), key=str)


def test_equals_plain_tree(spark):
    docs = [(i * 3, None if i % 5 == 0 else "web", "en" if i % 9 else "dé", None if i % 4 == 0 else i, f"text {i} ñ") for i in range(9001)]
    docs += [(1, "a", None, 5, None), (4, None, "", 0, ""), (7, "a", "z", 1, "long " * 100_000), (10, "a", None, 5, "1:"), (13, "a", None, None, "b")]
    docs += [(None, "a", "en", 1, "no id"), docs[3], docs[3], (docs[3][0], "other", "en", 1, "same id")]
    got = prove(spark, docs)
    assert got == sorted(expected(docs), key=str)
    assert {r[-1] for r in got} == {True, False}


def test_one_row_and_no_rows(spark):
    one = [(5, "a", "en", 3, "abc")]
    assert prove(spark, one) == expected(one)
    assert prove(spark, []) == []
