"""The filter audit against running every order of the filters, one after the other."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from ledgerline.llm.filter_audit import audit_filters, survivors_by_subset

SCHEMA = "`a.b` int, doc_id long, text string, source string, part int, mask int"


def by_running_them(docs, labels):
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    rows = [(i, t or "", s or "") for _, i, t, s, *_ in docs]

    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = "A" if len(words) < 50 else ""
        found += "B" if 100 * len(set(words)) < 65 * len(words) else ""
        found += "C" if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else ""
        found += "D" if re.search(r"[#$%&*|]", text) else ""
        return found + ("E" if doc_id is not None and any(t == text and i is not None and i < doc_id for i, t, _ in rows) else "")

    judged = [(i, s, fails(i, t)) for i, t, s in rows]
    out = {}
    for part in {s for *_, s in rows}:
        mine = [(i, f) for i, s, f in judged if s == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                lost = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                total[name] += len(lost)
                everywhere = sum(name in f for _, f in mine)
                out[part, "".join(order), step] = [len(left), len(lost), everywhere - len(lost), sum(f == name for _, f in mine), sum(i in good for i, _ in lost), sum(i in toxic for i, _ in lost)]
        for key, row in out.items():
            if key[0] == part:
                row.append(total[key[1][key[2] - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_equals_running_every_order(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [plain, plain, plain + " $", "again " * 80, "AGAIN " * 80, "short", "short", "SHORT", None, "", " \n", plain + "  é", "x" * 300_000, plain.upper(), plain.upper() + "#", "a|b"]
    docs = [(1, i, t, ["web", None, "", "é"][i % 4], 7, 9) for i, t in enumerate(texts)]
    docs += [docs[0], docs[5], (1, None, "short", "web", 7, 9), (1, None, "short", "web", 7, 9), (1, 2, "short", "é", 7, 9), (1, 40, plain, "web", 7, 9)]
    labels = [(0, 1, 0), (1, 1, 1), (3, 0, 1), (5, None, None), (6, 1, 0), (6, 0, 1), (13, 1, 1), (99, 1, 1)]
    got = audit_filters(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    expected = by_running_them(docs, labels)
    assert len(got) == len(expected) == 3 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected


def test_no_documents_give_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_walk_reaches_every_subset():
    cells = np.random.default_rng(3).integers(0, 50, (16, 2))
    states = survivors_by_subset(cells, 4)
    for subset in range(16):
        assert (states[subset] == sum(cells[m] for m in range(16) if not m & subset)).all()
