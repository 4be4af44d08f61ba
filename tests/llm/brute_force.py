"""Plain Python versions of the corpus jobs, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

BLANK = "\x20\x09-\x0D"
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(f"[^{BLANK}]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def secrets(rows):
    """Base spans by pattern; random strings are left out."""
    kinds = [
        ("assign", r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    out = {}
    for doc_id, text in rows:
        spans = [(m.start(), k, m.end(), name) for k, (name, find, keep) in enumerate(kinds) for m in re.finditer(find, text or "") if keep(m)]
        count = Counter(s[3] for s in spans)
        out[doc_id] = (count["assign"], count["access"], count["hex"], sha(",".join(f"{n}:{a}:{b}" for a, _, b, n in sorted(spans))))
    return out


def near_duplicates(rows, width=3, percent=90):
    sets = {}
    for doc_id, text in rows:
        w = words((text or "").translate(LOWER))
        sets[doc_id] = {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    by_gram = {}
    for d, grams in sets.items():
        for g in grams:
            by_gram.setdefault(g, []).append(d)
    links = Counter()
    for a, grams in sets.items():
        common = Counter(b for g in grams for b in by_gram[g] if b < a)
        for b, n in common.items():
            if 100 * n >= percent * (len(grams) + len(sets[b]) - n):
                links.update([a, b])
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(s), find(d), links[d]) for d, s in sets.items()}


def repeats_removed(rows, window=20):
    split = {d: words(t) for d, t in rows}
    seen, out = set(), {}
    for d in sorted(split):
        w = split[d]
        keep = [True] * len(w)
        for i in range(len(w) - window + 1):
            run = tuple(w[i : i + window])
            if run in seen:
                keep[i : i + window] = [False] * window
            seen.add(run)
        out[d] = (len(w), keep.count(False), sha(" ".join(x for x, k in zip(w, keep, strict=True) if k)))
    return out


def benchmark_hits(rows, items, window=13):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        w = split(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    lengths = {len(x) for x in windows}
    out = {}
    for d, text in rows:
        w = split(text)
        hit, found = [False] * len(w), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (run := tuple(w[i : i + n])) in windows:
                    hit[i : i + n] = [True] * n
                    found |= windows[run]
        n_hit = sum(hit)
        out[d] = (len(w), n_hit, len(found), sha(",".join(sorted(map(str, found)))), n_hit > 0 and 20 * n_hit >= len(w))
    return out


def token_counts(rows, tokenizer):
    return {d: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t in rows}


def stored_tokens(rows, tokenizer, end_id=0):
    out, start = {}, 0
    for d, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        out[d] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    return out


def edits(rows):
    order = sorted(rows, reverse=True)
    out = {}
    for (d, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        text, following = text or "", following or ""
        n = len(text) // 3
        out[d] = (len(text), sha(text[: len(text) - n] + following[:n]))
    return out


def targets(rows, weights=(3, 1, 2), share=1.5, ceiling=2):
    size = Counter()
    for source, text in rows:
        size[source] += len(words(text))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, over = {}, share * sum(size.values())
    open_ = set(order)
    target = dict.fromkeys(order, 0.0)
    while over > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        rest = 0.0
        for s in sorted(open_, key=str):
            target[s] += over * weight[s] / total
            if target[s] >= ceiling * size[s]:
                rest += target[s] - ceiling * size[s]
                target[s] = ceiling * size[s]
                open_.discard(s)
        over = rest
    return size, target


def verdict(url, rules):
    """(host, path, rule, verdict) by the fixed rules alone."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.translate(LOWER)
    best = None
    for kind, rule in rules:
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p) and (best is None or len(rule) > len(best[0])):
            best = (rule, kind)
    return host, path, *(best or (None, None))
