"""Plain-Python versions of the text rules, used as brute-force checks."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd

M32 = 0xFFFFFFFF


def _mix_k1(k1: int) -> int:
    k1 = (k1 * 0xCC9E2D51) & M32
    k1 = ((k1 << 15) | (k1 >> 17)) & M32
    return (k1 * 0x1B873593) & M32


def _mix_h1(h1: int, k1: int) -> int:
    h1 ^= k1
    h1 = ((h1 << 13) | (h1 >> 19)) & M32
    return (h1 * 5 + 0xE6546B64) & M32


def murmur3_spark(text: str, seed: int = 42) -> int:
    """Signed 32-bit Murmur3 of UTF-8 bytes, trailing bytes mixed one by one as
    sign-extended blocks."""
    data = text.encode("utf-8")
    h1 = seed
    n = len(data)
    aligned = n - n % 4
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for i in range(aligned, n):
        b = data[i] - 256 if data[i] >= 128 else data[i]
        h1 = _mix_h1(h1, _mix_k1(b & M32))
    h1 ^= n
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & M32
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & M32
    h1 ^= h1 >> 16
    return h1 - (1 << 32) if h1 >= (1 << 31) else h1


def bucket(token: str, width: int) -> int:
    return murmur3_spark(token) % width


WS = "[ \t\n\x0b\x0c\r]"


def tokens(text):
    t = (text or "").lower()
    if t == "":
        return [""]
    stripped = re.sub(WS + "+$", "", t)
    if stripped == "":
        return []
    return re.split(WS, stripped)


def md5_u32(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def current_papers(tables_dir: str) -> pd.DataFrame:
    p = pd.read_parquet(os.path.join(tables_dir, "papers.parquet"))
    p = p.sort_values(["paper_id", "revised_at"]).groupby("paper_id").tail(1)
    return p.reset_index(drop=True)


def tfidf(docs: dict[int, str | None], width: int) -> dict[int, dict[int, float]]:
    tf = {pid: Counter(bucket(t, width) for t in tokens(txt)) for pid, txt in docs.items()}
    df = Counter(b for c in tf.values() for b in c)
    n = len(docs)
    idf = {b: math.log((n + 1) / (d + 1)) for b, d in df.items()}
    out = {}
    for pid, c in tf.items():
        out[pid] = {b: k * idf[b] for b, k in c.items() if k * idf[b] != 0}
    return out


def dot(a: dict, b: dict) -> float:
    return sum(w * b[k] for k, w in a.items() if k in b)


def sq(a: dict) -> float:
    return sum(w * w for w in a.values())


def jaccard_distance(a: set, b: set) -> float:
    u = len(a | b)
    return 0.0 if u == 0 else 1.0 - len(a & b) / u


def similar_pairs(sets: dict[int, set], threshold: float = 0.7) -> dict[tuple[int, int], float]:
    """All pairs of non-empty sets within the threshold, by an inverted index."""
    index = defaultdict(list)
    for pid, s in sets.items():
        for b in s:
            index[b].append(pid)
    seen = set()
    for ids in index.values():
        ids = sorted(ids)
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                seen.add((a, b))
    out = {}
    for a, b in seen:
        d = jaccard_distance(sets[a], sets[b])
        if d < threshold:
            out[(a, b)] = d
    return out
