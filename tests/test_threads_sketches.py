"""Reply threads against a brute-force walk; sketches against exact counts."""

from __future__ import annotations

import random
from geocorpus.operators import threads as TH
from geocorpus.schemas import TEXTS


def brute_roots(parent_of: dict[int, int | None]) -> dict[int, tuple]:
    out = {}
    for start in parent_of:
        seen, cur, hops = {start}, start, 0
        while True:
            p = parent_of[cur]
            if p is None or p not in parent_of:
                out[start] = (cur, hops, p is not None)
                break
            if p in seen:
                out[start] = (None, None, False)
                break
            seen.add(p)
            cur, hops = p, hops + 1
    return out


def test_reply_roots_match_brute_force(spark):
    rnd = random.Random(3)
    ids = list(range(1, 400))
    parent = {}
    for i in ids:
        r = rnd.random()
        parent[i] = None if r < 0.2 else (10_000 + i if r < 0.3 else rnd.choice(ids[: max(1, i - 1)]))
    parent[5], parent[6], parent[7] = 6, 7, 5  # a cycle
    parent[8] = 8
    # Made-up text records; a second record per id with a larger parent must not win.
    rows = [(i, "t", "x", "en", 1, "s", 0, 0, p) for i, p in parent.items()]
    rows += [(i, "t", "y", "en", 1, "s", 0, 0, 999_999) for i in ids[:20] if parent[i] is not None]
    texts = spark.createDataFrame(rows, TEXTS)
    got = {r.id: (r.root_id, r.depth, r.dangling_parent) for r in TH.reply_thread_roots(texts).collect()}
    assert got == brute_roots(parent)
    sizes = {r.root_id: r.members for r in TH.thread_sizes(TH.reply_thread_roots(texts)).collect()}
    exp = {}
    for root, _, _ in brute_roots(parent).values():
        if root is not None:
            exp[root] = exp.get(root, 0) + 1
    assert sizes == exp
