"""Author, reply and place-name reports against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest

from geocorpus.operators import places as PL
from geocorpus.operators import replies as R
from geocorpus.plans import catalog


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def links_of(texts) -> Counter:
    """(author, answered author) with the number of replies."""
    author, parent = {}, {}
    for r in texts:
        author[r.id] = min(author.get(r.id, r.user_id), r.user_id)
        if r.in_reply_to_status_id is not None:
            parent[r.id] = min(parent.get(r.id, r.in_reply_to_status_id), r.in_reply_to_status_id)
    return Counter((author[i], author[p]) for i, p in parent.items() if p in author and author[i] != author[p])


def solved(links: Counter) -> dict:
    """Influence from the linear equations that define it."""
    authors = sorted({a for pair in links for a in pair})
    at, n = {a: k for k, a in enumerate(authors)}, len(authors)
    passed = np.full((n, n), 1 / n)
    for b in {b for b, _ in links}:
        passed[:, at[b]] = 0
    sent = Counter()
    for (b, _), w in links.items():
        sent[b] += w
    for (b, a), w in links.items():
        passed[at[a], at[b]] = w / sent[b]
    return dict(zip(authors, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


def made_up_links(spark):
    random = np.random.default_rng(1)
    pairs = Counter((int(a), int(b)) for a, b in (random.integers(0, 60, (500, 2)) ** 2) // 60 if a != b)
    return spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "user_id bigint, to_user bigint, replies bigint"), pairs


def test_influence_solves_its_equations(spark, folder):
    texts = spark.read.parquet(f"{folder}/tweet_texts.parquet").collect()
    links = links_of(texts)
    received = Counter()
    for (_, a), w in links.items():
        received[a] += w
    rows = catalog.author_influence(spark, folder).collect()
    wanted = solved(links)
    assert links and {r.user_id: r.replies_received for r in rows} == {a: received[a] for a in wanted}
    assert all(r.score == pytest.approx(wanted[r.user_id], rel=1e-8) for r in rows) and sum(r.score for r in rows) == pytest.approx(1)


def test_influence_in_a_dense_network(spark):
    links, pairs = made_up_links(spark)
    wanted = solved(pairs)
    assert {r.user_id: pytest.approx(r.score, rel=1e-8) for r in R.author_influence(links).collect()} == wanted


def test_triangles_and_cores(spark):
    links, pairs = made_up_links(spark)
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    closed = {a: sum(c in near[b] for b, c in combinations(others, 2)) for a, others in near.items()}
    found = {r.user_id: r for r in R.reply_triangles(links).collect()}
    assert sum(closed.values()) > 100 and {a: r.triangles for a, r in found.items()} == closed
    assert all(r.closeness == (None if len(near[a]) == 1 else pytest.approx(2 * closed[a] / len(near[a]) / (len(near[a]) - 1))) for a, r in found.items())
    core, left, k = {}, {a: set(others) for a, others in near.items()}, 0
    while left:
        k = max(k, min(map(len, left.values())))
        for a in [a for a, others in left.items() if len(others) <= k]:
            core[a] = k
            for b in left.pop(a):
                if b in left:
                    left[b].discard(a)
    assert {r.user_id: (r.neighbours, r.core) for r in R.reply_core(links).collect()} == {a: (len(near[a]), core[a]) for a in near}


def test_nobody_replies(spark):
    none = spark.createDataFrame([], "user_id bigint, to_user bigint, replies bigint")
    assert [f(none).count() for f in (R.author_influence, R.reply_triangles, R.reply_core)] == [0, 0, 0]


def test_sessions(spark, folder):
    first = {}
    for r in spark.read.parquet(f"{folder}/geo_posts.parquet").collect():
        if r.tweet_id is not None and (r.tweet_id not in first or (r.file_name, r.seq) < (first[r.tweet_id].file_name, first[r.tweet_id].seq)):
            first[r.tweet_id] = r
    times = defaultdict(list)
    for r in first.values():
        if r.user_id is not None and r.created_at is not None:
            times[r.user_id].append((r.created_at, any(e is not None and e.country_code == "in" for e in r.tweet_locations or [])))
    wanted = []
    for user, posts in times.items():
        posts.sort()
        for k, (at, india) in enumerate(posts):
            if k and at - posts[k - 1][0] < timedelta(minutes=30):
                wanted[-1] = (user, wanted[-1][1], at, wanted[-1][3] + 1, wanted[-1][4] + india)
            else:
                wanted.append((user, at, at, 1, int(india)))
    assert sorted(tuple(r) for r in catalog.author_sessions(spark, folder).collect()) == sorted(wanted)


def test_last_known_locations(spark, folder):
    first = {}
    for r in spark.read.parquet(f"{folder}/geo_posts.parquet").collect():
        key = r.file_name, r.tweet_id
        if key not in first or r.seq < first[key].seq:
            first[key] = r
    seen = defaultdict(list)
    for r in first.values():
        if r.user_id is not None and r.created_at is not None and r.user_location is not None and r.user_location.country_code is not None:
            seen[r.user_id].append((int(r.created_at.replace(tzinfo=timezone.utc).timestamp()), r.file_name, r.seq, tuple(r.user_location)))
    wanted = Counter()
    for r in spark.read.parquet(f"{folder}/tweet_texts.parquet").collect():
        at = int(datetime.strptime(r.created_at, "%a %b %d %H:%M:%S %z %Y").timestamp())
        last = max((s for s in seen[r.user_id] if s[0] <= at), key=lambda s: s[:3], default=None)
        wanted[r.id, r.user_id, at, *(last[3] if last else (None,) * 4), at - last[0] if last else None] += 1
    found = catalog.author_location_at_post(spark, folder).selectExpr("id", "user_id", "unix_seconds(posted_at)", "country_code", "state", "county", "city", "age_seconds")
    assert Counter(tuple(r) for r in found.collect()) == wanted and any(w[-1] for w in wanted)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_variants_of_made_up_names(spark):
    random = np.random.default_rng(2)
    names = [" ".join("".join(random.choice(list("abcé"), random.integers(1, 9))) for _ in range(random.integers(1, 5))) for _ in range(60)] + ["a", "ab", "abcdefghijkl", "xy" * 150]
    for name in list(names):
        for _ in range(2):
            letters = list(name)
            for _ in range(random.integers(1, 4)):
                at = int(random.integers(0, len(letters) + 1))
                letters[at:at + int(random.integers(0, 2))] = random.choice(list("abz"), random.integers(0, 2))
            names.append("".join(letters).strip() or "q")
    rows = [([(" " + name.upper(),), (name,), None],) for name in names for _ in range(random.integers(1, 6))] + [(None,), ([],), ([(None,), (" ",)],)]
    posts = Counter(" ".join(r[0][1][0].split()) for r in rows[:-3])
    wanted = {}
    for name, n in posts.items():
        near = [(-m, d, other) for other, m in posts.items() if m > n and abs(len(other) - len(name)) <= 2 and (d := edits(name, other)) <= 2]
        if near:
            wanted[name] = (n, min(near)[2], -min(near)[0], min(near)[1])
    found = {r.variant: (r.variant_posts, r.city, r.city_posts, r.edits) for r in PL.place_name_variants(spark.createDataFrame(rows, "tweet_locations array<struct<city:string>>")).collect()}
    assert len(wanted) > 30 and found == wanted


def test_variants_in_the_table(spark, folder):
    rows = catalog.place_name_variants(spark, folder).collect()
    assert all(r.city_posts > r.variant_posts and edits(r.variant, r.city) == r.edits for r in rows)
