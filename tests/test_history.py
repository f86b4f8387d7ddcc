"""The packed archive gives back every row, and stories equal a plain search through all links."""

from __future__ import annotations

import contextlib
import io
import random
import re

from trendmill.operators import history, stories
from trendmill.plans import history as jobs
from trendmill.sources.store import collapse_keys

FACT = "projectcode string, page string, views bigint, day int, hour int"


def test_the_archive_loses_nothing(spark, tmp_dir):
    rng = random.Random(3)
    rows = [(rng.choice(["en", "de.m"]), rng.choice(["A", "B;1:2=3", "é,"]), rng.randrange(10**6), rng.randrange(100), rng.randrange(24)) for _ in range(3000)]
    pageviews = spark.createDataFrame(rows, FACT)
    history.write_months(history.pack_months(pageviews), f"{tmp_dir}/months")
    stored = jobs.read_archive(spark, f"{tmp_dir}/months")
    want = sorted(collapse_keys(pageviews).collect())
    assert sorted(history.unpack_months(stored).collect()) == want
    one = jobs.page_history(spark, f"{tmp_dir}/months", "en", "é,", "2011-02", "2011-03")
    assert sorted(one.collect()) == [r for r in want if r.projectcode == "en" and r.page == "é," and 31 <= r.day < 90]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        one.explain("formatted")
    assert re.search(r"PartitionFilters: .*month", plan.getvalue()) and "EqualTo(page," in plan.getvalue()
    assert history.pack_months(pageviews.limit(0)).count() == 0


def test_a_packed_month(spark):
    made = spark.createDataFrame([("en", "A", v, d, h) for v, d, h in [(50, 27, 22), (7, 0, 13), (12, 0, 0), (3, 0, 0), (0, 31, 5)]], FACT)
    got = sorted(tuple(r) for r in history.pack_months(made).collect())
    assert got == [("en", "A", "2011-01", 3, 69, "1:0=12,13=7;28:22=50"), ("en", "A", "2011-02", 1, 0, "1:5=0")]


def test_long_chains_and_rings_are_connected(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:]), (300, 301), (301, 302), (302, 300), (400, 400), (301, 300)]
    got = {r.a: r.b for r in stories.connect(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {**{k: 0 for k in range(1, 200)}, 301: 300, 302: 300}
    assert stories.connect(spark.createDataFrame([], "a int, b int")).count() == 0


def test_stories(spark):
    rng = random.Random(9)
    won = sorted({(d, "en", f"p{rng.randrange(30)}") for d in range(40) for _ in range(3) if d % 9})
    met = [(*w, "de", f"p{rng.randrange(60)}", rng.choice([0.5, 0.9, 0.95])) for w in won for _ in range(2)]
    best = spark.createDataFrame(won, "target_day int, projectcode string, page string")
    pairs = spark.createDataFrame(met, "target_day int, projectcode string, page string, companion_projectcode string, companion_page string, similarity double")
    links = [((d, p, g), (d, cp, cg)) for d, p, g, cp, cg, s in met if s >= 0.9]
    members = {*won, *(b for _, b in links)}
    links += [(m, (m[0] + 1, *m[1:])) for m in members if (m[0] + 1, *m[1:]) in members]
    top = {m: m for m in members}
    for _ in members:
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    groups = {t: [m for m in members if top[m] == t] for t in top.values()}
    want = {(*m, m in set(won), *top[m], len(groups[top[m]]), len({x[0] for x in groups[top[m]]})) for m in members}
    got = [tuple(r) for r in stories.stories(best, pairs).collect()]
    assert len(got) == len(want) and set(got) == want
