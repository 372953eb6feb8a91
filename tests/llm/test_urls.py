"""Trust and distrust along links against a plain PageRank, and a verdict that only they give."""

import random

import numpy as np
import pytest

from tillscope.llm import urls


def plain_rank(hosts, links, seeds):
    """Personalised PageRank by many rounds; what a host without links holds is not handed on."""
    at = {h: i for i, h in enumerate(hosts)}
    flow = np.zeros((len(hosts), len(hosts)))
    for a, b in links:
        flow[at[b], at[a]] += 1
    flow /= np.maximum(flow.sum(0), 1)
    start = np.array([seeds.get(h, 0) for h in hosts], float)
    start /= start.sum()
    rank = start
    for _ in range(400):
        rank = (1 - urls.DAMPING) * start + urls.DAMPING * flow @ rank
    return dict(zip(hosts, rank, strict=True))


def test_ranks_match_a_plain_pagerank(spark):
    # Made up for the test: a long chain of hosts beside random links, so twelve rounds would not be enough.
    pick, hosts = random.Random(2), [f"h{i:02}" for i in range(40)]
    links = [(f"h{i:02}", f"h{i + 1:02}") for i in range(25)] + [tuple(pick.sample(hosts[20:], 2)) for _ in range(40)]
    allowed, blocked = {"h00": 3, "h30": 1}, {"h25": 2, "h39": 5}
    seeds = spark.createDataFrame([(h, allowed.get(h, 0), blocked.get(h, 0)) for h in hosts], "host string, allowed long, blocked long")
    table = spark.createDataFrame([(f"http://{a}/x", f"http://{b}/y") for a, b in links] + [("http://h00/", "http://h00/z"), (None, "http://h01/")], "source string, target string")
    found = {r.host: (r.trust, r.distrust) for r in urls.host_ranks(seeds, table).collect()}
    trust, distrust = plain_rank(hosts, links, allowed), plain_rank(hosts, [(b, a) for a, b in links], blocked)
    for h in hosts:
        assert found.get(h, (0, 0)) == pytest.approx((trust[h], distrust[h]), abs=2 * urls.SETTLED)


def test_links_decide_where_no_rule_fits(spark):
    # Made up for the test: one unknown host links to a blocked one, the other is linked from an allowed one.
    pages = spark.createDataFrame([(1, "http://good.com/"), (2, "http://bad.net/es/"), (3, "http://near-good.org/"), (4, "http://near-bad.org/"), (5, "http://alone.org/")], "page_id long, url string")
    links = spark.createDataFrame([("http://good.com/", "http://near-good.org/"), ("http://near-bad.org/", "http://bad.net/es/")], "source string, target string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, links).collect()} == {1: "allow", 2: "block", 3: "allow", 4: "block", 5: "allow"}
