"""Generated SQL candidates: statuses, success rates and per-run merges over made-up spans."""

import datetime as dt
import os
from decimal import Decimal

from tillscope.operators import consensus
from tillscope.plans import questions as jobs
from tillscope.sources.schemas import AGENT_SPANS, RETAIL_SALES

T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Made-up model replies: fenced, with a trailing ';', empty-result, broken, a statement, another table.
REPLIES = {
    "a1": "```sql\nSELECT store_number, SUM(qty) AS units FROM retail_sales GROUP BY store_number;\n```",
    "a2": "SELECT store_number, COUNT(*) AS lines FROM RETAIL_SALES GROUP BY store_number",
    "a3": "SELECT * FROM retail_sales WHERE qty > 1000",
    "b1": "SELECT store_numbr FROM retail_sales",
    "b2": "DROP TABLE retail_sales",
    "b3": "SELECT * FROM sales_table",
    "b4": None,
}


def _tables(spark, folder):
    t = dt.datetime(2025, 3, 1, 9)
    sales = [(1, 1, t, 1, "SK000001", "BEV", None, 2, Decimal("1.00"), Decimal("0.00"), Decimal("2.00"), False, t),
             (1, 1, t, 1, "SK000001", "BEV", None, 3, Decimal("1.00"), Decimal("0.00"), Decimal("3.00"), False,
              t + dt.timedelta(days=1)),
             (2, 2, t, 2, "SK000002", "SNK", None, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00"), False, t)]
    spark.createDataFrame(sales, RETAIL_SALES).write.parquet(os.path.join(folder, "retail_sales.parquet"))
    spans = []
    for i, (sid, reply) in enumerate(REPLIES.items()):
        run = "run-a" if sid.startswith("a") else "run-b"
        attrs = {"call_id": "call" + run[-1]}
        spans.append((sid, run, None, "sql_query_gen", "LLM", T + dt.timedelta(seconds=i), T, "OK", "q", reply,
                      attrs, T))
    spans.append(spans[0])  # a re-export
    spark.createDataFrame(spans, AGENT_SPANS).write.parquet(os.path.join(folder, "agent_spans.parquet"))
    return folder


def test_candidate_statuses(spark, scratch):
    d = _tables(spark, scratch)
    got = {r.span_id: (r.status, r.rows) for r in jobs.candidate_queries(spark, d).collect()}
    assert got == {"a1": ("ok", 2), "a2": ("ok", 2), "a3": ("empty", 0), "b1": ("error", None),
                   "b2": ("error", None), "b3": ("no_table", None), "b4": ("no_table", None)}
    # The statement was never executed: the current lines are still all there.
    assert spark.table("retail_sales").count() == 2


def test_success_rate_by_fanout(spark, scratch):
    d = _tables(spark, scratch)
    got = {r.fanout: (r.calls, r.candidates, r.ok_candidates, r.calls_with_ok)
           for r in jobs.candidate_success_rate(spark, d).collect()}
    assert got == {3: (1, 3, 2, 1), 4: (1, 4, 0, 0)}


def test_run_merge_joins_on_shared_columns(spark, scratch):
    d = _tables(spark, scratch)
    merged = {r.agentrun_id: r for r in jobs.consensus_merge(spark, d).collect()}
    assert set(merged) == {"run-a"}
    assert merged["run-a"].columns == ["store_number", "units", "lines"] and merged["run-a"].rows == 2
    ctx = jobs.result_context(spark, d).first()
    assert ctx.context.splitlines()[0] == "store_number,units,lines" and ctx.shown_rows == 2
    assert sorted(ctx.context.splitlines()[1:]) == ["1,3,1", "2,1,1"]


def test_guard_bounds_give_the_same_decisions(spark):
    from tillscope.operators import consensus
    big = spark.range(1500).selectExpr("id AS k", "id * 2 AS v")          # 1,500 distinct keys
    small = spark.range(10).selectExpr("id AS k", "id AS w")
    other = spark.range(5).selectExpr("id AS z")                           # shares nothing
    wide = spark.range(40).selectExpr("id % 4 AS k", "id AS u")            # join of 10 x 40 rows
    frames = [small, big, other, wide]
    counts = [f.count() for f in frames]
    plain = consensus.consensus_merge(frames, max_rows=30)
    bounded = consensus.consensus_merge(frames, max_rows=30, row_counts=counts)
    assert [s.action for s in plain[1]] == [s.action for s in bounded[1]] == [
        "start", "too_many_distinct", "no_shared_column", "join_too_large"]
    loose = consensus.consensus_merge(frames, max_rows=1000, row_counts=counts)
    assert [s.action for s in loose[1]][-1] == "merged" and loose[0].count() == 40


def test_candidates_that_differ_in_a_compared_value_are_one_query(spark, scratch):
    from tillscope.operators import consensus
    spark.createDataFrame([(1, "a", 2), (1, "b", 3), (2, "= 'a'", None)], "store int, name string, qty int").createOrReplaceTempView("made_up_lines")
    ask = "SELECT {} FROM made_up_lines WHERE "
    rows = ask.format("store, SUM(qty) AS units") + "store = {} GROUP BY store"
    expected = {
        rows.format(1): ("ok", 1), rows.format(2): ("ok", 1), rows.format(3): ("empty", 0),
        ask.format("COUNT(*) AS n") + "store = 1": ("ok", 1), ask.format("COUNT(*) AS n") + "store = 9": ("ok", 1),  # no row to count gives a row too
        ask.format("*") + "name = '= ''a'''": ("ok", 1), ask.format("*") + "name LIKE '= %' AND qty = 1": ("empty", 0),
        ask.format("*") + "name = 'a'": ("ok", 1), ask.format("*") + "name = 'b'": ("ok", 1),
        ask.format("store = 1") + "true": ("ok", 3), ask.format("store = 2") + "true": ("ok", 3),
        ask.format("1 / (store - 1) AS x") + "store = 1": ("error", None), ask.format("1 / (store - 1) AS x") + "store = 2": ("ok", 1),
    }
    assert len(consensus.candidate_groups(list(expected))) == 7
    for folder in (None, scratch):
        got = {r.sql: (r.status, r.rows) for r in consensus.run_candidates(spark, list(expected), 2, folder).collect()}
        assert got == expected


def test_candidates_that_differ_in_their_condition_read_the_lines_once(spark, scratch):
    from tillscope.operators import consensus
    spark.createDataFrame([(1, "a", 2), (1, "b", 3), (2, "c", None)], "store int, name string, qty int").createOrReplaceTempView("made_up_lines")
    by_store, total, every = "SELECT store, SUM(qty) AS units FROM made_up_lines WHERE {} GROUP BY store", "SELECT COUNT(*) AS n FROM made_up_lines WHERE {}", "SELECT * FROM made_up_lines WHERE {}"
    expected = {
        by_store.format("qty >= 2 AND qty < 3"): ("ok", 1), by_store.format("qty IS NULL OR name LIKE '%a%'"): ("ok", 2), by_store.format("qty > 5"): ("empty", 0),
        total.format("name LIKE 'a%'"): ("ok", 1), total.format("qty > 5"): ("ok", 1),  # no row to count gives a row too
        total.format("qty > 1) AND (qty < 3"): ("error", None), total.format("1 / (store - 1) > 0"): ("error", None),
        every.format("qty > 2"): ("ok", 1), every.format("qty > 1"): ("ok", 2),
    }
    groups = consensus.candidate_groups(list(expected))
    assert sorted(map(len, groups)) == [1, 1, 3, 4]
    assert {r["result"]: r["n"] for r in consensus.analysed(spark, groups[0])[0].groupBy("result").agg({"*": "count"}).toDF("result", "n").collect()} == {0: 1, 1: 2}
    for folder in (None, scratch):
        got = {r.sql: (r.status, r.rows) for r in consensus.run_candidates(spark, list(expected), 2, folder).collect()}
        assert got == expected


def test_stored_results_merge_like_frames(spark, scratch):
    from tillscope.operators import consensus
    texts = ["SELECT id AS k, id * 2 AS v FROM range(1500)", "SELECT id AS k, id AS w FROM range(10) UNION ALL SELECT NULL, 7",
             "SELECT id AS z FROM range(5)", "SELECT IF(id % 4 = 3, NULL, id % 4) AS k, id AS u FROM range(40)", "SELECT 1.50 AS w, 'a,b' AS t", "SELECT 1.0 AS w, NULL AS k, 2 AS y"]
    status = {r.sql: r for r in consensus.run_candidates(spark, texts, 2, scratch).collect()}
    results = spark.createDataFrame([(r.result, r.columns) for r in status.values()], "result long, columns array<string>")
    orders = [[1, 0, 2, 3], [3, 1, 2], [1, 3, 4, 0, 5], [4, 5], [2], [1, 1]]
    ids = [[status[texts[i]].result for i in order] for order in orders]
    for limit in (30, 1000):
        merged, rows = consensus.fold_results(results, spark.read.schema(consensus.ROWS).parquet(f"{scratch}/*"), spark.createDataFrame([(i,) for i in ids], "results array<long>"), max_rows=limit)
        got = {tuple(r.results): r for r in jobs.render_contexts(merged, rows).collect()}
        for order, key in zip(orders, ids, strict=True):
            frame, steps = consensus.consensus_merge([spark.sql(texts[i]) for i in order], max_rows=limit)
            r = got[tuple(key)]
            assert r.skipped == [f"{s.index}:{s.action}" for s in steps if s.action not in ("start", "merged")]
            assert (r.columns, r.n, r.merged) == (frame.columns, frame.count(), len(steps) - len(r.skipped))
            lines = sorted(",".join("" if v is None else f'"{v}"' if "," in str(v) else str(v) for v in row) for row in frame.collect())
            assert r.context.splitlines()[1:] == lines[:50] or r.context == ",".join(frame.columns) + "\n" + "\n".join(lines[:r.shown_rows])


def test_lines_are_repeated_only_for_conditions_that_they_meet(spark):
    spark.range(4).createOrReplaceTempView("numbered")
    lines = consensus.lines_by_condition("numbered", {3: "id < 2", 5: "id = 1", 8: "id > 200", 9: "id > NULL"})
    got = [tuple(r) for r in spark.sql(f"SELECT id, met_condition FROM {lines} ORDER BY ALL").collect()]
    assert got == [(0, 3), (1, 3), (1, 5), (2, None), (3, None)]


def test_broken_texts_that_differ_in_a_value_are_parsed_once(spark, monkeypatch):
    # Made-up broken texts.
    tried, analysed = [], consensus.analysed
    monkeypatch.setattr(consensus, "analysed", lambda spark, group: tried.append(group) or analysed(spark, group))
    texts = [f"Here is the query: SELECT id FROM numbered WHERE id = {i}" for i in range(40)]
    assert {r.status for r in consensus.run_candidates(spark, texts).collect()} == {"error"}
    assert len(tried) == 1
