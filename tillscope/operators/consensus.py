"""Running generated SQL candidates and merging their results.

A question is answered by several SQL candidates. Each is run against the sales view; the
successful results are folded left to right with natural joins, skipping a step when a shared
column has too many distinct values or the join would be too large. Only SQL texts and guard
counts reach the Spark driver; every result stays a distributed DataFrame.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillscope.llm.tables import written

DEFAULT_MAX_DISTINCT = 1000
DEFAULT_MAX_ROWS = 5_000_000
DEFAULT_RESULT_CAP = 50_000

# Functions that reach outside SQL (Java reflection) are refused before anything runs.
_FORBIDDEN = re.compile(r"\b(reflect|java_method|try_reflect)\s*\(", re.IGNORECASE)

STATUS_SCHEMA = StructType([
    StructField("sql", StringType(), False), StructField("status", StringType(), False),
    StructField("rows", LongType(), True), StructField("columns", ArrayType(StringType()), True),
    StructField("result", LongType(), False),
])


def natural_join(frames: list[DataFrame]) -> DataFrame:
    """Inner-join frames left to right on all shared column names; NULL matches NULL.

    Duplicated keys multiply as in any inner join. Output columns: the left frame's, then the
    right frame's columns that are not shared.
    """
    return reduce(_join_pair, frames)


def _join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("frames share no column")
    renamed = right.select(*[F.col(f"`{c}`").alias(f"__r_{i}") if c in shared else F.col(f"`{c}`")
                             for i, c in enumerate(right.columns)])
    rname = {c: f"__r_{i}" for i, c in enumerate(right.columns) if c in shared}
    cond = reduce(lambda a, b: a & b, [left[f"`{c}`"].eqNullSafe(renamed[rname[c]]) for c in shared])
    return left.join(renamed, cond, "inner").drop(*rname.values())


def column_cardinality(df: DataFrame, limit: int = DEFAULT_MAX_DISTINCT) -> DataFrame:
    """Exact number of distinct non-NULL values of every column, with a flag above ``limit``.

    Each column is counted in its own branch (one pruned column per scan branch, partial
    de-duplication before the shuffle) and the branches are stacked.
    """
    parts = [df.select(F.col(f"`{c}`").alias("v")).where(F.col("v").isNotNull()).distinct()
             .agg(F.count(F.lit(1)).alias("distinct_values"))
             .select(F.lit(c).alias("column_name"), "distinct_values")
             for c in df.columns]
    out = reduce(DataFrame.unionAll, parts)
    return out.withColumn("over_limit", F.col("distinct_values") > limit)


def result_cap(df: DataFrame, n: int = DEFAULT_RESULT_CAP, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows of a result in a stated order (all columns ascending by default)."""
    order = order or [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)


def join_size(left: DataFrame, right: DataFrame, keys: list[str]) -> int:
    """Rows an inner null-safe join on ``keys`` would produce, without building it.

    Both sides are counted per key (partial aggregation), the key counts are joined and the
    products summed: the work is proportional to the distinct keys, not to the join output.
    """
    lc = left.groupBy(*[F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("l"))
    rc = right.groupBy(*[F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("r"))
    cond = reduce(lambda a, b: a & b, [lc[f"k{i}"].eqNullSafe(rc[f"k{i}"]) for i in range(len(keys))])
    total = lc.join(rc, cond).agg(F.sum(F.col("l") * F.col("r"))).first()[0]
    return int(total or 0)


def distinct_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Exact distinct non-NULL counts of ``columns`` in one job."""
    if not columns:
        return {}
    row = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return {c: int(row[f"c{i}"]) for i, c in enumerate(columns)}


@dataclass
class MergeStep:
    index: int
    action: str  # 'start', 'merged' or a reason for skipping
    rows: int | None = None


def consensus_merge(frames: list[DataFrame], max_distinct: int = DEFAULT_MAX_DISTINCT,
                    max_rows: int = DEFAULT_MAX_ROWS,
                    row_counts: list[int] | None = None) -> tuple[DataFrame | None, list[MergeStep]]:
    """Fold candidate results with natural joins, in candidate order, under two guards.

    A candidate is skipped when it shares no column with the current result, when a shared
    column has more than ``max_distinct`` distinct values on either side, or when the join would
    have ``max_rows`` rows or more. An empty join is accepted. No candidates gives ``None``.

    ``row_counts`` (the frames' row counts, when known) settle most guards without a job: a side
    of at most ``max_distinct`` rows cannot hold more distinct values, and a product of row
    counts below ``max_rows`` bounds the join. Only undecided guards run their aggregation, so
    the decisions are the same as with every count computed.
    """
    if not frames:
        return None, []
    bounds = list(row_counts) if row_counts is not None else [None] * len(frames)
    current, current_bound, steps = frames[0], bounds[0], [MergeStep(0, "start")]
    for i, frame in enumerate(frames[1:], start=1):
        shared = [c for c in current.columns if c in frame.columns]
        if not shared:
            steps.append(MergeStep(i, "no_shared_column"))
            continue
        too_many = False
        for side, bound in ((current, current_bound), (frame, bounds[i])):
            if bound is not None and bound <= max_distinct:
                continue
            if any(v > max_distinct for v in distinct_counts(side, shared).values()):
                too_many = True
                break
        if too_many:
            steps.append(MergeStep(i, "too_many_distinct"))
            continue
        if current_bound is not None and bounds[i] is not None and current_bound * bounds[i] < max_rows:
            size, exact = current_bound * bounds[i], False
        else:
            size, exact = join_size(current, frame, shared), True
            if size >= max_rows:
                steps.append(MergeStep(i, "join_too_large", size))
                continue
        current = _join_pair(current, frame)
        current_bound = size
        steps.append(MergeStep(i, "merged", size if exact else None))
    return current, steps


#: Queries that one Spark job answers.
TOGETHER = 16

# What stands in quotes or comments, or else a value that something is compared with by '='.
_COMPARED = re.compile(r"""'[^']*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?<![<>!=])=\s*(?:('[^']*')(?!\s*')|([0-9]{1,9})(?![\w.]))""", re.DOTALL)
# Of a candidate with one filter on one table: what stands before the filter, the table, the condition and what follows it.
_FILTERED = re.compile(r"""(SELECT\b(?:'[^']*'|[^'])*?\bFROM\s+)(\w+)\s+WHERE\b((?:'[^']*'|[^'])*?)((?:\b(?:GROUP|HAVING|WINDOW|ORDER|SORT|DISTRIBUTE|CLUSTER|LIMIT|OFFSET)\b(?:'[^']*'|[^'])*)?)""", re.IGNORECASE)
# More than one query in a candidate, comments, quoted names, or a '*' that stands for all columns.
_NOT_PLAIN = re.compile(r"""\bSELECT\b.*\bSELECT\b|\b(?:UNION|INTERSECT|EXCEPT|MINUS)\b|--|/\*|[\\"`]|(?<!\bCOUNT)\(\s*\*|(?:[,.]|\bSELECT|\bDISTINCT|\bALL)\s*\*""", re.IGNORECASE | re.DOTALL)
ROWS = "result long, cells array<string>, keys array<string>"


def wrap_candidate(sql: str) -> str:
    """Embed one candidate as a subquery, so that only a single read-only query can parse."""
    return f"SELECT * FROM (\n{sql}\n) AS candidate"


def with_choices(sql: str) -> tuple[str, tuple[str, ...]]:
    """A candidate with columns of ``choices`` in place of the values that it compares with by '=', and these values."""
    values: list[str] = []

    def column(found: re.Match) -> str:
        value = found[1] or found[2]
        if value is None:
            return found[0]
        values.append(value)
        return f"= choices.{'text' if found[1] else 'number'}_{len(values)}"

    return (sql, ()) if "\\" in sql else (_COMPARED.sub(column, sql), tuple(values))


def filter_parts(sql: str) -> tuple[str, str, str, str] | None:
    """A candidate's text before its filter, its table, its condition and the text after that; None if it isn't a single plain query with a filter."""
    found = None if _NOT_PLAIN.search(sql) else _FILTERED.fullmatch(sql.strip())
    return found and found.groups()


def candidate_groups(sqls: list[str]) -> list[dict[int, str]]:
    """Candidates by their place in ``sqls``; those that differ only in values compared by '=' stand together.

    Of the others, up to ``TOGETHER`` that differ only in the condition of their filter do.
    """
    groups: dict[str, dict[int, str]] = {}
    for i, sql in enumerate(sqls):
        groups.setdefault(with_choices(sql)[0], {})[i] = sql
    found: list[dict[int, str]] = []
    filtered: dict[tuple[str, str, str], dict[int, str]] = {}
    for group in groups.values():
        parts = filter_parts(next(iter(group.values()))) if len(group) == 1 else None
        if parts is None:
            found.append(group)
            continue
        before, table, _, after = parts
        together = filtered.get((before, table, after))
        if together is None or len(together) == TOGETHER:
            together = filtered[before, table, after] = {}
            found.append(together)
        together |= group
    return found


def lines_by_condition(table: str, conditions: dict[int, str]) -> str:
    """SQL of the table's lines, each once for every condition that it meets, with its number as ``met_condition``, or once with NULL if it meets none."""
    met = ", ".join(f"IF({condition}, {i}L, -1L)" for i, condition in conditions.items())
    return f"(SELECT *, explode_outer(met_conditions) AS met_condition FROM (SELECT *, array_remove(array({met}), -1L) AS met_conditions FROM {table})) AS {table}"


def _by_condition(spark: SparkSession, group: dict[int, str]) -> DataFrame:
    """The rows of candidates that differ only in their condition; every line is read once and goes to the candidates whose condition it meets."""
    kinds = {tuple(spark.sql(wrap_candidate(sql)).dtypes) for sql in group.values()}
    if len(kinds) > 1:
        raise ValueError("the candidates have different columns")
    parts = {i: filter_parts(sql) for i, sql in group.items()}
    before, table, _, after = next(iter(parts.values()))
    lines = lines_by_condition(table, {i: condition for i, (_, _, condition, _) in parts.items()})
    return spark.sql(f"SELECT choices.place, candidate.* FROM (VALUES {', '.join(f'({i}L)' for i in group)}) AS choices(place), "
                     f"LATERAL (\n{before}{lines} WHERE met_condition = choices.place {after}\n) AS candidate")


class NoQueries(ValueError):
    """None of a group's candidates can be parsed."""


def analysed(spark: SparkSession, group: dict[int, str]) -> tuple[DataFrame, list[str]]:
    """The rows of a group's candidates with their place as first column, and the names of the other columns.

    Several candidates are one query, joined to a table of their values or conditions, so that the sales lines are read once for all.
    Raises an error if the candidates can't be answered together, and ``NoQueries`` if none of them is a query.
    """
    if any(_FORBIDDEN.search(sql) for sql in group.values()):
        raise ValueError("not a query")
    first, sql = next(iter(group.items()))
    alike = len({with_choices(s)[0] for s in group.values()}) == 1
    try:
        rows = spark.sql(wrap_candidate(sql))
    except ParseException as error:
        # Texts that differ only in a value are all parsed alike.
        raise (NoQueries if alike else ValueError)("not a query") from error
    types, names = rows.dtypes, rows.columns
    if len(group) == 1:
        rows = rows.select(F.lit(first).cast("long"), "*")
    elif not alike:
        rows = _by_condition(spark, group)
    else:
        query, values = with_choices(sql)
        columns = re.findall(r"= choices\.(\w+)", query)
        if len(columns) != len(values):
            raise ValueError("choices is a name of the candidates' own")
        table = ", ".join(f"({', '.join([f'{i}L', *with_choices(s)[1]])})" for i, s in group.items())
        rows = spark.sql(f"SELECT choices.place, candidate.* FROM (VALUES {table}) AS choices(place, {', '.join(columns)}), LATERAL (\n{query}\n) AS candidate")
    if len(group) > 1 and rows.dtypes[1:] != types:
        raise ValueError("a value is part of the result's columns")
    return rows.toDF("result", *[f"c{i}" for i in range(len(names))]), names


def _key(column: str, kind: str) -> Column:
    """Text that equal values share, also if one is a whole number and the other a decimal, or one a date and the other a time."""
    value = F.col(column)
    if kind == "date":
        return value.cast("timestamp_ntz").cast("string")
    if kind in ("float", "double"):
        value = F.when(F.abs(value).between(1e7, 1e19), value.cast("decimal(38,18)").cast("string")).otherwise(value.cast("string"))
    elif not kind.startswith("decimal"):
        return value.cast("string")
    return F.when(F.col(column) == 0, "0").otherwise(F.regexp_replace(value.cast("string"), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1"))


def result_rows(rows: DataFrame) -> DataFrame:
    """Rows of ``analysed`` in one form for all results: each cell as CSV text, and as a key to compare it by."""
    kinds = rows.dtypes[1:]
    text = [F.when(F.col(c).isNull(), "").otherwise(F.to_csv(F.struct(F.col(c).cast("string")))) for c, _ in kinds]
    return rows.select("result", F.array(*text).alias("cells"), F.array(*[_key(c, k) for c, k in kinds]).alias("keys"))


def _answer(spark: SparkSession, groups: list[dict[int, str]], out_dir: str | None) -> dict[int, tuple[str, int | None, list[str] | None]]:
    """('ok' | 'empty' | 'error', rows, columns) of each candidate by its place; one Spark job answers all groups that are queries.

    Every column of every row is evaluated, so run-time errors in any column surface here. If anything fails,
    smaller and smaller parts run on their own, until only the candidates that fail are left.
    """
    names, jobs, queries, singles, found = {}, None, [], [], {}
    for group in groups:
        try:
            rows, columns = analysed(spark, group)
        except Exception as error:  # a failing candidate is an expected outcome
            if len(group) == 1 or isinstance(error, NoQueries):
                found |= dict.fromkeys(group, ("error", None, None))
            else:
                singles += [{i: sql} for i, sql in group.items()]
            continue
        queries.append(group)
        names |= dict.fromkeys(group, columns)
        part = result_rows(rows) if out_dir else rows.select("result", F.length(F.to_json(F.struct("*"))).alias("width")).groupBy("result").agg(F.count("*").alias("n"), F.sum("width"))
        jobs = part if jobs is None else jobs.union(part)
    for at in range(0, len(singles), TOGETHER):
        found |= _answer(spark, singles[at:at + TOGETHER], out_dir)
    if jobs is None:
        return found
    try:
        if out_dir:
            folder = f"{out_dir}/{uuid.uuid4().hex}"
            jobs.write.parquet(folder)
            jobs = spark.read.schema(ROWS).parquet(folder).groupBy("result").agg(F.count("*").alias("n"))
        counts = {r["result"]: r["n"] for r in jobs.collect()}
    except Exception:  # as above, but while it runs
        if len(queries) == 1 and len(queries[0]) == 1:
            return found | dict.fromkeys(queries[0], ("error", None, None))
        if len(queries) == 1:
            queries = [{i: sql} for i, sql in queries[0].items()]
        half = (len(queries) + 1) // 2
        return found | _answer(spark, queries[:half], out_dir) | _answer(spark, queries[half:], out_dir)
    return found | {i: ("ok" if i in counts else "empty", counts.get(i, 0), columns) for i, columns in names.items()}


def run_candidates(spark: SparkSession, sqls: list[str], parallelism: int = 8, out_dir: str | None = None) -> DataFrame:
    """Status and row count of each distinct SQL text, with its columns and the number of its result.

    With ``out_dir`` the rows of all results are written to folders below it, in the form of ``result_rows``.
    Statements other than a query fail to parse inside a subquery and are never executed.
    Failing candidates are an expected outcome here, so PySpark's error log of the failing
    SQL text is kept quiet while they run; the failure is reported as the 'error' status.
    """
    unique = sorted(set(sqls))
    groups = candidate_groups(unique)
    context_log = logging.getLogger("SQLQueryContextLogger")
    level = context_log.level
    context_log.setLevel(logging.CRITICAL)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            parts = [groups[i:i + TOGETHER] for i in range(0, len(groups), TOGETHER)]
            found = {i: r for part in pool.map(lambda part: _answer(spark, part, out_dir), parts) for i, r in part.items()}
    finally:
        context_log.setLevel(level)
    return spark.createDataFrame([(sql, *found[i], i) for i, sql in enumerate(unique)], STATUS_SCHEMA)


def _at(places: str, values: str) -> Column:
    return F.transform(places, lambda i: F.get(values, i))


def _counts(rows: DataFrame) -> DataFrame:
    """Rows of each result, and the distinct values of each of its columns."""
    cells = rows.select("result", F.posexplode("keys").alias("at", "key")).groupBy("result", "at").agg(F.count("*").alias("n"), F.count_distinct("key").alias("d"))
    return cells.groupBy("result").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "d")))["d"].alias("distinct"))


FOLD = ("results array<long>, at int, result long, columns array<string>, n long, distinct array<long>, merged int, skipped array<string>, "
        "other long, other_n long, mine array<int>, its array<int>, rest array<int>, more array<string>")


def fold_results(results: DataFrame, rows: DataFrame, sequences: DataFrame, max_distinct: int = DEFAULT_MAX_DISTINCT,
                 max_rows: int = DEFAULT_MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """``consensus_merge`` of stored results for many sequences at once.

    ``results`` has the columns of each result, ``rows`` their rows, and ``sequences`` arrays ``results`` of their numbers. Each
    round joins every sequence's result so far with the next one that the guards let through, all in one join, and
    equal pairs of results once. Returns the sequences with ``columns``, ``n`` (rows), ``merged`` and ``skipped``, and the rows by ``result``.
    """
    facts = {r["result"]: (r["columns"], r["n"], r["distinct"]) for r in results.join(_counts(rows), "result").select("result", "columns", "n", "distinct").collect()}

    def advanced(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Takes the steps that counts decide, up to the next join."""
        for batch in batches:
            done = []
            for s in batch.to_dict("records"):
                todo, columns, distinct, skipped = (list(s[c]) for c in ("results", "columns", "distinct", "skipped"))
                at, n, merged, join = s["at"], s["n"], s["merged"], (None,) * 6
                if at == 0:
                    (columns, n, distinct), at, merged = facts[todo[0]], 1, 1
                while at < len(todo):
                    names, other_n, others = facts[todo[at]]
                    mine = [i for i, c in enumerate(columns) if c in names]
                    its = [names.index(columns[i]) for i in mine]
                    rest = [i for i, c in enumerate(names) if c not in columns]
                    if not mine:
                        skipped.append(f"{at}:no_shared_column")
                    elif max(*(distinct[i] for i in mine), *(others[i] for i in its)) > max_distinct:
                        skipped.append(f"{at}:too_many_distinct")
                    elif n:
                        join = (todo[at], other_n, mine, its, rest, [names[i] for i in rest])
                        break
                    else:
                        columns, distinct, merged = [*columns, *(names[i] for i in rest)], [*distinct, *(0 for _ in rest)], merged + 1
                    at += 1
                done.append((todo, at, s["result"], columns, n, distinct, merged, skipped, *join))
            yield pd.DataFrame(done, columns=fields).astype({"other": "Int64", "other_n": "Int64"})

    fields = [f.split()[0] for f in FOLD.split(", ")]
    none = F.array().cast("array<string>")
    state = sequences.select("results", F.lit(0).alias("at"), F.col("results")[0].alias("result"), none.alias("columns"), F.lit(0).cast("long").alias("n"),
                             F.array().cast("array<long>").alias("distinct"), F.lit(0).alias("merged"), none.alias("skipped"))
    while True:
        state = written(state.mapInPandas(advanced, FOLD), "folds")
        pairs = written(state.where("other IS NOT NULL").select("result", "other", "n", "other_n", "mine", "its", "rest").dropDuplicates(["result", "other"]), "pairs")
        if pairs.isEmpty():
            return state, rows
        left = pairs.join(rows, "result").select("result", "other", "rest", "n", "other_n", _at("mine", "keys").alias("key"), "cells", "keys")
        right = pairs.join(rows.withColumnRenamed("result", "other"), "other").select(
            "result", "other", "n", "other_n", _at("its", "keys").alias("key"), _at("rest", "cells").alias("more_cells"), _at("rest", "keys").alias("more_keys"))
        # Only a product of row counts that reaches the limit leaves open how large the join is.
        open_, by = F.col("n") * F.col("other_n") >= max_rows, ["result", "other", "key"]
        refused = pairs.where("false").select("result", "other")
        if not pairs.where(open_).isEmpty():
            sizes = left.where(open_).groupBy(by).agg(F.count("*").alias("l")).join(right.where(open_).groupBy(by).agg(F.count("*").alias("r")), by)
            refused = written(sizes.groupBy("result", "other").agg(F.sum(F.col("l") * F.col("r")).alias("size")).where(F.col("size") >= max_rows).select("result", "other"), "refused")
            left = left.join(refused, ["result", "other"], "left_anti")
        new = F.xxhash64("result", "other")
        joined = written(left.drop("n", "other_n").join(right.drop("n", "other_n"), by).select(
            new.alias("result"), F.concat("cells", "more_cells").alias("cells"), F.concat("keys", "more_keys").alias("keys")), "merged-results")
        rows = rows.union(joined)
        no, step = F.col("refused").isNotNull(), F.col("other").isNotNull()
        old = (state.join(refused.withColumn("refused", F.lit(True)), ["result", "other"], "left").withColumn("new", F.when(step & ~no, new))
               .join(_counts(joined).toDF("new", "new_n", "new_distinct"), "new", "left"))
        took = F.col("new").isNotNull()
        wider = F.when(took, F.concat("columns", "more")).otherwise(F.col("columns"))
        state = old.select(
            "results", (F.col("at") + step.cast("int")).alias("at"), F.coalesce("new", "result").alias("result"), wider.alias("columns"),
            F.when(took, F.coalesce("new_n", F.lit(0))).otherwise(F.col("n")).alias("n"),
            F.when(took, F.coalesce("new_distinct", F.transform(wider, lambda _: F.lit(0).cast("long")))).otherwise(F.col("distinct")).alias("distinct"),
            (F.col("merged") + took.cast("int")).alias("merged"),
            F.when(no, F.concat("skipped", F.array(F.concat(F.col("at").cast("string"), F.lit(":join_too_large"))))).otherwise(F.col("skipped")).alias("skipped"))
