"""Join documents whose sets of word n-grams have a high Jaccard similarity, and name their groups.

The documents form the rows of a sparse matrix and the n-grams its columns. The columns are dealt
into so many blocks that two similar rows, which may differ in few columns only, are equal in at
least one of them; how many follows from the rows' sizes. Only rows that are equal in a block meet.
First every row meets the lowest one of its block. Where that leaves rows of one block in different
groups, their overlaps are summed up as a product of the block's rows, and pairs below the bound that
their sizes set are dropped. Links inside a known group need no counting, so copies never make pairs.

Tables of documents and groups grow with the corpus, so they meet in sort-merge joins: a broadcast one would
have to fit in the driver's memory. Only the ids that choose texts may be broadcast while they are few, as texts are costly to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillscope.llm.components import components
from tillscope.llm.tables import written
from tillscope.llm.words import SPACED_LOWER, Texts, mixed, shingles, texts, words
from tillscope.sources.tables import table_path

#: Deals of the columns that are tried until few blocks of a document are empty.
DEALS = 4
#: Documents of neighbouring blocks that are compared in one task; more are split into pairs of parts.
TOGETHER = 1000
_HALF = np.uint64(32)


def _sums(codes: np.ndarray, slot: np.ndarray, n: int) -> np.ndarray:
    """A code for the set of ``codes`` in each slot."""
    low = np.bincount(slot, codes & np.uint64(0xFFFFFFFF), n).astype(np.uint64)
    high = np.bincount(slot, codes >> _HALF, n).astype(np.uint64)
    return mixed(low + mixed(high + np.uint64(1)))


def ngram_sets(part: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, ordered by text: codes, number of n-grams by text, and a code for each text's whole set."""
    codes, text = shingles(words(part, SPACED_LOWER), size)
    n = len(part.offsets) - 1
    _, once = np.unique(mixed(codes + text.astype(np.uint64)), return_index=True)
    once.sort()
    codes, text = codes[once], text[once]
    return codes, np.bincount(text, minlength=n), _sums(codes, text, n)


def bands(most: int, similarity: int) -> np.ndarray:
    """Lowest size of each band; similar sets are in the same or in neighbouring bands."""
    found = [1]
    while found[-1] <= most:
        found.append(found[-1] * 100 // similarity + 1)
    return np.array(found)


def block_keys(codes: np.ndarray, sizes: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the blocks of each text, the number of each one's text, its deal, and how many codes of that deal the text can do without.

    Similar sets that aren't equal share a code of some deal, even if each leaves out so many of the deal's codes, those that come last in one order of all codes.
    """
    first = np.cumsum(sizes) - sizes
    limits = bands(int(sizes.max(initial=1)) * 2, similarity)
    band = np.searchsorted(limits, sizes, "right") - 1
    keys, owners, deals, spares = [], [], [], []
    for lower in (0, 1):  # as the smaller or as the larger one of a pair
        level = band - lower
        # Sets of these bands that are similar differ in no more n-grams than this.
        differ = (limits[np.maximum(level, 0) + 1] - 1) * (100 - similarity) // similarity
        open_ = np.flatnonzero((sizes > 0) & (level >= 0) & (differ > 0))
        for deal in range(DEALS):
            spare = 1 + differ[open_] // 12
            blocks = differ[open_] + 1 + spare
            start = np.cumsum(blocks) - blocks
            n = sizes[open_]
            own = codes[np.repeat(first[open_] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]
            dealt = mixed(own + np.uint64(deal)) >> _HALF
            slot = np.repeat(start, n) + ((dealt * np.repeat(blocks, n).astype(np.uint64)) >> _HALF).astype(np.int64)
            total = int(blocks.sum())
            of = np.repeat(np.arange(len(open_)), blocks)
            filled = np.bincount(slot, minlength=total) > 0
            # Two similar sets have more equal blocks than are spare. If a set has no more empty ones, an equal one has n-grams.
            unfilled = np.bincount(of, ~filled, len(open_)).astype(np.int64)
            empty = unfilled > spare
            use = filled | (empty[of] if deal == DEALS - 1 else False)
            place = (np.arange(total) - start[of]).astype(np.uint64) + (level[open_][of].astype(np.uint64) << _HALF) + np.uint64(deal << 60)
            keys.append(mixed(_sums(own, slot, total) + mixed(place))[use])
            owners.append(open_[of[use]])
            deals.append(np.full(len(owners[-1]), 2 * deal + lower))
            spares.append(np.maximum(spare - unfilled, 0)[of[use]])
            open_ = open_[empty]
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(deals), np.concatenate(spares)


def _linked(both: np.ndarray | int, a: np.ndarray, b: np.ndarray, similarity: int) -> np.ndarray:
    return 100 * both >= similarity * (a + b - both)


def groups_in_block(sets: list[np.ndarray], group: np.ndarray, similarity: int) -> np.ndarray:
    """Lowest row that each row can reach, by links between rows of different groups and by the groups."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column) > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    _, reach = np.unique(group, return_inverse=True)
    width = 2048
    by = np.argsort(column, kind="stable")
    row, column = row[by], column[by]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [at, at + width])
        dense = np.zeros((len(sets), width), np.float32)
        dense[row[a:b], column[a:b] - at] = 1
        both += dense @ dense.T
    link = _linked(both.astype(np.int64), sizes[:, None], sizes[None, :], similarity) | (reach[:, None] == reach[None, :])
    lowest = np.arange(len(sets))
    while True:
        now = np.where(link, lowest[None, :], len(sets)).min(1)
        now = now[now]
        if (now == lowest).all():
            return lowest
        lowest = now


def similar_documents(docs: DataFrame, size: int = 5, similarity: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document the number of its distinct n-grams of ``size`` words and the smallest id that it reaches by links.

    Two documents are linked if their sets' Jaccard similarity is at least ``similarity`` percent.
    Words are in lower case and stand between white space; fewer than ``size`` words are one n-gram.
    Texts without words and NULL have an empty set and are linked with nothing. Repeated rows each
    give a row. Result columns: id, n_ngrams, component_id.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                _, n, node = ngram_sets(part, size)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.rows.start:part.rows.stop], pa.array(n), pa.array(node.view(np.int64))], ["id", "n", "node"])

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task emits equal sets once
        for batch in batches:
            for part in texts(batch.column(0)):
                codes, n, node = ngram_sets(part, size)
                new = np.zeros(len(n), bool)
                for i, x in enumerate(node.tolist()):
                    new[i] = x not in seen
                    seen.add(x)
                keys, owner, deal, spare = block_keys(codes[np.repeat(new, n)], n[new], similarity)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(node[new][owner].view(np.int64)), pa.array(spare << 8 | deal)], ["key", "node", "deal"])

    sizes = written(rows.mapInArrow(sized, "id long, n long, node long"), "ngram-sets")
    in_block, in_deal = Window.partitionBy("key"), Window.partitionBy("node", "deal").orderBy(F.desc("rows"), "key")
    ends = {"low": F.min("node").over(in_block), "high": F.max("node").over(in_block)}
    # Unrelated documents with a passage in common are equal in a few blocks at most, and those that many share are left out first.
    blocks = (rows.select("text").mapInArrow(keyed, "key long, node long, deal long").withColumns(ends | {"rows": F.count("*").over(in_block)}).where("low <> high")
              .dropDuplicates(["key", "node", "deal"]).withColumn("place", F.row_number().over(in_deal)).where(F.col("place") > F.shiftright("deal", 8)).select("key", "node"))
    blocks = written(blocks.withColumns(ends).where("low <> high").select("key", "node", "low"), "equal-blocks")

    # Sets of the documents that meet any other; one document stands for all with an equal set.
    meeting = blocks.select("node").distinct().join(sizes.groupBy("node").agg(F.min("id").alias("id")).hint("merge"), "node")

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(0)):
                codes, n, node = ngram_sets(part, size)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n))).astype(np.int32)), pa.array(codes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), lists], ["node", "ngrams"])

    sets = written(rows.join(meeting.select("id").distinct(), "id", "left_semi").select("text").mapInArrow(listed, "node long, ngrams array<long>")
                   .dropDuplicates(["node"]), "meeting-sets")
    pairs = blocks.where("node <> low").select("node", "low").distinct()
    both = F.size(F.array_intersect("ngrams", "others"))
    links = (pairs.join(sets.hint("merge"), "node").join(sets.select(F.col("node").alias("low"), F.col("ngrams").alias("others")).hint("merge"), "low")
             .where(100 * both >= similarity * (F.size("ngrams") + F.size("others") - both)).select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = written(links, "links")
    known = written(components(links), "groups")

    grouped = blocks.join(known.hint("merge"), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    open_ = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows"))
             .where("low <> high AND rows > 2").select("key", "low"))
    open_ = written(grouped.join(open_.hint("merge"), "key").select("node", "component", "low").distinct(), "open-blocks")
    # Blocks that share a group are looked at together, so each set is read once. Parts i and j of a large cluster meet in the task (i, j).
    near = components(open_.select(F.col("component").alias("a"), F.col("low").alias("b"))).toDF("component", "cluster")
    members = written(open_.select("node", "component").distinct().join(near.hint("merge"), "component"), "open-clusters")
    parts = members.groupBy("cluster").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (members.join(parts.hint("merge"), "cluster").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component").join(sets.hint("merge"), "node"))

    def compared(block: pd.DataFrame) -> pd.DataFrame:
        group = block["component"].to_numpy()
        reach = groups_in_block([np.asarray(s) for s in block["ngrams"]], group, similarity)
        return pd.DataFrame({"a": group, "b": group[reach]})

    # Links between whole groups, each of which counts as one node from here on.
    joined = written(components(dealt.groupBy("cluster", "i", "j").applyInPandas(compared, "a long, b long")), "joined-groups")
    found = (known.join(joined.toDF("component", "joined").hint("merge"), "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
             .union(joined).distinct())
    named = sizes.where("n > 0").join(found.hint("merge"), "node", "left").select("id", "node", "n", F.coalesce("component", "node").alias("component"))
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return (named.join(lowest.hint("merge"), "component").select("id", F.col("n").alias("n_ngrams"), "component_id")
            .union(sizes.where("n = 0").select("id", "n", F.col("id").alias("component_id"))))


def ngram_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 % common three-word n-grams."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return similar_documents(docs, size=3, similarity=90).select(F.col("id").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"), "component_id")
