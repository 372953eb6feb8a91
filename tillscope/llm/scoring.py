"""Log-probability of a text under a model that predicts it bit by bit.

Words seen more than once are leaves of a Huffman tree. Any other word is an escape leaf, then its share of
the words counted there or, if the training texts lack it, its bytes. Each step down a tree is predicted
from three counts: of the node, of the node after the word before, and of the node after the two words before.
A logistic mixer adds these predictions with weights that a gate selects by depth and by how often the
contexts were seen; an adaptive map of observed outcomes refines the result.

Symbols are dealt out by the word before them, so that a task holds all counts of its contexts, however many
the training texts have. Each task learns its mixer from all training symbols that it holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.folds import fold
from tillscope.llm.tables import shuffles_freed, written
from tillscope.llm.words import SPACED_LOWER, Texts, mixed, texts, words
from tillscope.sources.tables import table_path

#: Leaves of the tree, the commonest words; all others have their probabilities under the escape leaf.
TREE_WORDS = (1 << 17) - 2
#: Symbols that are predicted together; those after a word with more of them are shared out.
TOGETHER = 500_000
SLICE = 1 << 22
RATE = 0.3
#: Steps between two changes of the mixer's weights.
BATCH = 4096
END, ESCAPE = np.uint64(1), np.uint64(2)
_PLACE = np.uint64((1 << 18) - 1)
_HALF = np.uint64(32)
_OTHER = np.uint64((1 << 31) - 1)
_STEPS = 33


class Tree(NamedTuple):
    """Leaves in order, so that those below a node stand together. codes: sorted, with the place and count of each one's leaf.

    bits: ways to each leaf, from the highest bit; depth: their number; zero, one: how often each way was taken at the leaf's nodes, from first on.
    """

    codes: np.ndarray
    place: np.ndarray
    count: np.ndarray
    bits: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    zero: np.ndarray
    one: np.ndarray

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each code, and whether the tree has it."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return at, self.codes[at] == codes


def build_tree(codes: np.ndarray, counts: np.ndarray) -> Tree:
    by = np.argsort(codes)
    codes, counts = codes[by], counts[by].astype(np.int64)
    size = len(codes)
    heap = [(int(n), i) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    parent, way, total, new = np.zeros(2 * size, np.int64), np.zeros(2 * size, np.uint64), np.zeros((2, 2 * size)), size
    while len(heap) > 1:
        (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[a], parent[b], way[b] = new, new, 1
        total[:, new] = n, m
        heapq.heappush(heap, (n + m, new))
        new += 1
    at, leaf, steps = np.arange(size), np.arange(size), []
    bits, depth = np.zeros(size, np.uint64), np.zeros(size, np.int64)
    while len(leaf := leaf[at != new - 1]):
        at = at[at != new - 1]
        bits[leaf] = (bits[leaf] >> np.uint64(1)) | (way[at] << np.uint64(63))
        depth[leaf] += 1
        at = parent[at]
        steps.append((leaf, at))
    order = np.argsort(bits, kind="stable")
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    first = np.concatenate(([0], np.cumsum(depth[order])))
    node = np.zeros(first[-1], np.int64)
    for up, (leaf, at) in enumerate(steps, 1):
        node[first[place[leaf]] + depth[leaf] - up] = at
    return Tree(codes, place, counts, bits[order], depth[order], first[:-1], total[0, node].astype(np.float32), total[1, node].astype(np.float32))


class Symbols(NamedTuple):
    """Symbols of each text and an end after it. text: its text; contexts: of one value for each symbol, those of the shorter context and of what the longer one has before it."""

    code: np.ndarray
    text: np.ndarray
    contexts: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

    @property
    def near(self) -> np.ndarray:
        """Codes of the shorter contexts."""
        return self.contexts(self.code)[0]

    @property
    def far(self) -> np.ndarray:
        """Codes of the longer contexts."""
        return joined(*self.contexts(self.code))


def joined(near: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mixed(near + (before << _HALF | before >> _HALF))


def word_symbols(part: Texts) -> Symbols:
    """Words, after one word and after two."""
    found, n = words(part, SPACED_LOWER), len(part.offsets) - 1
    code = np.full(len(found.codes) + n, END)
    code[np.arange(len(found.codes)) + found.text_of()] = found.codes
    starts = found.first[:-1] + np.arange(n)

    def contexts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        end = values[-1:]
        near = np.concatenate((end, values[:-1]))
        before = np.concatenate((end, near[:-1]))
        before[starts] = end
        return near, before

    return Symbols(code, np.repeat(np.arange(n), np.diff(found.first) + 1), contexts)


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def byte_symbols(part: Texts) -> Symbols:
    """Bytes of single words and a space, after three bytes and after five."""
    n = np.diff(part.offsets) + 1
    text = np.repeat(np.arange(len(n)), n)
    code = np.full(len(text), np.uint64(32))
    code[np.arange(len(part.data)) + np.repeat(np.arange(len(n)), n - 1)] = _LOWER[part.data]
    i = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)

    def contexts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near, before = np.zeros(len(values), np.uint64), np.zeros(len(values), np.uint64)
        for k in range(1, 6):
            to, at = (near, k - 1) if k < 4 else (before, k - 4)
            to[k:] += np.where(i[k:] >= k, values[:-k] + np.uint64(1), np.uint64(0)) << np.uint64(9 * at)
        return near, before

    return Symbols(code, text, contexts)


class _Order:
    """Leaves that follow each context, sorted and once each: those of a context below a node stand together at every depth.

    entry: number of each symbol's leaf; symbol: one symbol of each leaf.
    """

    def __init__(self, context: np.ndarray, place: np.ndarray, weight: np.ndarray, tree: Tree) -> None:
        # 46 bits of the code tell the contexts of one task apart.
        key = (context & ~_PLACE) | place.astype(np.uint64)
        by = np.argsort(key)
        key = key[by]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        start = np.flatnonzero(new)
        self.symbol, self.entry = by[start], np.empty(len(by), np.int64)
        self.entry[by] = np.cumsum(new) - 1
        self.weight = np.add.reduceat(weight[by].astype(np.float64), start)
        context, place = key[start] & ~_PLACE, place[self.symbol]
        self.on, self.bits, self.depth = np.arange(len(start)), tree.bits[place], tree.depth[place]
        # Steps shared with the leaf before; the mask keeps the highest bit from being rounded up.
        differ = self.bits[1:] ^ self.bits[:-1]
        shared = 64 - np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1]
        self.shared = np.concatenate(([-1], np.where(context[1:] == context[:-1], shared, -1))).astype(np.int8)

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For the leaves below this depth, the number of each one's node in its context; for each node, its first leaf and how often the context took either way."""
        below = np.flatnonzero(self.depth > depth)
        if len(below) < len(self.on):
            self.on, self.bits, self.depth, self.shared, self.weight = (x.take(below) for x in (self.on, self.bits, self.depth, self.shared, self.weight))
        new = self.shared < depth
        start = np.flatnonzero(new)
        one = np.add.reduceat(self.weight * self.way(depth), start)
        return np.cumsum(new) - 1, start, (np.add.reduceat(self.weight, start) - one).astype(np.float32), one.astype(np.float32)

    def way(self, depth: int) -> np.ndarray:
        return (self.bits >> np.uint64(63 - depth) & np.uint64(1)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Mixer:
    """Weights by gate for the steps of one depth, and the adaptive map that refines what they give."""

    def __init__(self) -> None:
        self.weights = np.tile(np.float32([0.4, 0.3, 0.3]), (16, 1))
        centres = _sigmoid(np.linspace(-8, 8, _STEPS))
        self.map = np.stack([1 - centres, centres]) * 20

    @staticmethod
    def inputs(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
        """Log-odds by context, and the gate."""
        seen = [sum((zero + one >= n).view(np.int8) for n in (1, 4, 32)) for zero, one in counts[1:]]
        return [np.log((one + np.float32(0.2)) / (zero + np.float32(0.2))) for zero, one in counts], (seen[0] * 4 + seen[1]).astype(np.int64)

    def mix(self, odds: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(self.weights[:, k].take(gate) * x for k, x in enumerate(odds)), -12, 12)

    @staticmethod
    def _bin(mix: np.ndarray) -> np.ndarray:
        return np.rint((np.clip(mix, -8, 8) + 8) * 2).astype(np.int64)

    def learn(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """One pass over the steps that the last counts hold, equal ones together; a step doesn't count for itself."""
        taken = [np.flatnonzero(n) for n in counts[-1]]
        way, weight = np.repeat((0, 1), [len(x) for x in taken]), np.concatenate([n.take(x) for n, x in zip(counts[-1], taken, strict=True)])
        odds, gate = self.inputs([tuple(np.concatenate([np.maximum(n.take(x) - np.float32(own == side), 0) for own, x in enumerate(taken)]) for side, n in enumerate(pair)) for pair in counts])
        parts = -(-len(way) // BATCH)
        for i in range(parts):  # each batch is spread over all contexts
            own, g, w, times = [x[i::parts] for x in odds], gate[i::parts], way[i::parts], weight[i::parts]
            mix = self.mix(own, g)
            error, n = (w - _sigmoid(mix)) * times, np.maximum(np.bincount(g, times, 16), 50)
            for k, x in enumerate(own):
                self.weights[:, k] += RATE * np.bincount(g, error * x, 16) / n
            self.map += np.bincount(self._bin(mix) + w * _STEPS, times, 2 * _STEPS).reshape(2, -1)

    def log10(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log-probabilities of both ways from each node."""
        mix = self.mix(*self.inputs(counts))
        one = (_sigmoid(mix) + (self.map[1] / self.map.sum(0)).astype(np.float32).take(self._bin(mix))) / 2
        return np.log(np.stack([1 - one, one])) * np.float32(1 / np.log(10))


class Given(NamedTuple):
    """How often leaves follow contexts whose symbols are shared out."""

    near: np.ndarray
    place: np.ndarray
    n: np.ndarray


def predicted(near: np.ndarray, far: np.ndarray, place: np.ndarray, train: np.ndarray, given: Given, tree: Tree) -> np.ndarray:
    """Log-probability of each symbol, given all symbols of its contexts; those of ``train`` are counted.

    Symbols with the same contexts and leaf have the same steps, which are taken once.
    """
    if not len(place):
        return np.zeros(0)
    counted = train & ~np.isin(near, given.near)
    short = _Order(np.concatenate((near, given.near)), np.concatenate((place, given.place)), np.concatenate((counted, given.n)), tree)
    long = _Order(far, place, train, tree)
    logs, after, first, node = np.zeros(len(long.on)), short.entry[long.symbol], tree.first[place[long.symbol]], np.zeros(len(short.on), np.int64)
    for depth in range(int(tree.depth[place].max())):
        node_of, _, *seen = short.level(depth)
        node[short.on] = node_of
        node_of, start, *own = long.level(depth)
        some = long.on.take(start)
        step, before = first.take(some) + depth, node.take(after.take(some))
        counts = [(tree.zero.take(step), tree.one.take(step)), (seen[0].take(before), seen[1].take(before)), tuple(own)]
        mixer = Mixer()
        mixer.learn(counts)
        logs[long.on] += mixer.log10(counts).ravel().take(node_of + long.way(depth) * len(start))
    return logs[long.entry]


def _blob(*columns: np.ndarray) -> bytes:
    """Columns by byte of their values, the lowest first: upper bytes are much alike and take little room once compressed."""
    return b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)


def _columns(blobs: list[bytes], *kinds: type) -> list[np.ndarray]:
    """The columns of all blobs, one after another."""
    widths = [np.dtype(k).itemsize for k in kinds]
    sizes = [len(b) // sum(widths) for b in blobs]
    found = [np.zeros((sum(sizes), w), np.uint8) for w in widths]
    to = 0
    for blob, n in zip(blobs, sizes, strict=True):
        at = 0
        for w, column in zip(widths, found, strict=True):
            column[to:to + n] = np.frombuffer(blob, np.uint8, n * w, at).reshape(w, n).T
            at += n * w
        to += n
    return [c.reshape(-1).view(k) for c, k in zip(found, kinds, strict=True)]


def model_logs(rows: DataFrame, symbols: Callable[[Texts], Symbols], tree: Tree, n_symbols: int, common: dict[int, int], trained: bool = True) -> DataFrame:
    """Log-probability of the ``rows`` (id, text, train) as their symbols' sum, with what the tree knows of them.

    ``common``: number of symbols after each context that has more than TOGETHER. Rows of ``train`` get a score of 0 unless ``trained``. Result columns: id, n_tokens, n_known, known_logs,
    n_bytes, others (codes that the tree lacks) and score.
    """
    shared, tasks = rows.sparkSession.sparkContext.broadcast(tree), np.uint64(max(1, -(-n_symbols // TOGETHER)))
    large = np.array(sorted(common), np.uint64)
    shares = np.array([-(-common[int(c)] // TOGETHER) for c in large], np.uint64)
    kind = rows.schema["id"].dataType.simpleString()
    about = f"id:{kind},n_tokens:bigint,n_known:bigint,known_logs:double,n_bytes:bigint,others:array<bigint>"
    schema = f"task long, start long, data binary, about array<struct<{about}>>"

    def is_large(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(large, near), max(len(large) - 1, 0))
        return at, (large[at] == near if len(large) else np.zeros(len(near), bool))

    def task_keys(near: np.ndarray, share: np.ndarray) -> np.ndarray:
        return mixed(near + share * np.uint64(0x9E3779B97F4A7C15))

    def places(at: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return shared.value.place[np.where(inside, at, np.searchsorted(shared.value.codes, ESCAPE))].astype(np.int32)

    def short_names(codes: np.ndarray, at: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Small numbers for what the tree knows, which take little room, and 31 bits of any other code: enough to tell the contexts of one task apart."""
        return np.where(inside, shared.value.place[at].astype(np.uint64), codes & _OTHER | _OTHER + np.uint64(1))

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
            for part in texts(batch.column(1), SLICE):
                of, size = symbols(part), len(part.offsets) - 1
                found, inside = shared.value.find(of.code)
                near, before = of.contexts(short_names(of.code, found, inside))
                context = of.near
                at, many = is_large(context)
                share = np.zeros(len(at), np.uint64)
                share[many] = mixed(before[many]) % shares[at[many]]
                task = (task_keys(context, share) >> _HALF) * tasks >> _HALF
                by = np.argsort(task << _HALF | near)
                task = task[by]
                cut = np.concatenate(([0], np.flatnonzero(np.diff(task)) + 1, [len(task)]))
                columns = [x[by] for x in (near.astype(np.uint32), before.astype(np.uint32), places(found, inside), (of.text * 2 + train[part.rows][of.text]).astype(np.int32))]
                start = batch.column(3)[part.rows.start].as_py()
                blobs = [_blob(*(c[a:b] for c in columns)) for a, b in zip(cut[:-1], cut[1:], strict=True)]
                count = np.where(inside & (of.code != ESCAPE), shared.value.count[found], 0)
                rest = np.flatnonzero(~inside)
                ends = np.concatenate(([0], np.cumsum(np.bincount(of.text[rest], minlength=size)))).astype(np.int32)
                facts = pa.StructArray.from_arrays(
                    [batch.column(0).slice(part.rows.start, size), pa.array(np.bincount(of.text, minlength=size)), pa.array(np.bincount(of.text, count > 0, size).astype(np.int64)),
                     pa.array(np.bincount(of.text, np.log10(count + 1), size)), pa.array(np.diff(part.offsets)), pa.ListArray.from_arrays(pa.array(ends), pa.array(of.code[rest].view(np.int64)))],
                    ["id", "n_tokens", "n_known", "known_logs", "n_bytes", "others"])
                facts = pa.ListArray.from_arrays(pa.array([0] * (len(blobs) + 1) + [size], pa.int32()), facts)
                yield pa.RecordBatch.from_arrays([pa.array([*task[cut[:-1]].astype(np.int64).tolist(), int(task[0])]), pa.array([start] * (len(blobs) + 1)), pa.array([*blobs, b""], pa.binary()), facts],
                                                 ["task", "start", "data", "about"])

    def followers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(0), SLICE):
                of = symbols(part)
                at, many = is_large(of.near)
                pair, n = np.unique((at[many] << 18) + places(*shared.value.find(of.code[many])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair >> 18), pa.array(pair & int(_PLACE)), pa.array(n)], ["context", "place", "n"])

    def copied(found: pa.Table) -> pa.Table:
        """Followers of one context, for each task that has a share of it."""
        context = found["context"][0].as_py()
        share = np.arange(int(shares[context]), dtype=np.uint64)
        to = np.unique((task_keys(np.full(len(share), large[context]), share) >> _HALF) * tasks >> _HALF)
        name = short_names(large[[context]], *shared.value.find(large[[context]])).astype(np.uint32)
        blob = _blob(np.repeat(name, len(found)), found["n"].to_numpy(), found["place"].to_numpy().astype(np.int32))
        return pa.table({"task": pa.array(to.astype(np.int64)), "start": pa.array(np.full(len(to), -1)), "data": pa.array([blob] * len(to), pa.binary())})

    def scored(found: pa.Table) -> pa.Table:
        start, blobs = found["start"].to_numpy(), found["data"].to_pylist()
        given = Given(*(_columns([b for s, b in zip(start, blobs, strict=True) if s < 0], np.uint32, np.int64, np.int32)[i] for i in (0, 2, 1)))
        own = [i for i, s in enumerate(start) if s >= 0]
        near, before, place, text = _columns([blobs[i] for i in own], np.uint32, np.uint32, np.int32, np.int32)
        near, given = mixed(near.astype(np.uint64)), given._replace(near=mixed(given.near.astype(np.uint64)))
        logs, at, out = predicted(near, joined(near, before.astype(np.uint64)), place, (text & 1).astype(bool), given, shared.value), 0, []
        for i in own:
            to = at + len(blobs[i]) // 16
            chosen = slice(at, to) if trained else at + np.flatnonzero(text[at:to] & 1 == 0)
            of = text[chosen] >> 1
            which = np.flatnonzero(np.bincount(of))
            out.append(_blob(which.astype(np.int32), np.bincount(of, logs[chosen])[which].astype(np.float32)))
            at = to
        found = found.take(pa.array(own, pa.int64()))
        return found.set_column(2, found.schema.field(2), pa.array(out, pa.binary()))

    def summed(found: pa.Table) -> pa.Table:
        facts = pa.concat_arrays([c.flatten() for c in found["about"].chunks])
        text, logs = _columns(found["data"].to_pylist(), np.int32, np.float32)
        return pa.table([*facts.flatten(), pa.array(np.bincount(text, logs, len(facts)))], names=[*(f.name for f in facts.type), "score"])

    events = rows.select("id", "text", "train", F.monotonically_increasing_id().alias("start")).mapInArrow(dealt, schema)
    if common:
        counts = rows.where("train").select("text").mapInArrow(followers, "context long, place long, n long").groupBy("context", "place").agg(F.sum("n").alias("n"))
        events = events.unionByName(counts.groupBy("context").applyInArrow(copied, "task long, start long, data binary"), allowMissingColumns=True)
    parts = events.groupBy("task").applyInArrow(scored, schema)
    return parts.groupBy("start").applyInArrow(summed, f"{about},score:double")


def _byte_tree(spelled: DataFrame) -> Tree:
    """All bytes, as often as the different words have them."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for part in texts(batch.column(0), SLICE):
                total += np.bincount(byte_symbols(part).code.astype(np.int64), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    counts = np.ones(256, np.int64)
    for r in spelled.mapInArrow(counted, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[r["byte"]] += r["n"]
    return build_tree(np.arange(256, dtype=np.uint64), counts)


def score_texts(docs: DataFrame, train: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log-probability of every text under a model of those for which the SQL condition ``train`` holds.

    Tokens are lower-case words between white space and an end after each text; NULL is an empty text. Result columns: id, n_tokens,
    n_known (tokens that occur in the training texts), train_tokens, base_score (log10-probability from smoothed counts of tokens), score (the
    model's) and bits_per_byte (NULL for an empty text). Without training texts the model only knows bytes. Repeated rows each give a row.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = batch.column(1).to_numpy(zero_copy_only=False)
            for part in texts(batch.column(0), SLICE):
                found, size = words(part, SPACED_LOWER), len(part.offsets) - 1
                by = np.argsort(found.codes)
                code = found.codes[by]
                start = np.flatnonzero(np.concatenate((code[:1] == code[:1], code[1:] != code[:-1])))
                code, first, n = code[start], by[start], np.diff(start, append=len(code))
                known = np.add.reduceat(train[part.rows][found.text_of()[by]].astype(np.int64), start) if len(start) else n
                data = part.data.tobytes()
                word = [data[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(np.append(code, END).view(np.int64)), pa.array(np.append(known, int(train[part.rows].sum()))), pa.array(np.append(n, size)),
                                                  pa.array([*word, b""], pa.binary())], ["code", "n", "times", "word"])

    with shuffles_freed(docs.sparkSession):
        counts = written(rows.select("text", "train").mapInArrow(counted, "code long, n long, times long, word binary").groupBy("code")
                         .agg(F.sum("n").alias("n"), F.sum("times").alias("times"), F.first("word").alias("word")), "token-counts")
    sums = counts.select(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("n", "times")), F.expr("count_if(n > 0)"), F.expr("count_if(n = 1)"), F.coalesce(F.sum(F.length("word") + 1), F.lit(0)), F.expr("count_if(n = 0)")).first()
    total, times, different, once, n_bytes, n_new = sums
    top = counts.where(f"n > 1 OR code = {END} AND n > 0").orderBy(F.desc("n"), "code").select("code", "n").limit(TREE_WORDS).toPandas()
    codes, n = top["code"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    # Under the escape leaf, new words are as likely as all words seen once.
    rest, new = total - int(n.sum()), max(1, once)
    codes, n = np.append(codes, ESCAPE), np.append(n, rest + new)
    tree = build_tree(*((codes, n) if END in codes else (np.append(codes, END), np.append(n, 0))))
    common = {r["code"] % (1 << 64): r["times"] for r in counts.where(F.col("times") > TOGETHER).select("code", "times").collect()}
    with shuffles_freed(docs.sparkSession):
        done = written(model_logs(rows, word_symbols, tree, times, common), "text-scores").withColumn("row", F.monotonically_increasing_id())

    escaped = F.log10(F.when(F.col("n") > 0, F.col("n")).otherwise(new) / F.lit(float(rest + new)))
    known = counts.select("code", "n", escaped.alias("escaped"))
    if n_new:
        spelled = counts.where("word <> X''").select(F.col("code").alias("id"), F.col("word").cast("string").alias("text"), (F.col("n") > 0).alias("train"))
        tree = _byte_tree(spelled.where("train").select("text"))
        with shuffles_freed(docs.sparkSession):
            logs = written(model_logs(spelled, byte_symbols, tree, n_bytes, {}, trained=False).where("score < 0").select(F.col("id").alias("code"), F.col("score").alias("bytes")), "new-words")
        known = known.join(logs, "code", "left").select("code", "n", (F.col("escaped") + F.when(F.col("n") > 0, 0.0).otherwise(F.coalesce("bytes", F.lit(0.0)))).alias("escaped"))
    # Words outside the tree get their counts and probabilities by a join, once for each text that has them.
    others = done.select("row", F.explode("others").alias("code")).groupBy("row", "code").agg(F.count("*").alias("times"))
    others = others.join(known, "code").groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"),
                                                          F.sum(F.col("times") * F.col("escaped")).alias("escaped"))
    base = F.col("known_logs") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))
    score = F.col("score") + F.coalesce("escaped", F.lit(0.0))
    return done.drop("others").join(others, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score"),
        F.when(F.col("n_bytes") > 0, -score / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    return score_texts(docs, "NOT held_out").select(F.col("id").alias("doc_id"), (fold("id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
