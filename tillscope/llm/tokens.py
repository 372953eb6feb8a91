"""Token ids of whole texts, written as entropy-coded blocks and read back.

A byte-level tokenizer of the tokenizers library encodes each distinct stretch between white space
once per worker. Ids are packed by a range asymmetric numeral system with one static frequency table for all
blocks: neighbouring ids go to neighbouring lanes of a block, so numpy codes a whole row of lanes
at once. A block keeps the coder's states at fixed distances; from each of them decoding can start
on its own, and a checksum guards the result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.tables import written
from tillscope.llm.words import SPACED, Texts, span_codes, texts
from tillscope.session import run_folder
from tillscope.sources.tables import table_path

END_ID = 0
#: Bytes of text encoded at once.
SLICE = 1 << 18
BLOCK_IDS = 1 << 19
LANES = 1024
#: Rows of lanes between two stored states.
SEGMENT = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
BLOCKS = ("part int, block int, before long, doc_ids array<long>, lengths array<long>, n_ids long, lanes int, "
          "states binary, offsets array<long>, code binary, ids_crc32 long")


class Encoder:
    """Ids of many texts. Stretches of text that no token spans are encoded once and remembered."""

    #: Remembered stretches, after which the memory is emptied.
    MOST = 600_000

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.bytes_of = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True) + 1, np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.bytes_of[i] = len(token)  # a byte-level vocabulary writes each byte as one character
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Known stretches by ascending code, most of them in the first table and new ones in the second: code, first id, number of ids.
        self.known = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))] * 2
        self.pool, self.used = np.empty(1 << 16, np.uint32), 0

    def _keep(self, ids: np.ndarray) -> int:
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate((self.pool, np.empty_like(self.pool)))
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def _encode(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray] | None:
        """First id and number of ids of each stretch, of which none ends in white space; None if the line ends between them change their ids."""
        size, groups = 256, []
        for i in range(0, len(stretches), size):
            groups.append(b"\n".join(stretches[i:i + size]) + b"\n")
        found = self.tokenizer.encode_batch_fast([g.decode() for g in groups], add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, np.uint32) for f in found])
        reached = np.cumsum(self.bytes_of[ids])
        ends = np.cumsum([len(s) + 1 for s in stretches])
        # The line end after each stretch is an id of its own.
        after = np.searchsorted(reached, ends)
        first = np.concatenate(([0], after[:-1] + 1))
        if reached[-1] != ends[-1] or (reached[after] != ends).any() or (self.bytes_of[ids[after]] != 1).any():
            return None
        return first + self._keep(ids), after - first

    def _learn(self, codes: np.ndarray, stretches: list[bytes], plain: np.ndarray) -> None:
        at, length = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        together = self._encode([s for s, p in zip(stretches, plain.tolist(), strict=True) if p]) if plain.any() else None
        if together:
            at[plain], length[plain] = together
        for i in np.flatnonzero(~plain) if together else range(len(stretches)):
            ids = np.array(self.tokenizer.encode(stretches[i].decode(), add_special_tokens=False).ids, np.uint32)
            at[i], length[i] = self._keep(ids), len(ids)
        old, new = self.known
        new = tuple(np.concatenate(x) for x in zip(new, (codes, at, length), strict=True))
        if len(new[0]) > len(old[0]) // 4:
            new, old = tuple(np.concatenate(x) for x in zip(old, new, strict=True)), tuple(x[:0] for x in old)
        by = np.argsort(new[0], kind="stable")
        new = tuple(x[by] for x in new)
        self.known = [new, old] if not len(old[0]) else [old, new]

    def _find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids by code; -1 where a code isn't known."""
        at, length = np.full(len(codes), -1), np.zeros(len(codes), np.int64)
        for known, first, count in self.known:
            if len(known):
                place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                hit = known[place] == codes
                at[hit], length[hit] = first[place[hit]], count[place[hit]]
        return at, length

    def encode(self, part: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, an end id after each text, and the number of ids of each text."""
        data, n = part.data, len(part.offsets) - 1
        if not len(data):
            return np.full(n, END_ID, np.uint32), np.ones(n, np.int64)
        if sum(len(k[0]) for k in self.known) > self.MOST:
            self._forget()
        # No token spans the start of white space, the last character of white space before a word, or the end of a word before a sign.
        space = ~SPACED.allowed[data]
        plain = ~space & (data < 128)
        begins = np.zeros(len(data), bool)
        begins[1:] = (space[1:] & plain[:-1]) | (plain[1:] & space[:-1] & (data[:-1] != 32)) | (_SIGNS[data[1:]] & _LETTERS[data[:-1]])
        starts_word = plain | ((data > 0xC2) & (data < 0xE0))
        starts_word[part.offsets[:-1][part.offsets[:-1] < len(data)]] = False  # white space at the end of a text has no word after it
        begins[1:-1] |= space[1:-1] & starts_word[2:]
        raw = data.tobytes()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                begins[[max(at - 1, 0), *range(at + 1, at + len(token))]] = False  # nor is an added token a word
                at = raw.find(token, at + 1)
        begins[part.offsets[:-1][part.offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        codes, first, which = np.unique(span_codes(SPACED.codes[data], starts, ends), return_index=True, return_inverse=True)
        at, length = self._find(codes)
        new = np.flatnonzero(at < 0)
        if len(new):
            a, b = starts[first[new]], ends[first[new]]
            odd = np.concatenate(([0], np.cumsum((data == 0xC2) | (data > 0xDF))))
            self._learn(codes[new], [raw[i:j] for i, j in zip(a.tolist(), b.tolist(), strict=True)], ~space[b - 1] & (odd[a] == odd[b]))
            at, length = self._find(codes)
        at, length = at[which], length[which]
        text = np.searchsorted(part.offsets, starts, "right") - 1
        counts = np.bincount(text, length, n).astype(np.int64) + 1
        ids = np.full(int(counts.sum()), END_ID, np.uint32)
        before = np.cumsum(length) - length
        step = np.arange(int(length.sum()))
        ids[step + np.repeat(text, length)] = self.pool[step + np.repeat(at - before, length)]
        return ids, counts


_SIGNS, _LETTERS = np.zeros(256, bool), np.zeros(256, bool)
_SIGNS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_LETTERS[[b for b in range(128) if chr(b).isalpha()]] = True
_encoders: dict[int, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """The one encoder of this Python process, with what earlier tasks have taught it."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]


def forget_encoder() -> None:
    """Free the memory of this process's encoder."""
    _encoders.clear()


class Frequencies:
    """Shares of ids, as whole numbers that add up to a power of two."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.bits = max(20, int(len(ids)).bit_length() + 4)
        whole = 1 << self.bits
        order = np.argsort(ids)
        ids, counts = np.asarray(ids)[order], np.asarray(counts, np.float64)[order]
        share = 1 + np.floor(counts / counts.sum() * (whole - len(ids))).astype(np.int64)
        share[np.argmax(share)] += whole - share.sum()
        size = int(ids[-1]) + 1
        self.share, self.below = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.share[ids], self.below[ids] = share, np.cumsum(share) - share
        self.id_at = np.repeat(ids.astype(np.uint32), share)
        self.commonest = ids[np.argmax(share)]


def pack(ids: np.ndarray, table: Frequencies) -> dict:
    """Code of a block, with the lanes' states at each segment's start and where its part of the code begins."""
    lanes = min(LANES, len(ids))
    rows = -(-len(ids) // lanes)
    grid = np.full(rows * lanes, table.commonest, np.uint32)
    grid[:len(ids)] = ids
    grid = grid.reshape(rows, lanes)
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    x, sent, marks, count = np.full(lanes, _LOW, np.uint64), [], [], 0
    for row in range(rows - 1, -1, -1):
        share, below = table.share[grid[row]], table.below[grid[row]]
        full = (x >> room) >= share
        sent.append(x[full].astype(np.uint32))
        count += len(sent[-1])
        x = np.where(full, x >> _WORD, x)
        whole = x // share
        x = (whole << bits) + (x - whole * share) + below
        if row % SEGMENT == 0:
            marks.append((x, count))
    marks.reverse()
    return {"lanes": lanes, "states": np.concatenate([m[0] for m in marks]).tobytes(), "offsets": [count - m[1] for m in marks],
            "code": np.concatenate(sent[::-1]).tobytes(), "n_ids": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}


def unpack(block: dict, table: Frequencies) -> np.ndarray:
    """Ids of a block; all its segments are decoded side by side."""
    lanes, n = block["lanes"], block["n_ids"]
    x = np.frombuffer(block["states"], np.uint64).reshape(-1, lanes)
    code = np.append(np.frombuffer(block["code"], np.uint32), np.uint32(0)).astype(np.uint64)
    at = np.array(block["offsets"], np.int64)
    rows = -(-n // lanes)
    out = np.empty((len(x), min(SEGMENT, rows), lanes), np.uint32)
    bits, low = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for row in range(out.shape[1]):
        active = slice(0, len(x) if row < (rows - 1) % SEGMENT + 1 else len(x) - 1)
        slot = x[active] & low
        ids = table.id_at[slot]
        out[active, row] = ids
        y = table.share[ids] * (x[active] >> bits) + slot - table.below[ids]
        short = y < _LOW
        reads = np.cumsum(short, axis=1)
        next_ = code[np.where(short, at[active, None] + reads - 1, len(code) - 1)]
        at[active] += reads[:, -1]
        x = np.concatenate((np.where(short, (y << _WORD) | next_, y), x[active.stop:]))
    ids = out.reshape(-1)[:n] if len(x) == 1 else np.concatenate([s.reshape(-1) for s in out])[:n]
    if zlib.crc32(ids.tobytes()) != block["ids_crc32"]:
        raise ValueError("a block of ids does not match its checksum")
    return ids


def _frequencies(table: DataFrame) -> Frequencies | None:
    """One row per id of the vocabulary, so its size bounds what reaches the driver."""
    rows = table.toPandas()
    return Frequencies(rows["token"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)) if len(rows) else None


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every text to ``folder``/blocks, in ascending order of the document ids, and their counts to ``folder``/frequencies.

    An end id follows each text; NULL is an empty text. Documents are dealt out by ranges of their
    ids, so each file holds a stretch of the order. Repeated document ids are ordered by text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, block, before, waiting, part_no = encoder(tokenizer_json), 0, 0, [], 0

        def close() -> pa.RecordBatch:
            nonlocal block, before, waiting
            ids = np.concatenate([w[0] for w in waiting])
            times = np.bincount(ids)
            seen = np.flatnonzero(times)
            row = {"part": part_no, "block": block, "before": before, "doc_ids": [d for w in waiting for d in w[2]],
                   "lengths": np.concatenate([w[1] for w in waiting]).tolist(), "tokens": seen.tolist(), "times": times[seen].tolist(), "ids": ids.tobytes()}
            block, before, waiting = block + 1, before + len(ids), []
            return pa.RecordBatch.from_pylist([row], ids_schema)

        for batch in batches:
            part_no = batch.column(2)[0].as_py() if len(batch) else part_no
            for part in texts(batch.column(1), SLICE):
                waiting.append((*coder.encode(part), batch.column(0)[part.rows.start:part.rows.stop].to_pylist()))
                if sum(len(w[0]) for w in waiting) >= BLOCK_IDS:
                    yield close()
        if waiting:
            yield close()

    places = [("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
    ids_schema = pa.schema([*places, ("tokens", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("ids", pa.binary())])
    # Texts are encoded once; each block carries the counts of its ids.
    blocks = written(rows.repartitionByRange("id").sortWithinPartitions("id", "text").withColumn("part", F.spark_partition_id())
                     .mapInArrow(encoded, "part int, block int, before long, doc_ids array<long>, lengths array<long>, tokens array<long>, times array<long>, ids binary"), "plain-ids")
    counts = blocks.select(F.inline(F.arrays_zip("tokens", "times"))).groupBy(F.col("tokens").alias("token")).agg(F.sum("times").alias("n"))
    counts.coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{folder}/frequencies")))
    schema = pa.schema([*places, ("n_ids", pa.int64()), ("lanes", pa.int32()), ("states", pa.binary()), ("offsets", pa.list_(pa.int64())), ("code", pa.binary()), ("ids_crc32", pa.int64())])

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()  # all texts are encoded by now
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.frombuffer(row.pop("ids"), np.uint32)
                yield pa.RecordBatch.from_pylist([row | pack(ids, shared.value)], schema)
            pa.default_memory_pool().release_unused()

    blocks.drop("tokens", "times").mapInArrow(packed, BLOCKS).write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``write_tokens``: id, start (ids of all documents before it), n_tokens, and its ids as little-endian unsigned 32-bit integers."""
    shared = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{folder}/frequencies")))
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # One row per written file; the files stand in the order of their parts.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(block, shared.value).astype("<u4")
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(block["part_start"] + block["before"] + ends - lengths), pa.array(lengths),
                     pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths, strict=True)], pa.binary())], ["id", "start", "n_tokens", "ids"])

    return blocks.join(parts, "part").mapInArrow(unpacked, "id long, start long, n_tokens long, ids binary")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_output(spark: SparkSession, tables_dir: str, tokenizer_json: str | None = None) -> DataFrame:
    """Write the token ids of every document, read them back and give each document's place, length and checksum."""
    return stored_tokens(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_json)


def stored_tokens(docs: DataFrame, tokenizer_json: str | None = None) -> DataFrame:
    """The digest of ``token_output`` for any documents."""
    folder = run_folder(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer_json or tokenizer_file())
    return read_tokens(docs.sparkSession, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
