"""Encode texts with a SentencePiece model, and decode them again.

A model whose pieces never reach from a character into the white space after it treats every word,
taken with the white space before it, on its own. So each worker keeps a table of the distinct marked
words that it has met, segments each of them once, and lines up their ids by position in the text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tillscope.llm.words import texts
from tillscope.sources.tables import table_path

#: The sign that stands for a space inside pieces.
MARK = "▁"
#: A word with the spaces before it.
_MARKED_WORD = re.compile(" +[^ ]*")


class Segmenter:
    """Ids of whole texts, and their texts again. Ends every text with the model's end id."""

    #: Characters of known words, after which the table starts anew.
    MOST = 4_000_000

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.by_word = (rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
                        and not spec.trainer_spec.treat_whitespace_as_suffix and not any(MARK in p.piece.lstrip(MARK) for p in spec.pieces))
        self.end = self.processor.eos_id().to_bytes(4, "little")
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, words: list[str]) -> None:
        """Enter the ids of new words, as little-endian 32-bit numbers."""
        # The library puts a mark before every text but an empty one, so a mark alone is looked up.
        found = self.processor.encode([word[1:] if self.by_word else word for word in words], num_threads=1)
        self.known.update((word, array("i", ids or [self.processor.piece_to_id(MARK)]).tobytes()) for word, ids in zip(words, found, strict=True))
        self.size += sum(map(len, words))

    def encode(self, rows: list[str]) -> list[np.ndarray]:
        if self.size > self.MOST:
            self.known, self.size = {}, 0
        marked = [(_MARKED_WORD.findall(" " + text.replace(MARK, " ")) if self.by_word else [text]) if text else [] for text in rows]
        self._learn(list(set(chain.from_iterable(marked)) - self.known.keys()))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)) + self.end, np.int32) for words in marked]

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


_segmenters: dict[bytes, Segmenter] = {}


def segmenter(model: bytes) -> Segmenter:
    """The one segmenter of this Python process, with the words that earlier tasks have met."""
    if model not in _segmenters:
        _segmenters.clear()
        _segmenters[model] = Segmenter(model)
    return _segmenters[model]


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Content of a model's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False) -> DataFrame:
    """The model's ids of every whole text, with an end id; with ``decoded``, also the text that they decode to.

    NULL and empty texts have the end id alone. Repeated rows each give a row, ids may be NULL and of
    any type, and other columns are left out. Result columns: id, ids, and decoded if asked for.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = segmenter(model)
        for batch in batches:
            for part in texts(batch.column(1)):
                some = batch.slice(part.rows.start, part.rows.stop - part.rows.start)
                ids = coder.encode([text or "" for text in some.column(1).to_pylist()])
                columns = {"id": some.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))}
                if decoded:
                    columns["decoded"] = pa.array([coder.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + (", decoded string" if decoded else ""))


def document_pieces(spark: SparkSession, tables_dir: str, model: bytes | None = None) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text that they decode to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_pieces(docs, model or model_file(), decoded=True).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
