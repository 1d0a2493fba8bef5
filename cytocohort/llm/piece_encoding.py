"""SentencePiece encoding and decoding over a table of distinct marked words.

A text is turned into pieces after its spaces have become markers. If no piece
of the model holds a marker after another character, no piece can cross the
start of a marked word, so each distinct marked word is segmented once and the
ids are joined back in the order of the text. A line feed that no piece holds
separates in the same way. The table of distinct words lives in the task,
where the texts are; sending every word of a corpus through a shuffle would
move several times the corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Distinct words a task keeps before it starts its table anew (about 70 MB).
TABLE_WORDS = 300_000
#: Characters of texts whose new words are segmented together.
SLICE_CHARACTERS = 1_000_000


class WordTable:
    """Encodes texts by segmenting each distinct marked word once."""

    def __init__(self, model: bytes, table_words: int = TABLE_WORDS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) or any("\n" in p for p in pieces):
            raise ValueError("this model has pieces that cross a word's marker or a line feed")
        if [self.model.id_to_piece(i) for i in self.model.encode(" a  b")][:1] not in ([MARK], [MARK * 2]):
            raise ValueError("this model changes white space before it encodes")
        self.cut = re.compile(f"[ {MARK}]+[^ {MARK}\n]*|\n[^ {MARK}\n]*")
        self.table_words = table_words
        self.begin = np.array([self.model.bos_id()], "<u4").tobytes()
        self.end = np.array([self.model.eos_id()], "<u4").tobytes()
        self._restart()

    def _restart(self) -> None:
        mark = np.array([self.model.piece_to_id(MARK)], "<u4").tobytes()
        self.table = {" ": mark, MARK: mark}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids, with begin and end, as little-endian unsigned 32-bit
        integers. New words of a few megabytes of texts are segmented together."""
        held, size = [], 0
        for text in texts:
            # the encoder puts a marker before a text, but not before an empty one
            held.append(self.cut.findall(" " + text) if text else [])
            size += len(text or "")
            if size >= SLICE_CHARACTERS:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.table) > self.table_words:
            self._restart()
        self._segment(list(set().union(*texts).difference(self.table)))
        for words in texts:
            yield self.begin + b"".join(map(self.table.__getitem__, words)) + self.end

    def _segment(self, words: list[str]) -> None:
        # the encoder adds a marker itself: it stands for a word's first one,
        # and is dropped from a word that starts with a line feed
        inputs = [w if w[0] == "\n" else w[1:] for w in words]
        for word, ids in zip(words, self.model.encode(inputs, num_threads=1), strict=True):
            self.table[word] = np.array(ids[word[0] == "\n" :], "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


_TABLES: dict[str, WordTable] = {}


def _word_table(model: bytes) -> WordTable:
    """One table per worker process, kept between its tasks."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = WordTable(model)
    return _TABLES[key]


def read_model(path: str) -> bytes:
    """The bytes of a tokenizer model, a file of the machine that starts the job."""
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, token_ids (array of integers with begin and end ids) per row.

    A null text is encoded like an empty one: begin and end ids only.
    """

    names = [id_column, "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(model)
        for batch in batches:
            held, row = [], 0
            for ids in table.encode(text.as_py() for text in batch.column(1)):
                held.append(ids)
                if len(ids) >= SLICE_CHARACTERS or len(held) == 500:
                    yield _id_lists(batch.column(0).slice(row, len(held)), held, names)
                    held, row = [], row + len(held)
            yield _id_lists(batch.column(0).slice(row), held, names)

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(run, f"`{id_column}` {id_type}, token_ids array<int>")


def _id_lists(rows: pa.Array, ids: list[bytes], names: list[str]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
    return pa.RecordBatch.from_arrays([rows, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=names)


def decode_ids(encoded: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "token_ids") -> DataFrame:
    """id, text per row of token ids; null ids give a null text."""

    def decoded(ids: pd.Series) -> pd.Series:
        table = _word_table(model)
        return ids.map(lambda x: None if x is None else table.model.decode(x.tolist()))

    to_text = F.pandas_udf(decoded, "string")
    return encoded.select(id_column, to_text(F.col(ids_column)).alias("text"))


def encoding_digests(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text, per row.

    Encodes, decodes and digests in one pass, so no ids leave the task. The
    ids are digested as little-endian unsigned 32-bit integers.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(model)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for ids in table.encode(text.as_py() for text in batch.column(1)):
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(table.decode(ids).encode("utf-8")).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        digests, f"`{id_column}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
