"""Token ids as flat binary files that readers map into memory.

A data set is a folder of numbered parts. Part ``n`` holds the token ids of
its documents back to back in ``n.tokens`` (16-bit unsigned integers when the
vocabulary fits, else 32-bit), the position of each document's first id and
the end of the last one in ``n.offsets`` (64-bit), and the documents' own ids
in ``n.docs`` (64-bit signed; the smallest value stands for null). All are
little-endian. Documents ascend by id within and across parts, so a part's
base, the number of ids in all parts before it, is a prefix sum over parts.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from itertools import accumulate
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from trigon.llm.texts import ROWS_AT_ONCE, Memo, map_batches, read_bytes

NO_ID = -(2**63)
PARTS = "part bigint, folder string, width int, n_docs bigint, n_tokens bigint"


def mounted_path(folder: str) -> str:
    """The path of ``folder`` as files are opened there; mapping files needs a mounted file system."""
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted shared folder, not {folder}")
    return parsed.path


class WordTokenizer:
    """Encodes texts word by word, for lower-case vocabularies whose tokens never reach over white space."""

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self._ids = Memo(self._encode_word, limit=600_000)
        self._stems = Memo(self._encode, limit=600_000)

    def _encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(".,!?;:")
        # Letters and the punctuation after them are never one token. Some capitals become a letter and a mark.
        if stem.isalpha() and stem.lower().isalpha():
            return self._stems[stem] + (self._stems[text[len(stem) :]] if len(stem) < len(text) else b"")
        return self._encode(text)

    def encode(self, text: str) -> bytes:
        data = text.encode()
        if b"<|" not in data:  # special tokens are spelt in one case only
            data = data.lower()
        return b"".join(map(self._ids.__getitem__, data.split()))


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: bytes) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Writes the token files of ``docs`` to the new folder ``folder`` and returns one row per part.

    The rows hold ``part``, ``folder``, ``width`` (bytes per id), ``n_docs``,
    ``n_tokens`` and ``base``. The tokenizer must lower its input and drop
    white space between words. Each document ends with ``end_id``; a null or empty text is that id
    alone. Rows that repeat a document id are all written, side by side; null
    ids come first. An empty table makes no parts.

    A part appears under its final name only when it is complete, so a task
    that runs again after a lost executor replaces it by the same content.
    """
    target = mounted_path(folder)
    vocabulary = read_bytes(tokenizer_path)

    def write(batches):
        encoder = _tokenizer(vocabulary)
        part = TaskContext.get().partitionId()
        ending = np.array([end_id], encoder.dtype).tobytes()
        ids, offsets = [], [0]
        os.makedirs(target, exist_ok=True)
        unfinished = os.path.join(target, f".{part}-{uuid.uuid4().hex}")
        with open(f"{unfinished}.tokens", "wb") as tokens:
            for batch in batches:
                ids.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for text in batch.column(1):
                    written = tokens.write(encoder.encode(text.as_py() or "") + ending)
                    offsets.append(offsets[-1] + written // encoder.dtype.itemsize)
        np.array(offsets, "<u8").tofile(f"{unfinished}.offsets")
        np.concatenate(ids or [np.empty(0, "<i8")]).astype("<i8").tofile(f"{unfinished}.docs")
        for kind in ("tokens", "offsets", "docs"):
            os.replace(f"{unfinished}.{kind}", os.path.join(target, f"{part}.{kind}"))
        row = [[part], [target], [encoder.dtype.itemsize], [len(offsets) - 1], [offsets[-1]]]
        types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        names = ["part", "folder", "width", "n_docs", "n_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=names)

    ordered = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    parts = sorted(r for r in map_batches(ordered, write, PARTS).collect() if r.n_docs)  # one row per file
    bases = accumulate((r.n_tokens for r in parts), initial=0)
    return _table(docs.sparkSession, [(*r, base) for r, base in zip(parts, bases)])


def _table(spark: SparkSession, parts: list[tuple]) -> DataFrame:
    return spark.createDataFrame(parts, f"{PARTS}, base bigint").repartition(max(1, len(parts)), "part")


def read_token_files(parts: DataFrame) -> DataFrame:
    """One row per document of ``parts``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (binary: little-endian 32-bit ids), read from the mapped files."""

    def read(batches):
        for batch in batches:
            for part in batch.to_pylist():
                path = os.path.join(part["folder"], str(part["part"]))
                tokens = np.memmap(f"{path}.tokens", f"<u{part['width']}", "r")
                offsets = np.memmap(f"{path}.offsets", "<u8", "r").astype("i8")
                docs = np.memmap(f"{path}.docs", "<i8", "r")
                for at in range(0, len(docs), ROWS_AT_ONCE):
                    own = docs[at : at + ROWS_AT_ONCE]
                    edges = offsets[at : at + len(own) + 1]
                    ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(edges, edges[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own, mask=np.asarray(own == NO_ID)),
                            pa.array(edges[:-1] + part["base"]),
                            pa.array(np.diff(edges)),
                            pa.array(ids, pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    return map_batches(parts, read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
