import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, empty_documents, odd_documents
from trigon.llm.queries import PIECE_MODEL, WORD_TOKENIZER, vocabulary
from trigon.llm.sentencepiece_codec import PieceEncoder, encode_texts
from trigon.llm.texts import read_bytes
from trigon.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def pieces():
    return PieceEncoder(read_bytes(vocabulary(PIECE_MODEL)))


def random_texts(n):
    rnd = random.Random(3)
    letters = "abcdetionrs ▁ \n\t.éß☃漢'A1="
    return ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 60))) for _ in range(n)]


def test_pieces_are_those_of_the_library(pieces):
    for text in [t or "" for t in ODD_TEXTS] + random_texts(3000) + ["=" * 300 + " " * 40 + "a" * 100]:
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == pieces.processor.encode(text), text[:80]


def test_encoded_rows_decode_to_their_text(spark):
    sp = sentencepiece.SentencePieceProcessor(model_file=vocabulary(PIECE_MODEL))
    docs = odd_documents(spark)
    texts = [r.text or "" for r in docs.collect()]
    rows = encode_texts(docs, vocabulary(PIECE_MODEL)).collect()
    expected = [[sp.bos_id(), *sp.encode(t), sp.eos_id()] for t in texts]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == sorted(expected)
    assert sorted(r.decoded for r in rows) == sorted(map(sp.decode, expected))
    assert encode_texts(empty_documents(spark), vocabulary(PIECE_MODEL)).count() == 0


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary(WORD_TOKENIZER))
    docs = documents(spark, ODD_TEXTS + random_texts(300) + ["<|ENDOFTEXT|> Don't we'LL 's.", "İ!?; Aİ, ẞ."]).repartition(5)
    parts = write_token_files(docs, str(tmp_path / "files"), vocabulary(WORD_TOKENIZER))
    found = {r.doc_id: r for r in read_token_files(parts).collect()}
    start = 0
    for row in sorted(docs.collect()):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[row.doc_id].start, found[row.doc_id].n_tokens) == (start, len(ids))
        assert zlib.crc32(found[row.doc_id].ids) == zlib.crc32(ids.tobytes())
        start += len(ids)
    flat = np.concatenate([np.fromfile(os.path.join(p.folder, f"{p.part}.tokens"), f"<u{p.width}") for p in sorted(parts.collect())])
    assert len(flat) == start


def test_token_files_of_odd_and_empty_tables(spark, tmp_path):
    parts = write_token_files(odd_documents(spark), str(tmp_path / "odd"), vocabulary(WORD_TOKENIZER))
    ids = [r.doc_id for r in read_token_files(parts).orderBy("start").collect()]
    assert ids == [None, None, 0, 1, 2, 3, 3, 4, 5, 6, 7]
    assert read_token_files(write_token_files(empty_documents(spark), str(tmp_path / "none"), vocabulary(WORD_TOKENIZER))).count() == 0
