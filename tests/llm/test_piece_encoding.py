"""Piece ids against the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest

from folio.llm.piece_encoding import MODEL_FILE, PieceEncoder, decode_ids, encode_texts, load_processor
from folio.llm.words import text_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), MODEL_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece model")
ODD = [
    "", None, " ", "  ", "a  b", "\n\n a\n b ", "▁x ▁▁ y", "日本語テキスト 漢字", "🙂🙂 a🙂b", "\x00\x01 a", "a" * 1000,
    " " * 50 + "x", "</s> <s> <unk> <0x0A>", "é é ß", "ab" * 700 + " the", "  x y\r\n\t z",
]


def encode(texts):
    encoder, out = PieceEncoder(MODEL), []
    for _, _, data, offsets in text_pieces(pa.array(texts, pa.string()), most=4000):
        ids, count = encoder.encode(data, offsets)
        at = 0
        for n in count.tolist():
            out.append(ids[at : at + n].tolist())
            at += n
    return out


def test_odd_texts():
    assert encode(ODD) == [load_processor(MODEL).encode(t or "") + [2] for t in ODD]


@pytest.mark.parametrize("letters", ["ab thein grèß▁\n\t.,日🙂0 9", "abcdethin", "a "])
@pytest.mark.parametrize("size", [4, 40, 600])
def test_random_texts(letters, size):
    rng = random.Random(size)
    texts = ["".join(rng.choice(letters) for _ in range(size)) for _ in range(200)]
    assert encode(texts) == [load_processor(MODEL).encode(t) + [2] for t in texts]


def test_encode_and_decode(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").withColumnRenamed("n_chars", "ids")
    found = encode_texts(rows, MODEL, decode=True).collect()
    assert sorted(found) == sorted(decode_ids(encode_texts(rows, MODEL), MODEL).collect())
    texts = {r.doc_id: r.text or "" for r in rows.select("doc_id", "text").collect()}
    assert len(found) == len(texts)
    library = load_processor(MODEL)
    for row in found:
        assert row.ids == [*library.encode(texts[row.doc_id]), 2]
        assert row.decoded == library.decode(row.ids)
