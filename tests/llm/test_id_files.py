"""Token-id files: exact round trips and damaged blocks."""

import os
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from folio.llm.id_coder import decode_block, encode_block
from folio.llm.id_files import (
    TOKENIZER_FILE,
    encode_texts,
    load_tokenizer,
    piece_encoder,
    read_id_files,
    write_id_files,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)


@pytest.mark.parametrize("n", [0, 1, 2, 255, 256, 513, 70_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 50_000])
def test_blocks_come_back(n, vocabulary):
    ids = np.random.default_rng(n).integers(0, vocabulary, n)
    ids[n // 2 :] = ids[: n - n // 2]
    assert decode_block(encode_block(ids, vocabulary)).tolist() == ids.tolist()


def test_repeating_ids_take_little_room():
    assert len(encode_block(np.tile(np.arange(50), 2000), 50_000)) < 100_000 / 4


def test_damage_is_noticed():
    block = encode_block(np.random.default_rng(1).integers(0, 100, 5000), 100)
    assert len(block) > 1000
    for broken in (block[:-4], block[:10], b"no" + block[2:], block[:900] + bytes([block[900] ^ 1]) + block[901:]):
        with pytest.raises(ValueError):
            decode_block(broken)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word tokenizer")
def test_words_encoded_piecewise_get_the_ids_of_the_whole_way():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encode = piece_encoder(tokenizer, most_pieces=3)
    words = "Été STRASSE Straße ΟΔΟΣ, Ǆ İstanbul ŉ e\u0301t\u0301, o\u0338. don't we'll 're. a.b a.,b end...' ?! Привет! ſ 12, x2 ª"
    for word in words.split() * 2 + ["", "a\u0338", "한국어.", "<|endoftext|>", "=\u0338", ".\u0338"]:
        assert encode(word) == tokenizer.encode(word, add_special_tokens=False).ids, word


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word tokenizer")
def test_files_hold_all_texts_in_order(spark, scratch, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    odd = [(-3, None, ""), (-2, "", ""), (-1, "Don't <|endoftext|> STOP it é İ%%%,", "")]
    rows = rows.union(spark.createDataFrame(odd, rows.schema))
    write_id_files(rows, f"{scratch}/ids", TOKENIZER)
    found = {r.doc_id: r for r in read_id_files(spark, f"{scratch}/ids").collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for row in sorted(rows.collect()):
        expected = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert (found[row.doc_id].start, found[row.doc_id].ids) == (start, expected)
        start += len(expected)
    assert len(found) == rows.count()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word tokenizer")
def test_empty_table(spark, scratch):
    write_id_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/ids", TOKENIZER)
    assert read_id_files(spark, f"{scratch}/ids").collect() == []


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word tokenizer")
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_texts_get_the_ids_of_the_whole_way(kind):
    marks = [f"Ab{a}{b} é{b}c{a}" for a in string.punctuation for b in string.punctuation]
    odd = [None, "", " \n", "ΟΔΟΣ, x\x0by\x1cz \u3000q\x85r ...", "we'll* a=\u0338 b.\u0338 c</w> <|endoftext|>", "한국어. 12, Ñ***"]
    texts, tokenizer = pa.array(odd + marks + odd, kind), Tokenizer.from_file(TOKENIZER)
    found = []
    for first, end, ids, ends in encode_texts(texts, load_tokenizer(TOKENIZER)[0]):
        assert first == len(found)
        found += [part.tolist() for part in np.split(ids, ends)[:-1]]
        assert end == len(found)
    assert found == [tokenizer.encode(x.as_py() or "", add_special_tokens=False).ids for x in texts]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word tokenizer")
def test_words_take_no_memory_once_their_texts_are_encoded():
    encode, _ = load_tokenizer(TOKENIZER)
    tracemalloc.start()
    try:
        for seed in range(3):
            letters = np.random.default_rng(seed).integers(97, 123, (50_000, 9)).astype(np.uint8)
            letters[:, 8] = 32
            text = letters.tobytes().decode()  # made-up words, nearly all of them different
            encoded = sum(len(ids) for _, _, ids, _ in encode_texts(pa.array([text]), encode))
            assert encoded > 100_000
        assert tracemalloc.get_traced_memory()[0] < 4_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word tokenizer")
def test_summaries_need_no_second_python_step(spark, scratch):
    rows = spark.createDataFrame([(1, "a b"), (2, None), (3, "b, c")], "doc_id long, text string")
    write_id_files(rows, f"{scratch}/ids", TOKENIZER)
    ids = {r.doc_id: r.ids for r in read_id_files(spark, f"{scratch}/ids").collect()}
    largest = read_id_files(
        spark, f"{scratch}/ids", lambda texts: pa.array([max(x.as_py()) for x in texts], pa.int64())
    )
    assert {r.doc_id: (r.n_ids, r.summary) for r in largest.collect()} == {d: (len(x), max(x)) for d, x in ids.items()}
    assert largest._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
