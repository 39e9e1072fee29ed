"""Result columns of the jobs over documents, against plain Python on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from folio.llm import jobs
from folio.llm.id_files import TOKENIZER_FILE
from folio.llm.piece_encoding import MODEL_FILE

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PASSAGE = " ".join(f"passage{i}" for i in range(25))
TEXTS = {
    3: f"Before it. {PASSAGE} After it.",
    5: f"Other words\n{PASSAGE}  and\tmore words & so on",
    8: None,
    9: "",
    11: "one two three four five six seven eight nine ten # 5%\nsame line\nsame line\n\n",
    12: "a b c d e " * 4,
    13: "Ça va? 한국어   <|endoftext|>   end",
    14: "too short",
}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(f"{FOLDER}/{MODEL_FILE}"), reason="TOKENIZER_DIR has no tokenizers")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table with more columns, named like those that the jobs make."""
    path = str(tmp_path_factory.mktemp("jobs"))
    rows = [(doc_id, text, doc_id, "x", [1], "y", 0) for doc_id, text in TEXTS.items()]
    names = "doc_id long, text string, start long, word string, ids array<int>, kept_text string, n_words long"
    spark.createDataFrame(rows, names).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_removed_passages(spark, folder):
    seen, expected = set(), {}
    for doc_id, text in TEXTS.items():
        words = WORD.findall(text or "")
        removed = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                removed.update(range(start, start + 20))
            seen.add(window)
        kept = [word for i, word in enumerate(words) if i not in removed]
        expected[doc_id] = (len(words), len(removed), sha256(" ".join(kept)))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages_removed(spark, folder).collect()}
    assert found == expected and found[5][1] == 25


def test_repetition_verdicts(spark, folder):
    expected = {}
    for doc_id, text in TEXTS.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[doc_id] = (
            len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed, not failed
        )
    assert {r.doc_id: tuple(r)[1:8] for r in jobs.repetition_verdicts(spark, folder).collect()} == expected


@needs_tokenizers
def test_token_ids_read_back(spark, folder):
    tokenizer, start, expected = Tokenizer.from_file(f"{FOLDER}/{TOKENIZER_FILE}"), 0, {}
    for doc_id, text in TEXTS.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in jobs.id_file_round_trip(spark, folder).collect()} == expected


@needs_tokenizers
def test_pieces_read_back(spark, folder):
    model, expected = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{MODEL_FILE}"), {}
    for doc_id, text in TEXTS.items():
        ids = model.encode(text or "", add_eos=True)
        expected[doc_id] = (len(ids), sha256(" ".join(map(str, ids))), sha256(model.decode(ids)))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.piece_round_trip(spark, folder).collect()} == expected
