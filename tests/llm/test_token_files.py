"""Token files against the plain tokenizer, document by document. The texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from daytally.llm import token_files

TEXTS = [
    None, "", " \n\t ", "word", "word", "It's the dogs' bone, isn't it? (Yes!) e-mail... x_y a*** b.*** c%%% &&& $5.", "naïve café, ÉCOLE; İstanbul ﬁ éa",
    "a\0b \0 <|endoftext|> x<|endoftext|> <|startoftext|>, <b>", "1234 5,678.90 3rd", "Ünïcödé€, 漢字。かな 😀!!  x　y", "x" * 3000, "the word, of it. " * 3000,
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return f"{folder}/word_bpe_49k.json"


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = "aabcdeéßİ漢 .,'*-<|>\n\0109ſ"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("remembered", [500_000, 50])
def test_ids_equal_the_plain_tokenizer(monkeypatch, vocabulary, remembered):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", remembered)
    plain = Tokenizer.from_file(vocabulary)
    texts = TEXTS + random_texts(5000)
    for start in range(0, len(texts), 700):
        some = texts[start : start + 700]
        for text, ids in zip(some, token_files.encode_texts(some, vocabulary)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_files_hold_every_document(spark, vocabulary):
    schema = "doc_id long, text string, start string"
    rows = [(3 * i, text, None) for i, text in enumerate(TEXTS)] + [(6, "again", None)]
    path = token_files.write_tokens(spark, spark.createDataFrame(rows[::-1], schema), vocabulary)
    got = sorted(map(tuple, token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32").collect()), key=lambda r: r[1])
    plain = Tokenizer.from_file(vocabulary)
    assert [r[0] for r in got] == sorted(r[0] for r in rows)
    start, coded = 0, {}
    for doc_id, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        coded.setdefault(doc_id, set()).add((len(ids), zlib.crc32(ids.tobytes())))
    for doc_id, at, n, crc in got:
        assert at == start
        assert (n, crc) in coded[doc_id]
        start += n
    empty = token_files.write_tokens(spark, spark.createDataFrame([], schema), vocabulary)
    assert token_files.read_documents(spark, empty).isEmpty()
