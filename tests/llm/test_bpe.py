"""Encoding and decoding against the tokenizers library, on real and odd texts."""

from __future__ import annotations

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from creditlake.llm import bpe

PATH = f"{os.environ.get('TOKENIZER_DIR', '')}/word_bpe_49k.json"
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with the vocabulary")

ODD = [
    None,
    "",
    " \n ",
    "Hello wörld it's 123 <|endoftext|> ñ́ ok",
    "<|endoftext|><|startoftext|>x<|endoftext|",
    "\x1ca\x1fb c\x85d\xa0e​f g",
    "½²³ Ⅷ 'Tis I'LL we'Ve '''sss _a_b-c",
    "İstanbul ΑΣ ΟΔΟΣ. ẞ ß Ａｆｆ ﬁ ǅ",
    "日本語テキスト한국어 😀️",
    "a" * 500 + "zqxj" * 50,
]


@pytest.fixture(scope="module")
def texts(spark, tables):
    docs = spark.read.parquet(f"{tables['sf0.001']}/documents.parquet").select("text").collect()
    rng = random.Random(1)
    letters = lambda: chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xA0, 0x250), 32, 39, 115]))
    return ODD + [r.text for r in docs] + ["".join(letters() for _ in range(rng.randrange(1, 30))) for _ in range(500)]


def test_ids_and_text_equal_the_library(spark, texts):
    library = Tokenizer.from_file(PATH)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in bpe.encode_and_decode(rows, bpe.read_definition(spark, PATH)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[k].ids) == array("I", ids).tobytes(), text
        assert got[k].decoded == library.decode(ids, skip_special_tokens=False)


def test_results_are_the_same_when_the_memory_of_known_words_is_full(spark, texts, monkeypatch):
    definition = bpe.read_definition(spark, PATH)
    wanted = [bpe.BytePairTokenizer(definition).encode(text or "") for text in texts[:60]]
    monkeypatch.setattr(bpe, "KNOWN_MOST", 3)
    small = bpe.BytePairTokenizer(definition)
    assert [small.encode(text or "") for text in texts[:60]] == wanted
