"""Sequences put together again are the documents' tokens, as another library encodes them."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.data import documents
from tunestar.llm import packing


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(folder):
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_sequences_hold_every_token_once(spark, ranks, library, tmp_path):
    rows = [(n, i, t, 1.5) for n, (i, t, _) in enumerate(documents())]
    docs = spark.createDataFrame(rows, "row long, doc_id long, text string, length double").repartition(3)
    out = packing.packed(docs, ranks, id_col="row", longest=64).collect()
    parts = defaultdict(list)
    for r in out:
        assert r.length in (1, 2, 4, 8, 16, 32, 64) and len(r.tokens) == 4 * r.length
        parts[r.row].append(r)
    for n, _, text, _ in rows:
        own = sorted(parts[n], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in own]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own[:-1]]]).tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
        # Powers of two are used once each below the longest, in falling order.
        rest = [r.length for r in own if r.length < 64]
        assert rest == sorted(set(rest), reverse=True)
    assert len({r.sequence_id for r in out}) == len(out)

    packing.write_buckets(packing.packed(docs, ranks, longest=64), f"{tmp_path}/buckets")
    assert spark.read.parquet(f"{tmp_path}/buckets/length=8").where("octet_length(tokens) <> 32").count() == 0


def test_empty_table_and_lengths(spark, ranks):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert packing.packed(docs, ranks).count() == 0
    with pytest.raises(ValueError):
        packing.packed(docs, ranks, longest=1000)


def test_tokens_of_odd_texts(ranks, library):
    with open(ranks, "rb") as f:
        own = packing.encoding(f.read())
    r = random.Random(7)
    # Made-up texts of letters, digits, marks, rare white space and the name of a special token.
    pieces = ["a", "The", " th", "ing", "'s", "'LL", " ", "  ", "\n", "\t", " ", " ", "\u0085", "\x1c", "7", "½", "é", "é", "漢字", "🙂", "<|endoftext|>", "--", ".", "ß", "\x00", "١", "क्"]
    for _ in range(3000):
        text = "".join(r.choice(pieces) for _ in range(r.randrange(40)))
        assert own.encode_ordinary(text) == library.encode(text, add_special_tokens=False).ids
