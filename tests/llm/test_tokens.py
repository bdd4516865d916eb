"""Token ids and counts against the tokenizer libraries, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm import bpe, splitting, token_counts

# Made-up and deliberately broken texts.
ALPHABETS = ["abcdefghijklmnop", "aab", "ethr s", "ABC0", "=-*#", " \n\t", "éüñßöäÉ", "日本語漢字", "̀​\x1c\x85\xa0",
             "<|endoftext|> "]


def texts():
    rng = random.Random(1)
    for i in range(3000):
        if i % 3:
            yield "".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.choice([0, 3, 30, 200])))
        else:
            yield rng.choice(ALPHABETS[i % 7]) * rng.randrange(1, 500)
    yield "don't we'll <|endoftext|>" * 3


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.read_ranks(os.path.join(tokenizer_dir, bpe.RANK_FILE))


def test_ids_equal_the_library_and_decode_exactly(ranks):
    library = tiktoken.Encoding("own", pat_str=splitting.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(ranks)
    for text in texts():
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_joined_halves_equal_the_whole(ranks):
    encoder = bpe.Encoder(ranks)
    rng = random.Random(4)
    for _ in range(2000):
        data = "".join(rng.choice("abtheing ") for _ in range(rng.randrange(2, 60))).encode()
        cut = rng.randrange(1, len(data))
        assert encoder.join(encoder.merge(data[:cut]), encoder.merge(data[cut:])) == encoder.merge(data)


def test_counts_equal_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_counts.TOKENIZER_FILE)
    library, counter = Tokenizer.from_file(path), token_counts.Counter(*token_counts.read_merges(path))
    for text in texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_chunks_of_a_long_text_keep_its_matches():
    text = "some words, 12 numbers  and\n\nspaces " * 50
    whole = next(splitting.matches(text))
    assert [m for part in splitting.matches(text, chunk_chars=40) for m in part] == whole


def test_columns_on_odd_rows(spark, odd_docs, no_docs, tokenizer_dir):
    codec, count = bpe.Codec(spark, tokenizer_dir), token_counts.token_counter(spark, tokenizer_dir)
    for docs in (odd_docs, no_docs):
        out = docs.select("text", codec.encode(F.col("text")).alias("ids"), count(F.col("text")).alias("n"))
        out = out.withColumn("back", codec.decode(F.col("ids"))).withColumn("coded", codec.round_trip(F.col("text")))
        for row in out.collect():
            assert bytes(row.back).decode() == (row.text or "") and row.n == len(row.ids) // 4
            assert (row.coded.ids, row.coded.decoded) == (row.ids, row.back)
