"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.samples import (
    create_test_df,
    make_edge_case_documents,
    get_physical_plan,
)
from wardflow.llm import queries
from wardflow.llm.bpe import SPLIT_PATTERN, ByteBpe
from wardflow.llm.corpus import RANKS_FILE, read_table
from wardflow.session import create_small_dataframe

RANKS_PATH = Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def build_reference_encoder(ranks):
    enc = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return enc.encode_ordinary


def encode(tokenizer, texts):
    return tokenizer._encode(pa.array([text.encode() for text in texts])).to_pylist()


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_file(RANKS_PATH)


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(bytes.split, RANKS_PATH.read_bytes().splitlines())
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"])), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, expected_ids, texts):
    assert encode(tokenizer, texts) == list(map(expected_ids, texts))


def test_encodes_whitespace_contractions_and_special_tokens(tokenizer, expected_ids):
    spaces = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0 ᠎ ​ 　﻿"
    texts = [f"a{space}{space}b {space}!{space}" for space in spaces]
    texts += ["I'll  they'RE it's   ", "<|endoftext|>", "12345678901234567890"]
    assert encode(tokenizer, texts) == list(map(expected_ids, texts))


@pytest.mark.parametrize("length", [3, 5, 17, 511, 512, 513, 20_000])
def test_tied_pairs_merge_leftmost_first_at_any_length(tokenizer, expected_ids, length):
    rng = random.Random(length)
    texts = ["a" * length, "=" * length, "".join(rng.choices("abeth", k=length))]
    assert encode(tokenizer, texts) == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(5))
def test_handles_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(30)})
    rng.shuffle(words)
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, words)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = words + [
        "".join(rng.choices("ab", k=rng.randint(1, 700))) for _ in range(40)
    ]
    assert encode(ByteBpe(ranks), texts) == list(
        map(build_reference_encoder(ranks), texts)
    )


def test_round_trips_edge_case_rows(spark, tokenizer, expected_ids):
    rows = make_edge_case_documents()
    encoded_df = create_test_df(spark, rows).withColumn(
        "ids", tokenizer.encode(col("text"))
    )
    actual = encoded_df.select("ids", tokenizer.decode(col("ids"))).collect()
    texts = [text or "" for _, text, _, _ in rows]
    assert actual == [(expected_ids(text), text.encode()) for text in texts]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["no rows", "no text"]
)
def test_handles_empty_input_and_null_text(spark, tokenizer, rows):
    actual = (
        create_test_df(spark, rows).select(tokenizer.round_trip(col("text"))).collect()
    )
    assert actual == [(([], b"", b""),)] * len(rows)


def test_unknown_ids_decode_to_null(spark, tokenizer):
    rows = [([0],), (None,), ([0, -1],), ([10**6],), ([0, None],)]
    decoded_df = create_small_dataframe(spark, rows, "ids array<int>").select(
        tokenizer.decode(col("ids"))
    )
    assert [value for (value,) in decoded_df.collect()] == [b"!", b"", None, None, None]


def test_query_encodes_each_text_once_without_a_shuffle(spark, small_dir, expected_ids):
    expected = []
    for doc in read_table(spark, small_dir, "documents").collect():
        ids = expected_ids(doc.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    result_df = queries.document_tokens(spark, small_dir)
    plan = get_physical_plan(result_df)
    assert (
        plan.count("ArrowEvalPython") == plan.count("apply(") == 1
        and "Exchange" not in plan
    )
    assert sorted(result_df.collect()) == sorted(expected)
