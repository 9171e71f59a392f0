from __future__ import annotations

import base64
import hashlib
import os
import random
from array import array
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chemledger.llm.bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    encode_documents,
    merge_pairs,
)
from chemledger.llm.perfect_hash import PerfectHash
from chemledger.llm.queries import token_report
from tests.helpers import assert_rows_equal, data_dir, create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_rank_file()


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=4), min_size=1, max_size=60, unique=True),
    st.binary(max_size=5),
)
def test_hash_is_minimal_and_perfect(keys, probe_key):
    table = PerfectHash(pa.array(keys))
    assert sorted(table.key_in_slot) == list(range(len(keys)))
    expected = [*range(len(keys)), keys.index(probe_key) if probe_key in keys else -1]
    assert table.find(pa.array([*keys, probe_key])).tolist() == expected


@settings(deadline=None, max_examples=500)
@given(
    st.text("aeinrst=0é", min_size=1, max_size=40).map(str.encode)
    | st.binary(min_size=1)
)
def test_merge_pairs_matches_tiktoken(ranks, library, piece):
    assert array(
        "i", merge_pairs(ranks, piece)
    ).tolist() == library._encode_single_piece(piece)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, tokenizer, library
):
    rng = random.Random(0)
    pieces = [
        *"   \t\n\r\v\x1c\x85\u00a0\u2003\u3000aZé中٣²😀.-\x00\x7f",
        "'s",
        "'LL",
        "the",
        "12",
    ]
    rows = [(100 + i, "".join(rng.choices(pieces, k=60))) for i in range(600)]
    rows += [
        *EDGE_CASE_ROWS,
        (20, "<|endoftext|>"),
        (21, random_text(0, 400_000)),
        (22, "ab" * 20_000),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(create_docs_df(spark, rows)), tokenizer
    )
    decoded = tokenizer.decode(col("token_ids")).alias("decoded")
    actual = encoded_df.select("text", "token_ids", "n_tokens", decoded).collect()
    assert len(actual) == len(rows)
    for text, ids, n_tokens, decoded in actual:
        assert ids == library.encode_ordinary(text or "")
        assert (n_tokens, decoded) == (len(ids), (text or "").encode())


def test_unknown_ids_decode_to_null(spark, tokenizer, ranks):
    id_lists = [
        None,
        [],
        [ranks[b"\xc3"]],
        [ranks[b"a"], 10**6],
        [-1],
        [None],
        [ranks[b"a"]],
    ]
    df = create_df(spark, "ids array<int>", [(ids,) for ids in id_lists]).coalesce(1)
    decoded = [row[0] for row in df.select(tokenizer.decode(col("ids"))).collect()]
    assert decoded == [None, b"", b"\xc3", None, None, None, b"a"]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, tokenizer):
    assert encode_documents(create_docs_df(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})


def test_token_report_matches_tiktoken_on_sample_data(spark, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
        for ids in [library.encode_ordinary(text)]
    ]
    report_df = token_report(spark, data_dir("sf0.01"))
    assert (
        get_physical_plan(report_df).count("ArrowEvalPython")
        == get_physical_plan(report_df).count("encode_texts")
        == 1
    )
    assert_rows_equal(report_df, expected)
