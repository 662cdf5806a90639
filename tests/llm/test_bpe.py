import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType

from skyledger.llm import bpe, queries
from skyledger.schemas import INT, schema
from tests.building import make_dataframe, collect_records, values
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents

ANY_TEXT = st.text(st.characters(exclude_categories=["Cs"]))
EDGE_CASE_TEXT = st.text("ab' sl1\n\t\x1c\x85\xa0é!")


@pytest.fixture(scope="module")
def codec(ranks) -> bpe.BpeCodec:
    return bpe.BpeCodec(ranks)


def test_rank_queue_pops_buckets_in_rank_order():
    queue = bpe.RankQueue(300_000)
    ranks = np.array([299_999, 64, 0, 4096, 63, 64])
    queue.push(ranks, np.arange(6))
    assert queue.pop()[0] == 0
    queue.push(np.array([1]), np.array([9]))
    popped = [
        (rank, sorted(positions)) for rank, positions in (queue.pop() for _ in range(5))
    ]
    assert popped == [(1, [9]), (63, [4]), (64, [1, 5]), (4096, [3]), (299_999, [0])]
    assert not queue


@settings(deadline=None, database=None)
@given(st.lists(ANY_TEXT | EDGE_CASE_TEXT, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(codec, tokenizer, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [tokenizer.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_tokenization_matches_tiktoken_across_unicode_versions(codec, tokenizer):
    characters = map(
        chr, [*range(0xD800), *range(0xE000, 0x20000), *range(0x2A000, 0x34000)]
    )
    texts = [
        "".join(f"{character}'s 1{character}2" for character in batch)
        for batch in zip(*[characters] * 64)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode_ordinary(text) for text in texts
    ]


def test_encodes_very_long_pre_tokens(codec, tokenizer):
    rng = random.Random(1)
    texts = [
        "a" * 30_001,
        "".join(rng.choices("etaoinshr", k=30_000)),
        "=-" * 9000 + "=" * 7001,
        "語" * 5000,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode_ordinary(text) for text in texts
    ]
    long_text = "".join(rng.choices("acgt", k=1_000_000))
    assert codec.decode(codec.encode(pa.array([long_text]))).to_pylist() == [
        long_text.encode()
    ]


@pytest.mark.parametrize("seed", range(5))
def test_handles_merged_tokens_ranked_before_their_subtokens(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in itertools.product(b"ab", repeat=length)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 35)
        )
    }
    texts = ["".join(rng.choices("aaabbb ", k=60)) for _ in range(50)]
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=r"(\w)+|\s", mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = bpe.BpeCodec(ranks, r"(\w)+|\s").encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        reference_tokenizer.encode_ordinary(text) for text in texts
    ]


def test_round_trip_query_matches_tiktoken(spark, small_tables, tokenizer):
    def compute_count_and_digests(text: str) -> tuple:
        token_ids = tokenizer.encode_ordinary(text)
        return len(token_ids), *[
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, token_ids)), text)
        ]

    rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    expected = sorted(
        (row["doc_id"], *compute_count_and_digests(row["text"])) for row in rows
    )
    assert values(queries.byte_pair_round_trip(spark, small_tables)) == expected


def test_edge_case_rows_round_trip(spark, ranks, tokenizer):
    rows = collect_records(
        bpe.decode(
            bpe.encode(make_edge_case_documents(spark).coalesce(2), ranks), ranks
        )
    )
    assert [row["row"] for row in rows] == ["mine"] * len(EDGE_CASE_ROWS)
    assert all(
        row["token_ids"] == tokenizer.encode_ordinary(row["text"] or "") for row in rows
    )
    assert all(row["decoded"] == (row["text"] or "").encode() for row in rows)
    assert values(bpe.encode_and_decode(make_documents(spark, []), ranks)) == []


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [None], [-1], [len(ranks)], [10**9], [], [ranks[b"a"]]]
    encoded_df = make_dataframe(
        spark,
        schema(token_ids=ArrayType(INT)),
        [(token_ids,) for token_ids in token_id_lists],
    ).coalesce(1)
    assert values(bpe.decode(encoded_df, ranks), "decoded") == [(None,)] * 5 + [
        (b"",),
        (b"a",),
    ]
