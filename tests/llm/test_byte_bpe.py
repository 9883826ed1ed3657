import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import strategies as st

from holdfast.llm import byte_bpe
from holdfast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tests.llm.support import to_sorted_tuples

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT = st.text(
    st.sampled_from(" \n\t\r\x0b\x1c\x85\xa0   　'stremvldaA1٣.!é日ก😀\x00▁"),
    max_size=30,
)


def encode_texts(model: ByteBpe, texts: list[str]) -> list[list[int]]:
    ids, offsets = byte_bpe._get_codec(model.model).encoder(
        pa.array(texts, pa.string())
    )
    return pa.ListArray.from_arrays(offsets, ids).to_pylist()


def test_pretokenization_matches_tiktoken_for_every_character():
    # A letter, digit or symbol merges with the next byte if and only if no pre-token boundary separates them.
    pairs = [bytes([first, byte]) for first in b"a1!" for byte in range(256)]
    ranks = BYTE_VOCAB | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    texts = [f"a{character} 1{character} !{character}" for character in characters]
    reference_encoder = tiktoken.Encoding(
        "pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = encode_texts(ByteBpe.from_ranks(ranks), texts)
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != reference_encoder.encode_ordinary(text)
    ] == []


def test_lowest_rank_merges_first_and_exact_vocab_match_skips_merging():
    model = ByteBpe.from_ranks(
        BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    assert encode_texts(model, ["abc", "aaa", "xyz", "xyzz"]) == [
        [97, 256],
        [258, 97],
        [259],
        [120, 121, 122, 122],
    ]


@pytest.mark.parametrize("ranks", [BYTE_VOCAB | {b"ab": 300}, {b"a": 0}])
def test_rejects_invalid_vocab(ranks):
    with pytest.raises(ValueError):
        ByteBpe.from_ranks(ranks)


def test_out_of_vocab_ids_decode_to_replacement_characters(spark):
    df = spark.createDataFrame(
        [([97, None, -1, 2**40, 98], 1), (None, 2), ([], 3)], "ids array<long>, n int"
    )
    assert to_sorted_tuples(ByteBpe.from_ranks(BYTE_VOCAB).decode(df)) == [
        (b"", 2),
        (b"", 3),
        ("a���b".encode(), 1),
    ]
