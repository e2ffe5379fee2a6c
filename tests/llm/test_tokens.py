"""Test that the caching encoder returns the same token IDs as the tokenizers library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storypulse.llm import tokens
from tests.llm.corpora import edge_case_rows

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　'.,!1é中😀ж́",
    "  ",
    "\n\n",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def encode_to_lists(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()), end_id=7)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_tokenizers_library(vocabulary, plain_ids, texts):
    assert encode_to_lists(vocabulary, texts) == [
        [*plain_ids(text), 7] for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_CHUNKS", 10)
    for _, text in edge_case_rows():
        assert encode_to_lists(vocabulary, [text or ""]) == [[*plain_ids(text), 7]]


def test_other_tokenizer_types_encode_without_chunking(spark):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode("Two  Words.", add_special_tokens=False)
        .ids
    )
    assert encode_to_lists(
        tokens.Vocabulary.load(spark, str(tokenizer_path)), ["Two  Words.", ""]
    ) == [[*expected, 7], [7]]


def test_literal_special_token_maps_to_its_id_unless_escaped(
    spark, vocabulary, plain_ids
):
    texts = [
        "<|endoftext|>first",
        "old price <|endoftext|> new price",
        "no such token",
        "last <|endoftext|>",
    ]
    (special_id,) = plain_ids("<|endoftext|>")
    assert encode_to_lists(vocabulary, texts) == [
        [*plain_ids(text), 7] for text in texts
    ]
    escaped = encode_to_lists(tokens.Vocabulary.load(spark, escape_special=True), texts)
    assert not any(special_id in ids for ids in escaped) and len(escaped[1]) == 12
