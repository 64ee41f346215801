import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.errors import SettingError
from farebox.frames import create_small_dataframe
from farebox.llm import bpe
from farebox.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "é",
    "Σ",
    "İ",
    " ",
    "\n",
    "'s",
    "'LL",
    "1",
    "!",
    "<|endoftext|>",
    "😀",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    return Vocabulary(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def assert_same_ids(pair, texts):
    vocabulary, hf_tokenizer = pair
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    actual = bpe.encode_texts(pa.array(texts), vocabulary).to_pylist()
    assert [
        text for text, a, b in zip(texts, actual, expected, strict=True) if a != b
    ] == []


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_token_ids_match_hf_tokenizer(pair, texts):
    assert_same_ids(pair, texts)


def test_token_ids_match_hf_tokenizer_across_basic_multilingual_plane(pair):
    characters = (
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert_same_ids(pair, [f"A{char}̣b 1{char}{char}! " for char in characters])


def test_document_encoding_and_decoding_match_hf_tokenizer(spark, pair):
    vocabulary, hf_tokenizer = pair
    texts = ["It's <|startoftext|>x<|ENDOFTEXT|>", "ab" * 3000, "é"]
    rows = with_edge_case_rows([*texts, generate_text(random.Random(1), 50_000)])
    docs_df = make_documents_df(spark, rows).withColumn("token_ids", F.lit("mine"))
    actual = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert len(actual) == len(rows)
    assert sort_rows(bpe.round_trip(docs_df, vocabulary).collect()) == sort_rows(actual)
    for row in actual:
        assert (
            row.token_ids
            == hf_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == hf_tokenizer.decode(
            row.token_ids, skip_special_tokens=False
        )
        assert row.decoded == (row.text or "") or not vocabulary.decodes_bytes
    assert bpe.encode(make_documents_df(spark, []), vocabulary).count() == 0


def test_decode_skips_null_and_unknown_ids(spark, pair):
    vocabulary, hf_tokenizer = pair
    rows = [(None,), ([],), ([160, None, -1, 10**6, 700],)]
    actual = bpe.decode(
        create_small_dataframe(spark, rows, "token_ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded for row in actual] == ["", "", hf_tokenizer.decode([160, 700])]


def test_vocabulary_rejects_out_of_order_merges(tmp_path):
    spec = json.loads(Path(tokenizer_path("word_bpe_49k.json")).read_text())
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(SettingError, match="order of merges"):
        Vocabulary(str(tmp_path / "reversed.json"))
