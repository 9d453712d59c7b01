"""Test byte-pair encoding against the ``tokenizers`` library."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm.bpe import (
    BytePairCodec,
    MergeTable,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from landfall.llm.vocabularies import WORD_BPE, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"aaa 's 'LL ΑΣ İ é ́ 12 ²½ !! . a, ßéÿ ÷".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> </w>".split(),
    *" \n\t\x1c\x85\xa0  　",
]


@pytest.fixture(scope="module", params=[WORD_BPE, "byte_bpe_50k.json"])
def tokenizers(request):
    path = vocabulary_path(request.param)
    return BytePairCodec.load(path), Tokenizer.from_file(path)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.just(" ") | st.text(max_size=5)
        ),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference(tokenizers, fragments):
    codec, reference = tokenizers
    texts = list(map("".join, fragments))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encodes_and_decodes_dataframes(spark, tokenizers):
    codec, reference = tokenizers
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 40_000)]),
        *[(99, "twice")] * 2,
    ]
    docs = documents(spark, rows)
    actual = collect_sorted_by_id(decode_tokens(encode_texts(docs, codec), codec))
    for (doc_id, text), row in zip(rows, actual, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert row == {
            "doc_id": doc_id,
            "token_ids": ids,
            "text": reference.decode(ids, False),
        }
    assert collect_sorted_by_id(encode_and_decode(docs, codec)) == actual
    assert encode_and_decode(docs.limit(0), codec).isEmpty()


def test_long_word_encoding_matches_reference(tokenizers):
    codec, reference = tokenizers
    rng = random.Random(0)
    texts = [
        generate_text(1, 8000, language).replace(" ", "")
        for language in ("en", "de", "ru")
    ]
    for fragments in (
        ["a", "o", "l", "ha", "in", "the"],
        list("-=.!*_"),
        ["0", "1", "\U0001f602"],
    ):
        counts = rng.choices([1, 1, 2, 3, 7, 64, 257, 1001], k=400)
        texts.append("".join(rng.choice(fragments) * count for count in counts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_byte_level_round_trip_is_lossless():
    codec = BytePairCodec.load(vocabulary_path("byte_bpe_50k.json"))
    texts = [*EDGE_CASE_TEXTS[1:], " ".join(EDGE_CASE_FRAGMENTS)]
    assert codec.decode(codec.encode(pa.array(texts))) == texts


def test_unknown_and_null_ids_are_skipped(tokenizers):
    codec, reference = tokenizers
    ids = pa.array([None, [70, None, -1, 10**6, 127], []], pa.list_(pa.int32()))
    assert codec.decode(ids) == ["", reference.decode([70, 127]), ""]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(Path(vocabulary_path(WORD_BPE)).read_text())
    (tmp_path / "other.json").write_text(json.dumps(spec | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(str(tmp_path / "other.json"))


def test_rejects_merge_ranked_before_its_inputs():
    with pytest.raises(ValueError, match="rank after"):
        MergeTable.of({"a": 0, "b": 1, "ab": 2, "aba": 3}, [["ab", "a"], ["a", "b"]])
