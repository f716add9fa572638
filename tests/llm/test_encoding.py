"""Test that word-by-word encoding produces the same token IDs as encoding whole texts."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regionrisk.llm import batches, encoding
from regionrisk.llm.encoding import Encoder, get_tokenizer_path
from tests.llm.corpora import words_of

UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000"
TEXT_FRAGMENTS = [
    *"aZ@[1é.,!'s😀 \n\t\r\x00\x1c",
    *UNICODE_SPACES,
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return Encoder(tokenizer_path)


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(
        pa.array(["cut off", *texts], pa.string())[1:], 7
    )
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None)
@given(texts=TEXT_LISTS)
def test_matches_whole_text_encoding_for_any_whitespace(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 7] for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 0)
    for text in ("the same words", "the same words again"):
        assert encode_texts(encoder, [text]) == [[*plain_ids(text), 7]]


def test_cache_uses_under_64_bytes_per_word(tokenizer_path):
    encoder = Encoder(tokenizer_path)
    num_words = 50_000
    texts = pa.array([" ".join(f"w{i}" for i in range(num_words))])
    encode_texts(encoder, ["warm up"])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(texts, 7)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0]
        + pa.total_allocated_bytes()
        - arrow_bytes_before
    )
    tracemalloc.stop()
    assert retained_bytes < 64 * num_words


def test_hash_collisions_do_not_change_token_ids(
    tokenizer_path, plain_ids, monkeypatch
):
    monkeypatch.setattr("xxhash.xxh32_intdigest", len)
    encoder = Encoder(tokenizer_path)
    for text in ("rain hail snow", "snow rain hail", "hail snow mist"):
        assert encode_texts(encoder, [text]) == [[*plain_ids(text), 7]]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Two  Words", "", "it's\nover"]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode_texts(Encoder(path), texts) == expected


@given(TEXT_LISTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = batches.split_words(pa.array(["cut off", *texts], pa.string())[1:])
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    actual = [
        flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == list(map(words_of, texts))


def test_slices_never_split_a_text(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    slices = batches.iter_slices(pa.array(["ab", "cd", "a long text", "", "e"]))
    assert [text_slice.to_pylist() for text_slice in slices] == [
        ["ab", "cd"],
        ["a long text"],
        ["", "e"],
    ]
