"""Tests comparing BPE with the tokenizers library and the lexicon with a plain dict."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmvalue.llm import queries
from firmvalue.llm.bpe import BpeCodec
from firmvalue.llm.lexicon import Lexicon, compile_lexicon
from firmvalue.llm.vocabulary import BpeMerger, Vocabulary, WordSplitter
from tests.llm.corpus import (
    make_documents,
    random_sentence,
    table,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"'stdmrevlS1²!? \n\t\x1c\x85\xa0　é水😀́\U00011de0",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)
ENCODINGS = st.dictionaries(
    st.text("abÿ\0", max_size=5).map(str.encode), st.lists(st.integers(0, 3))
)


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(folder) -> Tokenizer:
    return Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encode(folder):
    vocabulary = Vocabulary.from_json((folder / "byte_bpe_50k.json").read_bytes())
    splitter = WordSplitter(vocabulary)
    merger = BpeMerger(vocabulary)

    def encode_texts(texts):
        words = splitter.split(pa.array(texts))
        ids_by_word = merger.encode(words.distinct).take(words.codes)
        return [
            ids_by_word[start:end].flatten().to_pylist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]

    return encode_texts


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example(["<|endof", "text|> ", "a'", "s", "a" * 301, "ab" * 100 + " " * 99])
def test_split_and_merge_match_reference_tokenizer(library, encode, texts):
    assert encode(texts) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(ENCODINGS, st.lists(st.binary()))
def test_lexicon_lookup_matches_source_dict(encodings, extra_words):
    words = [
        *encodings,
        *(word[:-1] for word in encodings),
        *(word + b"a" for word in encodings),
        *extra_words,
    ]
    is_known, ids = Lexicon(compile_lexicon(encodings)).look_up(
        pa.array(words, pa.binary())
    )
    assert is_known.tolist() == [word in encodings for word in words]
    assert ids.to_pylist() == [encodings[word] for word in words if word in encodings]


def test_lexicon_shares_common_suffixes():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 4, b"ed": 5}
    encodings = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # Three initial letters, then 'alk', 'ing', 'ed' and the end marker, each stored once.
    assert Lexicon(compile_lexicon(encodings)).arc_count == 3 + 3 + 3 + 2 + 1


def test_sample_digests_match_reference_tokenizer(spark, tiny, library):
    expected = []
    for row in queries.read_table(spark, tiny.path, "documents").collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        expected.append(
            (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.text))
        )
    assert sorted(queries.token_digests(spark, tiny.path).collect()) == sorted(expected)


@pytest.mark.parametrize("lexicon_words", [0, 50])
def test_edge_case_texts_round_trip_with_any_lexicon_size(
    spark, library, lexicon_words
):
    long_text = random_sentence(random.Random(12), 200_000)
    texts = [
        None,
        "",
        "it's",
        "it's",
        "a <|endoftext|><|endoftext|>\n",
        long_text,
        long_text[:99_999].replace(" ", ""),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    codec = BpeCodec.for_corpus(docs, queries.tokenizer_file(), lexicon_words)
    actual = (
        docs.select(codec.encode("text").alias("ids"))
        .select("ids", codec.decode("ids"))
        .collect()
    )
    assert actual == [
        (library.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in texts
    ]


def test_codec_from_empty_corpus_decodes_arbitrary_ids(spark, library):
    empty_df = make_documents(spark, [])
    codec = BpeCodec.for_corpus(empty_df, queries.tokenizer_file())
    rng = random.Random(13)
    assert empty_df.select(codec.encode("text")).collect() == []
    random_ids = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(9)]
        for _ in range(300)
    ]
    encoded_df = table(
        spark, "ids array<int>", [(ids,) for ids in [*random_ids, None, [None, -1, 64]]]
    )
    expected = [*library.decode_batch(random_ids, skip_special_tokens=False), "", "a"]
    assert [
        row[0] for row in encoded_df.select(codec.decode("ids")).collect()
    ] == expected


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json((folder / "word_bpe_49k.json").read_bytes())
