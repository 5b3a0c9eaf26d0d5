"""Byte-level BPE encoding and decoding of a corpus, producing the same token ids as the ``tokenizers`` library.

A few frequent words make up most of a corpus. They are counted across all texts, encoded once and compiled into a
lexicon that every executor memory-maps. Only words missing from the lexicon go through BPE merging on the fly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue.llm.arrays import to_list_array, make_chunked_udf, iter_array_chunks
from firmvalue.llm.frames import store, sanitize_text
from firmvalue.llm.lexicon import Lexicon, compile_lexicon
from firmvalue.llm.vocabulary import (
    LONG_WORD_BYTES,
    BpeMerger,
    Vocabulary,
    WordSplitter,
    interleave,
)
from firmvalue.operators.ranking import number_rows
from firmvalue.sources import filesystem
from firmvalue.sources.workspace import scratch_folder

# A task aggregates and flushes its word counts once it has buffered this many rows.
_MAX_BUFFERED_COUNTS = 2**19


def _merge_word_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    totals = (
        pa.Table.from_batches(counts)
        .group_by("word", use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return (
        totals.select(["word", "uses_sum"])
        .rename_columns(["word", "uses"])
        .to_batches()
    )


def _count_words(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counts = WordSplitter(vocabulary), []
        for words in (
            splitter.split(chunk)
            for batch in batches
            for chunk in iter_array_chunks(batch[0])
        ):
            counts.append(
                pa.record_batch(
                    {
                        "word": words.distinct.cast(pa.binary()),
                        "uses": np.bincount(words.codes),
                    }
                )
            )
            if sum(map(len, counts)) >= _MAX_BUFFERED_COUNTS:
                yield from _merge_word_counts(counts)
                counts = []
        if counts:
            yield from _merge_word_counts(counts)

    partial_counts = texts.mapInArrow(count_partition, "word binary, uses long").filter(
        F.length("word") <= LONG_WORD_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _encode_frequent_words(
    texts: DataFrame, vocabulary: Vocabulary, limit: int
) -> dict[bytes, list[int]]:
    """Encode the ``limit`` most frequent words that occur more than once, breaking ties in ascending word order."""
    repeated_words = store(_count_words(texts, vocabulary).filter("uses > 1"))
    top_words = number_rows(
        repeated_words, by=[], order=[F.desc("uses"), "word"]
    ).filter(F.col("place") <= limit)
    encode_udf = make_chunked_udf(lambda: BpeMerger(vocabulary).encode, "array<int>")
    encoded = top_words.select("word", encode_udf(F.col("word")).alias("ids")).toArrow()
    return dict(zip(encoded["word"].to_pylist(), encoded["ids"].to_pylist()))


def _distribute_lexicon(spark: SparkSession, lexicon: bytes) -> str:
    """Write a lexicon to the shared directory for current and future executors, and return its ``SparkFiles`` name."""
    name = f"lexicon-{uuid4().hex}.bin"
    path = f"{scratch_folder(spark)}/{name}"
    filesystem.write_bytes(spark, path, lexicon)
    spark.sparkContext.addFile(filesystem.qualify_path(spark, path))
    return name


def _make_encoder(
    vocabulary: Vocabulary, lexicon_name: str
) -> Callable[[pa.Array], pa.Array]:
    splitter = WordSplitter(vocabulary)
    merger = BpeMerger(vocabulary)
    lexicon = Lexicon.open(SparkFiles.get(lexicon_name))

    def encode(texts: pa.Array) -> pa.Array:
        words = splitter.split(texts)
        is_cached, cached_ids = lexicon.look_up(words.distinct)
        ids_by_word = interleave(
            is_cached, cached_ids, merger.encode(words.distinct.filter(~is_cached))
        ).take(words.codes)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.bounds]
        )

    return encode


def _make_round_trip_fn(
    vocabulary: Vocabulary, lexicon_name: str
) -> Callable[[pa.Array], pa.Array]:
    encode = _make_encoder(vocabulary, lexicon_name)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    return encode_and_decode


@dataclass(frozen=True)
class BpeCodec:
    """Encode and decode columns with one vocabulary. There is no shuffle, so duplicate rows give duplicate results."""

    vocabulary: Vocabulary
    lexicon_name: str

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        lexicon_words: int = 100_000,
        text_col: str = "text",
    ) -> BpeCodec:
        """Load a tokenizer file and compile the ``lexicon_words`` most frequent words in ``docs`` into a lexicon.

        The lexicon is only a cache: token ids do not depend on the corpus it was built from, which may even be empty.
        """
        spark = docs.sparkSession
        vocabulary = Vocabulary.from_json(filesystem.read_bytes(spark, tokenizer_path))
        ids_by_word = _encode_frequent_words(
            docs.select(sanitize_text(text_col).alias("text")),
            vocabulary,
            lexicon_words,
        )
        return cls(vocabulary, _distribute_lexicon(spark, compile_lexicon(ids_by_word)))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text gives an empty array.

        No special tokens are added, but any that appear literally in the text are encoded with their ids.
        """
        return make_chunked_udf(
            partial(_make_encoder, self.vocabulary, self.lexicon_name), "array<int>"
        )(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, keeping special tokens and skipping unknown ids. A null array gives an empty string."""
        vocabulary = self.vocabulary
        return make_chunked_udf(lambda: vocabulary.decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        fn_factory = partial(_make_round_trip_fn, self.vocabulary, self.lexicon_name)
        return make_chunked_udf(fn_factory, "ids array<int>, decoded string")(
            sanitize_text(text)
        )
