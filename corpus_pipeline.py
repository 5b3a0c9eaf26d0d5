"""Turn raw documents into a tokenized training mix: filter, deduplicate, mix and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema and ignore
extra columns. Handling of null ids, sources and texts, long texts and duplicate rows is defined by each stage's
operator. Empty input produces empty output.
"""

from __future__ import annotations

import hashlib
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue.llm import queries
from firmvalue.llm.bpe import BpeCodec
from firmvalue.llm.frames import store, load_or_compute, sanitize_text
from firmvalue.llm.line_dedup import LineMatching, remove_duplicate_lines
from firmvalue.llm.mixing import mix_sources
from firmvalue.llm.quality import filter_by_quality
from firmvalue.llm.simhash import drop_near_duplicates
from firmvalue.sources import filesystem

_log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return filter_by_quality(
        docs.select(DOCUMENT_COLUMNS),
        queries.train_quality_model(spark, sf_dir),
        queries.MIN_QUALITY,
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Drop a document only if the removal leaves it blank."""
    deduplicated = remove_duplicate_lines(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    return (
        deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(DOCUMENT_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), queries.SIMHASH)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. Copies keep their id; texts with no words are dropped."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS), queries.MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether it round-trips. Null text produces no tokens."""
    codec = BpeCodec.for_corpus(docs, queries.tokenizer_file())
    encoded = docs.select(*DOCUMENT_COLUMNS, codec.round_trip("text").alias("tokens"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.col("tokens.ids").alias("token_ids"),
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        (F.col("tokens.decoded") == sanitize_text("text")).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mix_sources", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared folder as Parquet and reading it back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _compute_run_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash that changes whenever an input file or setting changes."""
    input_paths = [
        f"{sf_dir}/documents.parquet",
        f"{sf_dir}/labels.parquet",
        queries.tokenizer_file(),
    ]
    settings = queries.MIN_QUALITY, LineMatching(), queries.SIMHASH, queries.MIXTURE
    return hashlib.sha256(
        repr((filesystem.fingerprint(spark, input_paths), settings)).encode()
    ).hexdigest()[:16]


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, run_folder: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``<run_folder>/<stage>/current`` and log its row count.

    A rerun on the same folder skips stages that completed with identical input files and settings. A failed
    application therefore loses at most one stage, and new input is never mixed with stale results.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    fingerprint = _compute_run_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark,
            f"{run_folder}/{name}",
            fingerprint,
            partial(stage, spark, docs, sf_dir),
        )
        _log.info("%s leaves %d rows", name, docs.count())
    return docs
