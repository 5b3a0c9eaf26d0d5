"""Queries that run the corpus operators with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``. Where an operator's
output is as large as its input, the query returns counts and digests for comparing runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue.llm import warc
from firmvalue.llm.bpe import BpeCodec
from firmvalue.llm.license_templates import COMMON_NAMES
from firmvalue.llm.licenses import scan_licenses
from firmvalue.llm.line_dedup import remove_duplicate_lines
from firmvalue.llm.maxscore import top_inner_products
from firmvalue.llm.mixing import Mixture, plan_mixture
from firmvalue.llm.neighbours import PartitionIndex, nearest_neighbours
from firmvalue.llm.quality import QualityModel, fit_quality_model
from firmvalue.llm.sharding import assign_shards
from firmvalue.llm.simhash import SimHash, near_duplicate_groups
from firmvalue.sources.workspace import scratch_folder

MIXTURE = Mixture(weights=(5, 2, 1), share=1.0, max_copies=3)
SIMHASH = SimHash(shingle_words=4, max_distance=4)
MIN_QUALITY = 0.3

# Reference SQL for four of the queries, covering the expected output that plain DuckDB SQL can express.
COMMON_LICENSE_NAMES_SQL = r"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM words
), places AS (
    SELECT doc_id, start, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public' AND lead(word, 2) OVER onward = 'license' THEN 'gpl'
    END AS label
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY start) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN places USING (doc_id) GROUP BY ALL
"""
MIXTURE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), shares AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER () - sum(source_size) OVER rest))
        / sum(weight) OVER rest AS per_weight
    FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM shares)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
QUANTISED_TOP_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS steps
    FROM embeddings WHERE len(steps) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.steps, offered.steps)]), 0)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id != offered.vec_id WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        IF(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    'ok' AS status
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path in ``tokenizer_dir``, defaulting to the local ``$TOKENIZER_DIR``."""
    if not tokenizer_dir and not os.environ.get("TOKENIZER_DIR"):
        raise ValueError("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return f"{tokenizer_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on 80% of the labelled documents, holding out the rest for testing."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth embedding, by inner product."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        PartitionIndex.build(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        k=20,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from each document, reporting removal counts and the documents that retain the lines."""
    deduplicated_df = remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "text",
        "bigint(size(filter(removed_lines, line -> line.exact))) AS n_exact_removed",
        "bigint(size(filter(removed_lines, line -> NOT line.exact))) AS n_near_removed",
        "removed_lines.line_no AS removed_line_numbers",
        "array_sort(array_distinct(removed_lines.kept_id)) AS kept_in_doc_ids",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and the positions where it names one of the three most common licences."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    common_matches = F.filter(
        "licenses",
        lambda match: match["template"].isin(
            [template.name for template in COMMON_NAMES]
        ),
    )
    return scanned_df.withColumn("base", common_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards of equal row counts and return each one's shard, slot, size and checksum."""
    documents_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(documents_df, shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mixture."""
    plan_df = plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents_df = read_table(spark, data_dir, "documents")
    codec = BpeCodec.for_corpus(documents_df, tokenizer_file())
    return documents_df.select(
        "doc_id", codec.round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("tokens.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest document id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"), SIMHASH)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quantised_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for every fiftieth embedding, with components quantised to steps of 1/256."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings_df.filter("vec_id % 50 = 0"), embeddings_df, k=5, scale=256
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it is in the holdout set."""
    score = train_quality_model(spark, data_dir).score("text").alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each one's payload size, digest and whether it is a revisit."""
    archive_dir = f"{scratch_folder(spark)}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records_df = (
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url", "date")
    )
    resolved_df = warc.resolve_revisits(records_df, list(payload_cols))
    return resolved_df.select(
        "page_id", *payload_cols, "record_type", "refers_to", "status"
    )
