"""Prepare training data: each command applies one operator to a Parquet table and writes its result to a new path."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from firmvalue.llm import queries, warc
from firmvalue.llm.bpe import BpeCodec
from firmvalue.llm.licenses import scan_licenses
from firmvalue.llm.line_dedup import LineMatching, remove_duplicate_lines
from firmvalue.llm.maxscore import top_inner_products
from firmvalue.llm.mixing import Mixture, mix_sources
from firmvalue.llm.neighbours import PartitionIndex, nearest_neighbours
from firmvalue.llm.quality import QualityModel, fit_quality_model, filter_by_quality
from firmvalue.llm.sharding import assign_shards, write_shards
from firmvalue.llm.simhash import SimHash, drop_near_duplicates
from firmvalue.session import create_session
from firmvalue.sources import filesystem


def fit_quality(spark: SparkSession, args: Namespace) -> None:
    """Fit the quality classifier on labelled documents and save it as JSON."""
    fit_quality_model(
        spark.read.parquet(args.input), spark.read.parquet(args.labels)
    ).save(spark, args.output)


def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Filter documents by quality score using a saved classifier."""
    model = QualityModel.load(spark, args.model)
    filter_by_quality(
        spark.read.parquet(args.input), model, args.min_score
    ).write.parquet(args.output)


def dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within a small edit distance."""
    config = LineMatching(args.max_edits, args.min_length)
    remove_duplicate_lines(spark.read.parquet(args.input), config).write.parquet(
        args.output
    )


def dedup_documents(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each group of near duplicates."""
    config = SimHash(args.shingle_words, args.max_distance)
    drop_near_duplicates(spark.read.parquet(args.input), config).write.parquet(
        args.output
    )


def find_licenses(spark: SparkSession, args: Namespace) -> None:
    """Annotate each document with the licence names and notices it contains."""
    scan_licenses(spark.read.parquet(args.input)).write.parquet(args.output)


def mix(spark: SparkSession, args: Namespace) -> None:
    """Upsample and downsample documents to match each source's target weight."""
    config = Mixture(dict(args.weights), args.share, args.max_copies, args.seed)
    mix_sources(spark.read.parquet(args.input), config).write.parquet(args.output)


def tokenize(spark: SparkSession, args: Namespace) -> None:
    """Replace each document's text with its token_ids."""
    docs = spark.read.parquet(args.input)
    codec = BpeCodec.for_corpus(docs, args.tokenizer)
    docs.withColumn("token_ids", codec.encode("text")).drop("text").write.parquet(
        args.output
    )


def shard(spark: SparkSession, args: Namespace) -> None:
    """Shuffle rows deterministically into shards with equal row counts."""
    write_shards(
        assign_shards(spark.read.parquet(args.input), args.shards, args.seed),
        args.output,
    )


def build_index(spark: SparkSession, args: Namespace) -> None:
    """Build an embedding index with learned partitions."""
    PartitionIndex.build(spark.read.parquet(args.input)).save(args.output)


def search_index(spark: SparkSession, args: Namespace) -> None:
    """Find each input embedding's nearest neighbours in a saved index, at a measured recall."""
    index = PartitionIndex.load(spark, args.index)
    nearest_neighbours(
        index, spark.read.parquet(args.input), args.k, args.recall
    ).write.parquet(args.output)


def search_exactly(spark: SparkSession, args: Namespace) -> None:
    """Find the top-k candidates for each input embedding by inner product of the quantised vectors."""
    query_df = spark.read.parquet(args.input)
    candidate_df = spark.read.parquet(args.candidates)
    top_inner_products(query_df, candidate_df, args.k, args.scale).write.parquet(
        args.output
    )


def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write pages to WARC archives, deduplicating identical payloads."""
    warc.write_archives(spark.read.parquet(args.input), args.output)


def read_warc(spark: SparkSession, args: Namespace) -> None:
    """Read a directory of WARC archives into a table, resolving revisit records."""
    warc.resolve_revisits(
        warc.read_archives(spark, args.input, args.stream_gzip)
    ).write.parquet(args.output)


def _weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def create_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="firmvalue.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(command: Callable[[SparkSession, Namespace], None]) -> Callable:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input")
        subparser.add_argument("output", help="a path that does not exist yet")
        return subparser.add_argument

    add_option = add_command(fit_quality)
    add_option(
        "--labels",
        required=True,
        help="a table of doc_id and quality, 1 for good and 0 for bad",
    )

    add_option = add_command(filter_quality)
    add_option("--model", required=True, help="the output of fit-quality")
    add_option("--min-score", type=float, default=queries.MIN_QUALITY)

    add_option = add_command(dedup_lines)
    add_option("--max-edits", type=int, default=LineMatching.max_edits)
    add_option(
        "--min-length",
        type=int,
        default=LineMatching.min_length,
        help="shorter lines match only if equal",
    )

    add_option = add_command(dedup_documents)
    add_option("--shingle-words", type=int, default=SimHash.shingle_words)
    add_option(
        "--max-distance",
        type=int,
        default=SimHash.max_distance,
        help="in differing bits of 64",
    )

    add_command(find_licenses)

    add_option = add_command(mix)
    add_option(
        "--weights",
        type=_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
        help="other sources are left out",
    )
    add_option(
        "--share",
        type=float,
        default=Mixture.share,
        help="the mix's words as a multiple of the corpus's",
    )
    add_option("--max-copies", type=int, default=Mixture.max_copies)
    add_option("--seed", type=int, default=Mixture.seed)

    add_option = add_command(tokenize)
    add_option(
        "--tokenizer", required=True, help="the JSON file of a byte-level BPE tokenizer"
    )

    add_option = add_command(shard)
    add_option("--shards", type=int, required=True)
    add_option("--seed", type=int, default=0)

    add_command(build_index)

    add_option = add_command(search_index)
    add_option("--index", required=True, help="the output of build-index")
    add_option("--k", type=int, default=20)
    add_option("--recall", type=float, default=0.95)

    add_option = add_command(search_exactly)
    add_option("--candidates", required=True, help="the table of embeddings to search")
    add_option("--k", type=int, default=5)
    add_option(
        "--scale",
        type=float,
        default=256,
        help="a component x counts as floor(scale * x)",
    )

    add_command(write_warc)

    add_option = add_command(read_warc)
    add_option(
        "--stream-gzip",
        action="store_true",
        help="for *.gz files that are too large to be held whole",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if the job failed because of invalid data or configuration."""
    args = create_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("firmvalue").setLevel(logging.INFO)
    spark = spark or create_session()
    try:
        # Fail fast: Spark also rejects an existing path, but only after all the work before the final write.
        if filesystem.exists(spark, args.output):
            raise ValueError(f"{args.output} exists already")
        args.command(spark, args)
    except (ValueError, AnalysisException) as error:
        print(f"firmvalue.llm: {error}", file=sys.stderr)
        return 1
    return 0
