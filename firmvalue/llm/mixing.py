"""Mix sources to target weights by upsampling and downsampling whole documents, using only Spark built-in functions.

At a sampling rate of 1.4, each document in a source gets one copy, plus a second with probability 0.4. Independent
draws would miss the target through sampling variance, so this uses pivotal sampling (Deville and Tillé, 1998). Each
step moves expected word count between two documents, preserving their inclusion probabilities, until one is selected or
rejected. The undecided document continues up a reduction tree, and the total word count is conserved at every step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue.llm.frames import pack_rows, row_key, store, unpack_rows
from firmvalue.llm.lookup import SkewAwareLookup
from firmvalue.operators.ranking import number_rows
from firmvalue.operators.tables import union_all

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """Source weights and sampling settings for a data mixture.

    ``weights`` is either a mapping from source to weight, where missing sources get zero, or a sequence assigned
    round-robin to the sources in name order, nulls last. The mixture targets ``share`` times the corpus word count,
    with at most ``max_copies`` of any document. ``fan_in`` is the approximate number of documents per tree node.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.share < 0
            or self.max_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "a mixture needs weights and a share of at least 0, max_copies from 1 and fan_in from 2"
            )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        cases = (
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    round_robin_weight = F.array(*(F.lit(float(weight)) for weight in weights))[
        (F.col("place") - 1) % len(weights)
    ]
    return number_rows(sources, by=[], order=[name.asc_nulls_last()]).select(
        *sources.columns, round_robin_weight.alias("weight")
    )


def _with_targets(sources: DataFrame, config: Mixture) -> DataFrame:
    """Allocate ``target`` word counts by weight, iteratively redistributing the excess from sources at their cap."""
    max_words = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target",
                F.least(max_words.cast("double"), F.col("weight") * words_per_weight),
            )
        words_per_weight = next_words_per_weight


def _pivotal_sampling_step(state: Column, candidate: Column, level: int) -> Column:
    """Move expected word count between the undecided (``open``) document and ``candidate`` until one is decided."""
    pivot = state["open"]
    total_mass = state["open"]["mass"] + candidate["mass"]
    max_mass = F.least(pivot["words"], total_mass)
    min_mass = total_mass - F.least(candidate["words"], total_mass)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(level), candidate["ticket"]), 11)
        / 2.0**53
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        is_selected = total_mass >= recipient["words"]
        undecided = F.when(
            is_selected, donor.withField("mass", total_mass - recipient["words"])
        )
        selected_keys = F.when(
            is_selected, F.array_append(state["taken"], recipient["key"])
        ).otherwise(state["taken"])
        return F.struct(
            undecided.otherwise(recipient.withField("mass", total_mass)).alias("open"),
            selected_keys.alias("taken"),
        )

    pivot_gains_mass = uniform_draw * (max_mass - min_mass) < pivot["mass"] - min_mass
    return F.when(pivot_gains_mass, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _reduce_level(candidates: DataFrame, level: int) -> DataFrame:
    """Run pivotal sampling in each tree node, leaving one undecided document (``open``) and the keys ``taken``."""
    nodes = candidates.groupBy("source", "node").agg(
        F.sort_array(F.collect_list("open")).alias("field")
    )
    initial_state = F.expr("struct(field[0] AS open, slice(field.key, 1, 0) AS taken)")
    final_state = F.aggregate(
        F.expr("slice(field, 2, size(field))"),
        initial_state,
        lambda acc, candidate: _pivotal_sampling_step(acc, candidate, level),
    )
    return store(nodes.select("source", "node", F.inline(F.array(final_state))))


def _sample_extra_copies(
    distinct_docs: DataFrame, max_docs_per_source: int, config: Mixture
) -> DataFrame:
    """Return the keys of the documents sampled for one extra copy beyond ``floor(rate)``."""
    word_count = (F.col("size") * F.col("rows")).cast("double")
    sampling_hash = F.xxhash64(F.lit(config.seed), "key")
    candidates = distinct_docs.filter("size > 0 AND rate % 1 > 0").select(
        "source",
        F.pmod(sampling_hash, F.ceil(F.col("units") / config.fan_in)).alias("node"),
        F.struct(
            sampling_hash.alias("ticket"),
            "key",
            word_count.alias("words"),
            (word_count * (F.col("rate") % 1)).alias("mass"),
        ).alias("open"),
    )
    levels = [_reduce_level(candidates, 0)]
    while config.fan_in ** len(levels) < max_docs_per_source:
        parents = levels[-1].withColumn("node", F.expr(f"node DIV {config.fan_in:d}"))
        levels.append(_reduce_level(parents, len(levels)))
    rounded_up_keys = (
        levels[-1].filter("2 * open.mass >= open.words").select("open.key")
    )
    return union_all(
        [
            rounded_up_keys,
            *(level.select(F.explode("taken").alias("key")) for level in levels),
        ]
    )


def _plan_document_copies(
    docs: DataFrame, key: Column, config: Mixture, text_col: str, source_col: str
) -> DataFrame:
    """Return one row per distinct document, with its number of input ``rows`` and the ``copies`` to emit of each."""
    word_count = F.zeroifnull(F.regexp_count(text_col, F.lit(_WORD_PATTERN))).cast(
        "long"
    )
    # Wrap the source in a struct to make it a null-safe join key.
    source = F.struct(F.col(source_col).alias("name"))
    doc_sizes = docs.select(
        key.alias("key"), source.alias("source"), word_count.alias("size")
    )
    distinct_docs = store(
        doc_sizes.groupBy("key", "source", "size").agg(F.count("*").alias("rows"))
    )
    source_totals = distinct_docs.groupBy("source").agg(
        F.expr("sum(size * rows) AS source_size"), F.count("*").alias("units")
    )
    targets = _with_targets(store(_with_weights(source_totals, config.weights)), config)
    source_lookup = SkewAwareLookup(
        targets.withColumn("uses", F.col("units")), "source"
    )

    doc_rates = source_lookup.attach(distinct_docs).withColumn(
        "rate", F.expr("IF(size > 0, target / source_size, 0)")
    )
    extra_copies = _sample_extra_copies(
        doc_rates, source_lookup.most_uses, config
    ).withColumn("extra", F.lit(1))
    return doc_rates.join(extra_copies, "key", "left").withColumn(
        "copies", F.expr("int(floor(rate)) + zeroifnull(extra)")
    )


def plan_mixture(
    docs: DataFrame,
    config: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, source and ``size``, its source's ``source_size`` and ``target``, and its ``copies``.

    Sizes are word counts, split on ASCII whitespace. The last undecided document of each source is rounded to the
    nearest whole copy, so the source misses its target by at most half that document, regardless of other document
    lengths. The plan is deterministic for the same rows and seed.

    A null or empty text has no words and gets no copies. A null source is treated like any other, and ids may be null
    or non-unique. Rows with the same id, text and source all count, and are sampled together as one longer document.
    Empty input gives an empty plan, and other columns are ignored.
    """
    plan = _plan_document_copies(
        docs, row_key(id_col, text_col, source_col), config, text_col, source_col
    )
    keyed_docs = docs.select(
        row_key(id_col, text_col, source_col).alias("key"),
        F.struct(id_col, source_col).alias("row"),
    )
    output_cols = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_rows(
        SkewAwareLookup(
            plan.selectExpr("key", *output_cols, "rows AS uses"), "key"
        ).attach(keyed_docs),
        **output_cols,
    )


def mix_sources(
    docs: DataFrame,
    config: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Emit each row of ``docs``, with all its columns, as many times as :func:`plan_mixture` specifies."""
    key = row_key(id_col, text_col, source_col)
    selected_docs = _plan_document_copies(
        docs, key, config, text_col, source_col
    ).filter("copies > 0")
    rows = SkewAwareLookup(
        selected_docs.selectExpr("key", "copies", "rows AS uses"), "key"
    ).attach(pack_rows(docs, key), hashed=True)
    return unpack_rows(rows.withColumn("copy", F.expr("explode(sequence(1, copies))")))
