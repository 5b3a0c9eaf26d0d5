"""Text quality classifier using regularised quadratic discriminant analysis (QDA) on document-level features.

High-quality text is fairly homogeneous while low-quality text varies widely, so each class has its own covariance
(Friedman, "Regularized Discriminant Analysis", 1989). Fitting only needs sums over the labelled rows, at any scale.
"""

from __future__ import annotations

import json
import logging
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    make_byte_mask,
    flatten_to_bytes,
    to_list_array,
    offsets_to_parent_indices,
    make_chunked_udf,
)
from firmvalue.llm.frames import sanitize_text
from firmvalue.sources import filesystem
from firmvalue.sources.workspace import fits_broadcast

_log = logging.getLogger(__name__)

_WORD_BYTES = ~make_byte_mask(string.whitespace.encode())
# ASCII symbols, excluding ordinary prose punctuation.
_SYMBOL_BYTES = make_byte_mask(rb"#$%&*+/<=>@[\]^_`{|}~")
# Additive smoothing: count a few extra typical words per text so that very short texts do not get noisy features.
_PRIOR_WORDS, _ORDINARY_WORD_LENGTH = 4, 5
# Added to each ratio before the log transform so that a single stray character does not make a text an outlier.
_SHARE_OFFSET = 0.25
_MIN_VARIANCE = 1e-6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def _count_repeated_ngrams(words: TokenizedTexts, length: int) -> np.ndarray:
    """For each text, count the n-grams of ``length`` words that already occurred earlier in that text."""
    text_idx = offsets_to_parent_indices(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(text_idx)) + length <= words.bounds[text_idx + 1]
    )
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        ngram_hashes = (
            ngram_hashes + words.codes[starts + offset].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    num_texts = len(words.bounds) - 1
    index_bits = num_texts.bit_length()
    keys = np.sort(
        text_idx[starts].astype(np.uint64) << (64 - index_bits)
        | ngram_hashes >> index_bits
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> (64 - index_bits)).astype(np.int64),
        minlength=num_texts,
    )


def _statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per text, log-transformed so that the features are roughly normal.

    The features are word count, mean word length, and the per-word rates of uppercase words, symbols, distinct words
    and distinct trigrams.
    """
    data, offsets = flatten_to_bytes(texts)
    words = TokenizedTexts.split(data, offsets, _WORD_BYTES)
    vocabulary = words.distinct.cast(pa.large_string())
    lengths = pc.utf8_length(vocabulary).to_numpy()
    is_uppercase = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False) & (
        lengths > 2
    )

    num_words = np.diff(words.bounds) + _PRIOR_WORDS
    num_chars = (
        _segment_sums(lengths[words.codes], words.bounds)
        + _PRIOR_WORDS * _ORDINARY_WORD_LENGTH
    )
    feature_counts = [
        _segment_sums(is_uppercase[words.codes], words.bounds),
        np.diff(np.searchsorted(np.flatnonzero(_SYMBOL_BYTES.take(data)), offsets)),
        num_words - _count_repeated_ngrams(words, 1),
        num_words - _count_repeated_ngrams(words, 3),
    ]
    return np.log(
        np.column_stack(
            [
                num_words,
                num_chars / num_words,
                *(count / num_words + _SHARE_OFFSET for count in feature_counts),
            ]
        )
    )


def text_statistics(text: Column | str) -> Column:
    """Return the classifier's feature array for a text. Null text is treated as empty, and all values are finite."""

    def extract_features(texts: pa.Array) -> pa.Array:
        features = _statistics(texts)
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )

    return make_chunked_udf(lambda: extract_features, "array<double>")(
        sanitize_text(text)
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by the class prior. ``whitener`` is the covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        """Build a density, factoring the covariance once so that a Mahalanobis distance is one matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row of ``features``, up to a constant shared by all classes."""
        return (
            self.log_scale
            - np.square((features - self.mean) @ self.whitener.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The densities of bad and of good texts. Without them, every text scores 0.5."""

    bad: ClassDensity | None = None
    good: ClassDensity | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file so that later batches can be scored identically."""
        filesystem.write_bytes(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`. The matrix factors are stored, so nothing is recomputed."""
        model_dict = json.loads(filesystem.read_bytes(spark, path))
        densities = [
            ClassDensity(
                np.array(density["mean"]),
                np.array(density["whitener"]),
                density["log_scale"],
            )
            for density in (model_dict["bad"], model_dict["good"])
            if density
        ]
        return cls(*densities)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of ``features``."""
        if self.bad is None or self.good is None:
            return np.full(len(features), 0.5)
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, scored independently and untruncated. Null counts as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_statistics(texts)))

        return make_chunked_udf(lambda: score_batch, "double")(sanitize_text(text))


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of ``[1, features]`` per batch and class, which holds the count, sums and raw moments."""
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
        )
        by_class = [
            design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
        ]
        yield pa.record_batch(
            {"label": [0, 1], "moments": [(rows.T @ rows).ravel() for rows in by_class]}
        )


def _class_moments(examples_df: DataFrame) -> np.ndarray:
    sums_df = (
        examples_df.mapInArrow(_partial_moments, "label long, moments array<double>")
        .select("label", F.posexplode("moments").alias("cell", "moment"))
        .groupBy("label", "cell")
        .agg(F.sum("moment"))
    )
    flat_moments = [moment for _, _, moment in sorted(sums_df.collect())]
    dim = round((len(flat_moments) / 2) ** 0.5)
    return np.reshape(flat_moments, (2, dim, dim))


def _build_training_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``statistics`` and ``label`` of each labelled text, without shuffling the text column.

    If the labels are small enough, they are broadcast and features are computed only for labelled texts. Otherwise
    features are computed for all texts and then joined to the labels.
    """
    features = text_statistics("text").alias("statistics")
    if fits_broadcast(labels):
        return texts.join(F.broadcast(labels), "id").select(features, "label")
    return texts.select("id", features).join(labels, "id").drop("id")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on all documents labelled good (1) or bad (0) in ``labels``.

    Each class covariance is blended with the average of the two by the fraction ``pooling`` (more if the class has few
    examples), then shrunk towards its diagonal by ``shrinkage``. The result has a Cholesky factor even if all examples
    are identical. Rows with a null id or any other label are ignored, null text is treated as empty, and rows are not
    deduplicated. If either class has no examples, a warning is logged and the model scores every text 0.5.
    """
    valid_labels_df = (
        labels.filter(F.col(label_col).isin(0, 1))
        .select(id_col, F.col(label_col).cast("long"))
        .toDF("id", "label")
    )
    moments = _class_moments(
        _build_training_examples(
            docs.select(id_col, text_col).toDF("id", "text"), valid_labels_df
        )
    )
    if not moments.size or not (counts := moments[:, 0, 0]).all():
        _log.warning("the labels lack good or bad examples, so every text scores 0.5")
        return QualityModel()

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    densities = []
    for count, mean, class_cov in zip(counts, means, covariances):
        class_cov_weight = (1 - pooling) * count / (count + len(mean))
        pooled_cov = class_cov_weight * class_cov + (
            1 - class_cov_weight
        ) * covariances.mean(axis=0)
        shrunk_cov = (1 - shrinkage) * pooled_cov + np.diag(
            shrinkage * pooled_cov.diagonal() + _MIN_VARIANCE
        )
        densities.append(ClassDensity.of(count / counts.sum(), mean, shrunk_cov))
    return QualityModel(*densities)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, without a shuffle.

    Rows are scored independently, so duplicates are either all kept or all dropped. Ids and other columns pass through
    unchanged regardless of their names or values. Empty input produces empty output.
    """
    return docs.filter(model.score(text_col) >= min_score)
