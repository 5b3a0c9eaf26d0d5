"""Detect license names and notices in texts, using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of every template word. The index then stores the template positions of
the words with the highest inverse document frequency (IDF). In the second pass, each occurrence of an indexed word
yields a candidate alignment with a template, which is verified by checking the other words at their relative positions
and matching the key phrases exactly. Neither pass shuffles any text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.llm.arrays import (
    TokenizedTexts,
    make_byte_mask,
    flatten_to_bytes,
    to_list_array,
    offsets_to_parent_indices,
    make_chunked_udf,
    iter_chunk_slices,
    iter_array_chunks,
)
from firmvalue.llm.frames import unpack_rows, sanitize_text
from firmvalue.llm.license_templates import TEMPLATES, LicenseTemplate

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WORD_BYTES = make_byte_mask(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_OOV_TERM_ID = -1
_CELLS_PER_BATCH = 2**18
_MATCH_SCHEMA = "struct<start: long, template: string, label: string, score: double>"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = flatten_to_bytes(texts)
    return TokenizedTexts.split(_LOWER_CASE.take(data), offsets, _WORD_BYTES)


def _to_term_ids(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index of every word, and each text's offsets into that array."""
    words = _tokenize(texts)
    vocab_indices = pc.index_in(words.distinct, vocabulary).fill_null(_OOV_TERM_ID)
    return vocab_indices.to_numpy()[words.codes], words.bounds


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary term over all texts."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total number of texts.
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_array_chunks(batch[0])
        ):
            term_ids, offsets = _to_term_ids(chunk, vocabulary)
            in_vocab = term_ids != _OOV_TERM_ID
            has_term = np.zeros((len(chunk), vocab_size), bool)
            has_term[
                offsets_to_parent_indices(offsets)[in_vocab], term_ids[in_vocab]
            ] = True
            counts += np.append(has_term.sum(axis=0), len(chunk))
        yield pa.record_batch({"term": np.arange(vocab_size + 1), "texts": counts})

    totals = dict(
        texts.mapInArrow(count_doc_frequencies, "term long, texts long")
        .groupBy("term")
        .sum("texts")
        .collect()
    )
    counts = np.array([totals.get(term_id, 0) for term_id in range(vocab_size + 1)])
    return 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))


class _CompiledTemplate:
    """A template's term ids, normalized IDF weights, key phrase spans and anchors (positions of its rarest terms)."""

    def __init__(
        self,
        template: LicenseTemplate,
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
    ):
        self.terms = _to_term_ids(pa.array([template.text]), vocabulary)[0]
        phrases = template.key_phrases or (template.text,)
        self.phrases = [
            self._locate(_to_term_ids(pa.array([phrase]), vocabulary)[0], template)
            for phrase in phrases
        ]
        self.shares = idf[self.terms] / idf[self.terms].sum()
        # A text with none of the anchor terms cannot reach min_score, so indexing only those loses no matches.
        rarest_first = np.argsort(-self.shares, kind="stable")
        num_anchors = (
            np.searchsorted(
                np.cumsum(self.shares[rarest_first]), 1 - min_score + 1e-9, side="right"
            )
            + 1
        )
        self.anchors = rarest_first[:num_anchors]

    def _locate(self, phrase: np.ndarray, template: LicenseTemplate) -> slice:
        for start in range(len(self.terms)):
            if len(phrase) and np.array_equal(
                self.terms[start : start + len(phrase)], phrase
            ):
                return slice(start, start + len(phrase))
        raise ValueError(
            f"the template {template.name!r} must have words, and hold each of its key phrases"
        )

    def verify(self, windows: np.ndarray, slack: int) -> np.ndarray:
        """Score each window by the IDF weight matched within ``slack`` positions, or 0 if a key phrase is missing.

        The first key phrase must be at its exact position, so each occurrence has only one valid alignment.
        """
        term_matches = np.stack(
            [
                windows[:, shift:][:, : len(self.terms)] == self.terms
                for shift in range(2 * slack + 1)
            ]
        )
        has_all_phrases = term_matches[slack, :, self.phrases[0]].all(axis=1)
        for phrase in self.phrases[1:]:
            has_all_phrases &= term_matches[:, :, phrase].all(axis=2).any(axis=0)
        return np.where(
            has_all_phrases,
            1 - (~term_matches.any(axis=0) * self.shares).sum(axis=1),
            0,
        )


class _RareWordIndex:
    """An inverted index from each rare word to its postings: (template, offset within the template) pairs."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        texts: DataFrame,
        min_score: float,
        slack: int,
    ):
        self.min_score, self.slack = min_score, slack
        self.names = pa.array([template.name for template in templates])
        self.labels = pa.array([template.label for template in templates])
        self.vocabulary = _tokenize(
            pa.array([template.text for template in templates])
        ).distinct
        idf = _compute_idf(texts, self.vocabulary)
        self.patterns = [
            _CompiledTemplate(template, self.vocabulary, idf, min_score)
            for template in templates
        ]
        # The last posting list stays empty, for out-of-vocabulary words.
        postings = [[] for _ in range(len(self.vocabulary) + 1)]
        for template_id, pattern in enumerate(self.patterns):
            for offset in pattern.anchors:
                postings[pattern.terms[offset]].append(
                    {"template": template_id, "offset": offset}
                )
        self.postings = pa.array(postings)
        self.is_rare = np.array([bool(entries) for entries in postings])

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count and license matches of each text."""
        term_ids, offsets = _to_term_ids(texts, self.vocabulary)
        text_ids, starts, template_ids = self._alignments(term_ids, offsets)
        scores = np.zeros(len(text_ids))
        for template_id in np.unique(template_ids):
            pattern, candidates = self.patterns[template_id], np.flatnonzero(
                template_ids == template_id
            )
            window_offsets = np.arange(-self.slack, len(pattern.terms) + self.slack)
            for batch in (
                candidates[chunk]
                for chunk in iter_chunk_slices(
                    np.full(len(candidates), len(window_offsets)), _CELLS_PER_BATCH
                )
            ):
                positions = starts[batch, None] + window_offsets
                in_bounds = (positions >= offsets[text_ids[batch], None]) & (
                    positions < offsets[text_ids[batch] + 1, None]
                )
                windows = np.where(
                    in_bounds, term_ids.take(positions, mode="clip"), _OOV_TERM_ID
                )
                scores[batch] = pattern.verify(windows, self.slack)
        text_ids, starts, template_ids, scores = (
            column[scores >= self.min_score]
            for column in (text_ids, starts, template_ids, scores)
        )
        matches = pa.StructArray.from_arrays(
            [
                np.maximum(starts - offsets[text_ids], 0),
                self.names.take(template_ids),
                self.labels.take(template_ids),
                scores,
            ],
            ["start", "template", "label", "score"],
        )
        matches_by_text = to_list_array(
            matches, np.searchsorted(text_ids, np.arange(len(offsets)))
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), matches_by_text], ["n_words", "licenses"]
        )

    def _alignments(self, term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct (text, start, template) candidates from the index, as a three-row array."""
        rare_positions = np.flatnonzero(self.is_rare[term_ids])
        postings = self.postings.take(term_ids[rare_positions])
        positions = rare_positions[pc.list_parent_indices(postings).to_numpy()]
        entries = postings.flatten()
        text_ids = np.searchsorted(offsets, positions, side="right") - 1
        starts = positions - entries.field("offset").to_numpy()
        template_ids = entries.field("template").to_numpy()
        shifts = range(-self.slack, self.slack + 1)
        candidates = np.hstack(
            [np.stack([text_ids, starts + shift, template_ids]) for shift in shifts]
        )
        candidates = candidates[:, np.lexsort(candidates[::-1])]
        return candidates[:, np.diff(candidates, axis=1, prepend=-1).any(axis=0)]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.75,
    slack: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of matches with ``start``, ``template``, ``label`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased; ``start`` is a zero-based
    word index. The score is the fraction of a template's total IDF matched within ``slack`` words of the expected
    positions, and must be at least ``min_score``. Matches are sorted by ``start``, then by template order.

    Texts are never truncated. A null or empty text has no words and no matches. Duplicate rows each count towards the
    document frequencies and get the same result. Empty input gives empty output, and other columns pass through unless
    they share a name with an output column.
    """
    if not templates or not 0 < min_score <= 1 or slack < 0:
        raise ValueError(
            "a scan needs templates, a min_score above 0 and up to 1, and a slack of at least 0"
        )
    index = _RareWordIndex(
        templates, docs.select(sanitize_text(text_col).alias("text")), min_score, slack
    )
    scan_udf = make_chunked_udf(
        lambda: index.scan, f"n_words long, licenses array<{_MATCH_SCHEMA}>"
    )
    scanned = docs.select(
        F.struct("*").alias("row"), scan_udf(sanitize_text(text_col)).alias("found")
    )
    return unpack_rows(
        scanned, n_words=F.col("found.n_words"), licenses=F.col("found.licenses")
    )
