"""Detect toxic passages as the maximal scoring segments of a text's token log-odds.

Averaging over a long document dilutes a single abusive paragraph, while taking the maximum penalises long documents for
chance matches. Instead, each segment is tested against a null model for clean text of the same length, and the
evidence from significant segments is summed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
    run_offsets,
    to_list_array,
)
from weirwatch.llm.boosting import sigmoid
from weirwatch.llm.examples import MAX_EXAMPLES, labelled_texts
from weirwatch.llm.frames import let, materialize, with_struct_fields
from weirwatch.llm.segments import ExtremeValueModel, maximal_segments
from weirwatch.llm.texts import TextBatch, WordSpans, slice_by_bytes, map_texts
from weirwatch.runtime import share, shared_for_now, staging_scope

THRESHOLD = 0.7
STEM_LETTERS = 4
_RESULT_SCHEMA = "score double, passages array<struct<start int, end int, log_odds double, p_value double>>"
_WEIGHT_COLUMNS = ("weight", "weight_without_clean", "weight_without_toxic")


@dataclass(frozen=True)
class Scan:
    """Hyperparameters for lexicon fitting and segment scoring.

    ``prior_strength`` is the Dirichlet prior's pseudo-count, in documents, for a discriminative term, and
    ``telling_share`` is the prior probability that a term is discriminative. A token scores its log-odds if they are at
    least ``min_log_odds``, and otherwise incurs the penalty ``gap_cost``. A passage is significant if its p-value
    against clean text of the same length is below ``significance``.
    """

    prior_strength: float = 0.1
    telling_share: float = 0.001
    min_log_odds: float = 2.0
    gap_cost: float = 0.02
    significance: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Each ``lexicon`` row has a ``term`` (a word, or a stem followed by ``*``) and its ``weight``."""

    lexicon: pa.Table
    scan: Scan
    chance: ExtremeValueModel
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    scan: Scan = Scan(),
) -> ToxicityModel:
    """Fit the lexicon and its calibration on at most ``max_examples`` documents, selected by ``labelled_texts``.

    Calibration uses leave-one-out scoring: each example's own counts are excluded from the lexicon, so no holdout set
    is needed. If either class has no examples, the model scores every text as zero.
    """
    with staging_scope():
        examples = labelled_texts(
            docs, labels, label_col, id_col, text_col, max_examples
        )
        lexicon = _build_lexicon(examples, scan).toArrow().combine_chunks()
        with shared_for_now(docs.sparkSession, lexicon) as shared_lexicon:

            def scan_examples(batches):
                for batch in batches:
                    for rows in slice_by_bytes(batch["text"]):
                        label = batch["label"][rows]
                        segments = _Segments.of(
                            batch["text"][rows],
                            shared_lexicon.value,
                            scan,
                            1 + label.to_numpy(),
                        )
                        columns = [
                            label,
                            np.diff(segments.words.offsets),
                            to_list_array(segments.scores, segments.offsets),
                        ]
                        yield pa.record_batch(columns, ["label", "n_tokens", "scores"])

            scored = examples.mapInArrow(
                scan_examples, "label int, n_tokens bigint, scores array<double>"
            ).toArrow()

    is_toxic = scored["label"].to_numpy() == 1
    n_tokens = scored["n_tokens"].to_numpy()
    scores = pc.list_flatten(scored["scores"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(scored["scores"]))
    clean_scores = scores[~is_toxic[offsets_to_row_indices(offsets)]]
    null_model = ExtremeValueModel.fit(
        len(clean_scores),
        math.fsum(clean_scores),
        n_tokens[~is_toxic].sum(),
        scan.min_log_odds,
    )
    evidence, _ = _compute_evidence(scores, offsets, n_tokens, null_model, scan)
    lexicon = lexicon.select(["term", "weight"])
    return ToxicityModel(lexicon, scan, null_model, *_calibrate(evidence, is_toxic))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (the toxicity probability), ``passages`` and ``predicted`` (1 if ``score >= threshold``).

    ``passages`` lists every significant passage in order, with its ``start`` and ``end`` as zero-based code point
    offsets, its summed ``log_odds`` and its ``p_value``. Each row is scored independently on its full text, without a
    shuffle, so duplicate rows get the same score. Null and empty texts get no passages and the lowest score. Existing
    columns with these three names are overwritten; all others pass through.
    """
    shared_lexicon = share(docs.sparkSession, model.lexicon)
    scan = model.scan
    null_model = model.chance
    intercept = model.intercept
    slope = model.slope

    def score_batch(texts: pa.Array) -> pa.Array:
        segments = _Segments.of(texts, shared_lexicon.value, scan)
        evidence, p_values = _compute_evidence(
            segments.scores,
            segments.offsets,
            np.diff(segments.words.offsets),
            null_model,
            scan,
        )
        significant = p_values < scan.significance
        fields = {
            **segments.code_point_spans(),
            "log_odds": segments.scores,
            "p_value": p_values,
        }
        passages = pa.StructArray.from_arrays(
            list(fields.values()), list(fields)
        ).filter(significant)
        columns = [
            sigmoid(intercept + slope * evidence),
            to_list_array(passages, lengths_to_offsets(significant)[segments.offsets]),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "passages"])

    scored = with_struct_fields(docs, map_texts(text_col, score_batch, _RESULT_SCHEMA))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _extract_terms(words: WordSpans) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each token's dictionary code, plus the lowercased word and the stem for each code."""
    codes, vocabulary = words.encoded()
    lowercased = pc.utf8_lower(vocabulary)
    return (
        codes,
        lowercased,
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lowercased, 0, STEM_LETTERS), "*", ""
        ),
    )


def _count_terms(batches):
    """Yield per-batch toxic and clean document frequencies for each word and stem."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], 4 << 20):
            words = TextBatch.of(batch["text"][rows]).letters_and_digits()
            is_toxic = batch["label"][rows].to_numpy() == 1
            codes, *term_arrays = _extract_terms(words)
            for terms in (term_array.dictionary_encode() for term_array in term_arrays):
                doc_term_keys = np.sort(
                    offsets_to_row_indices(words.offsets) << 32
                    | terms.indices.to_numpy()[codes]
                )
                doc_term_keys = doc_term_keys[run_offsets(doc_term_keys)[:-1]]
                bin_indices = (
                    2 * (doc_term_keys & 0xFFFFFFFF) + is_toxic[doc_term_keys >> 32]
                )
                counts = np.bincount(bin_indices, minlength=2 * len(terms.dictionary))
                yield pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "toxic": counts[1::2],
                        "clean": counts[::2],
                    }
                )


def _build_lexicon(examples: DataFrame, scan: Scan) -> DataFrame:
    """Return the terms that affect scoring, with their ``_WEIGHT_COLUMNS``.

    Toxic rates are smoothed with hierarchical Dirichlet priors: a stem's prior is centred on the corpus base rate, and
    a word's on its stem's rate. Rare and unseen forms of an insult therefore inherit its weight, while a harmless word
    with the same stem overrides it. The posterior mean is then shrunk towards the base rate by the probability that
    the term is not discriminative.
    """
    counts = examples.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    )
    counts = materialize(
        counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return counts.limit(0).select(
            "term", *(F.lit(0.0).alias(name) for name in _WEIGHT_COLUMNS)
        )
    base_rate = total_toxic / (total_toxic + total_clean)

    def estimate_toxic_rate(
        prior: Column, excluded_toxic: int, excluded_clean: int
    ) -> Column:
        toxic = F.greatest(F.col("toxic") - excluded_toxic, F.lit(0))
        clean = F.greatest(F.col("clean") - excluded_clean, F.lit(0))
        mean = (toxic + scan.prior_strength * prior) / (
            toxic + clean + scan.prior_strength
        )
        log_likelihood_ratio = toxic * F.log(mean / base_rate) + clean * F.log(
            (1 - mean) / (1 - base_rate)
        )
        # The exponent ensures that only an almost exclusively toxic stem gives its words a high inclusion prior.
        inclusion_prior = F.greatest(
            F.greatest((prior - base_rate) / (1 - base_rate), F.lit(0.0)) ** 4,
            F.lit(scan.telling_share),
        )
        return base_rate + (mean - base_rate) / (
            1 + (1 / inclusion_prior - 1) * F.exp(-log_likelihood_ratio)
        )

    def rate_to_weight(rate: Column) -> Column:
        log_odds = F.log(rate / F.greatest(1 - rate, F.lit(1e-15))) - math.log(
            base_rate / (1 - base_rate)
        )
        return F.when(log_odds >= scan.min_log_odds, log_odds).otherwise(0.0)

    exclusions = dict(zip(_WEIGHT_COLUMNS, [(0, 0), (0, 1), (1, 0)], strict=True))
    is_stem = F.col("term").endswith("*")
    stems = counts.filter(is_stem).select(
        F.col("term").alias("stem"),
        *(
            estimate_toxic_rate(F.lit(base_rate), *excluded).alias(name)
            for name, excluded in exclusions.items()
        ),
    )
    stem_weights = [rate_to_weight(F.col(name)) for name in _WEIGHT_COLUMNS]
    word_weights = [
        let(estimate_toxic_rate(F.col(name), *excluded), rate_to_weight)
        for name, excluded in exclusions.items()
    ]
    words = counts.filter(~is_stem).withColumn(
        "stem", F.concat(F.substring("term", 1, STEM_LETTERS), F.lit("*"))
    )
    words = (
        words.join(stems, "stem")
        .filter(F.greatest(*word_weights, *stem_weights) > 0)
        .select("term", *word_weights)
    )
    return words.union(
        stems.filter(F.greatest(*stem_weights) > 0).select("stem", *stem_weights)
    ).toDF("term", *_WEIGHT_COLUMNS)


@dataclass(frozen=True)
class _Segments:
    """A batch's maximal scoring segments: first and last word indices, scores, and per-text ``offsets``."""

    texts: TextBatch
    words: WordSpans
    first: np.ndarray
    last: np.ndarray
    scores: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        column: pa.Array,
        lexicon: pa.Table,
        scan: Scan,
        weight_indices: np.ndarray | None = None,
    ) -> _Segments:
        """Find each text's segments. ``weight_indices`` selects a weight column per text (default: the first)."""
        texts = TextBatch.of(column)
        words = texts.letters_and_digits()
        codes, *term_arrays = _extract_terms(words)
        term_indices = (
            pc.coalesce(*(pc.index_in(terms, lexicon["term"]) for terms in term_arrays))
            .fill_null(-1)
            .to_numpy()
        )
        weight_table = np.array(
            [np.append(weights.to_numpy(), 0.0) for weights in lexicon.columns[1:]]
        )
        weights = weight_table[
            (
                0
                if weight_indices is None
                else np.repeat(weight_indices, np.diff(words.offsets))
            ),
            term_indices[codes],
        ]
        positions = np.flatnonzero(weights)
        hits = list(zip(positions.tolist(), weights[positions].tolist(), strict=True))
        hit_offsets = np.searchsorted(positions, words.offsets).tolist()
        segments_by_text = [
            maximal_segments(hits[start:end], scan.gap_cost)
            for start, end in pairwise(hit_offsets)
        ]
        first, last, scores = (
            np.array([segment for segments in segments_by_text for segment in segments])
            .reshape(-1, 3)
            .T
        )
        return cls(
            texts,
            words,
            first.astype(int),
            last.astype(int),
            scores,
            lengths_to_offsets([len(segments) for segments in segments_by_text]),
        )

    def code_point_spans(self) -> dict[str, np.ndarray]:
        continuation_offsets = np.flatnonzero(self.texts.data >> 6 == 0b10)
        text_start, start, end = (
            (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).astype(
                np.int32
            )
            for byte_offsets in (
                self.texts.offsets[offsets_to_row_indices(self.offsets)],
                self.words.starts[self.first],
                self.words.ends[self.last],
            )
        )
        return {"start": start - text_start, "end": end - text_start}


def _compute_evidence(
    scores: np.ndarray,
    offsets: np.ndarray,
    n_tokens: np.ndarray,
    null_model: ExtremeValueModel,
    scan: Scan,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text evidence (log1p of the summed surprisal of significant segments) and per-segment p-values."""
    surprisal = null_model.surprise(scores, n_tokens[offsets_to_row_indices(offsets)])
    p_values = -np.expm1(-np.exp(-surprisal))
    total = reduce_rows(
        np.add,
        np.where(p_values < scan.significance, np.maximum(surprisal, 0), 0),
        offsets,
    )
    return np.log1p(total), p_values


def _calibrate(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope that map evidence to log-odds, using Platt scaling with smoothed labels."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    if not n_toxic or not n_clean:
        return -math.inf, 0.0
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    x = np.column_stack([np.ones(len(is_toxic)), evidence])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(x @ coefficients)
        hessian = (x.T * (predicted * (1 - predicted))) @ x + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, x.T @ (predicted - targets))
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
