"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

Words are lowercased alphanumeric runs. A word's features are the word itself and its prefixes of
three to eight bytes, so the model generalizes to inflections not seen in training.

The CRF is trained on word-level labels, which come from span annotations when available. With
document-level annotations, weak labels are derived instead: a cue is a feature significantly
associated with toxic documents, and a word is labeled toxic if it has a cue and occurs in a toxic
document. The same word in a clean document is labeled non-toxic.
"""

import dataclasses
import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from orderloom.llm.arrays import (
    flatten_ranges,
    lookup_indices,
    mix,
    to_range_list_array,
    expand_ranges,
    count_by_key,
)
from orderloom.llm.corpus import fit_on_sample
from orderloom.llm.crf import ChainCrf, minimise
from orderloom.llm.tasks import (
    CHUNK_BYTES,
    RANGES_TYPE,
    Columns,
    iter_chunk_slices,
    map_texts,
)
from orderloom.llm.tokens import ALPHANUMERIC, Tokens, split_words

# Minimum score to classify a document as toxic. Assumes false negatives cost more than false positives.
TOXICITY_THRESHOLD = 0.3

_STEM_BYTES = range(3, 9)
_CUE_PRECISION, _CUE_DOCUMENTS = 0.6, 3
# Cap the occurrences counted per document so one long text cannot turn its topic words into cues.
_USES_PER_DOCUMENT = 3
# CRF training context: the number of words on each side of a candidate toxic word.
_CONTEXT_WORDS = 6
_TAGGER_PENALTY, _SCORE_PENALTY = 0.3, 0.3


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """A CRF `tagger` over the feature hashes in `keys`, and logistic regression `score_weights`
    for the document features aggregated from its marginals."""

    keys: np.ndarray
    tagger: ChainCrf
    score_weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 8_000,
    max_bytes: int = 2**25,
) -> ToxicityModel:
    """Train on the documents that `labels` marks by `doc_id` as toxic (1) or clean (0).

    `label_col` may instead hold each text's toxic spans, in the format returned by `toxicity`.
    See `fit_on_sample` for the sample limits. If the sample has no cues, no word is ever tagged
    and all documents get the same score, close to the toxic base rate. If it has no toxic
    documents, all scores are 0.
    """
    return fit_on_sample(docs, labels, label_col, _fit, max_documents, max_bytes)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct column with the text's `score` between 0 and 1 and its toxic `spans`.

    A span is a run of words with toxic probability above 0.5, given as a half-open range of code
    points. A null or empty text has no spans and gets the intercept-only score.
    """
    return map_texts(
        text,
        functools.partial(_score_texts, model),
        f"score double, spans {RANGES_TYPE}",
    )


class _TokenFeatures(NamedTuple):
    """Featurized tokens. `types` maps each token to a row of hashes in `features` (0 if absent)."""

    tokens: Tokens
    types: np.ndarray
    features: np.ndarray


def _read(texts: pa.Array) -> _TokenFeatures:
    tokens = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    encoded = pa.array(tokens.hashes()).dictionary_encode()
    types = encoded.indices.to_numpy()
    token_by_type = np.zeros(len(encoded.dictionary), np.int64)
    token_by_type[types] = np.arange(len(types))
    starts = tokens.starts[token_by_type]
    sizes = tokens.ends[token_by_type] - tokens.starts[token_by_type]
    prefix_hashes = [
        mix(tokens.leading_bytes(starts, size)) * (sizes >= size)
        for size in _STEM_BYTES
    ]
    return _TokenFeatures(
        tokens, types, np.column_stack([encoded.dictionary.to_numpy(), *prefix_hashes])
    )


class _TrainingSample(NamedTuple):
    """Compact `_TokenFeatures` that stores only a row index and word type per token (8 bytes)."""

    rows: np.ndarray
    types: np.ndarray
    features: np.ndarray


def _build_training_sample(texts: pa.Array) -> _TrainingSample:
    batches, type_offset = [], 0
    for chunk in [slice(0), *iter_chunk_slices(texts, CHUNK_BYTES)]:
        words = _read(texts[chunk])
        batches.append((words.tokens.counts, words.types + type_offset, words.features))
        type_offset += len(words.features)
    counts, types, features = map(np.concatenate, zip(*batches))
    _, unique_indices, inverse_indices = np.unique(
        features[:, 0], return_index=True, return_inverse=True
    )
    rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return _TrainingSample(
        rows, inverse_indices.astype(np.int32)[types], features[unique_indices]
    )


def _compute_marginals(
    words: _TokenFeatures, keys: np.ndarray, tagger: ChainCrf
) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(words.types))
    feature_ids = lookup_indices(words.features.ravel(), keys).reshape(
        words.features.shape
    )
    scores = tagger.scores(feature_ids)[words.types]
    is_start = words.tokens.positions == 0
    # Texts start and end in the non-toxic state, so spans at a boundary pay the same transition costs.
    (clean_to_clean, clean_to_toxic), (toxic_to_clean, _) = tagger.transitions
    scores += is_start * (clean_to_toxic - clean_to_clean) + np.roll(is_start, -1) * (
        toxic_to_clean - clean_to_clean
    )
    return tagger.marginals(scores, is_start)


def _compute_document_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, max marginal, and log-scaled toxic count and density.

    Marginals are squared so that small probabilities on thousands of harmless words do not add up.
    """
    max_marginal, soft_count = np.zeros((2, len(tokens.counts)))
    np.maximum.at(max_marginal, tokens.rows, marginals)
    np.add.at(soft_count, tokens.rows, marginals**2)
    toxic_percent = 100 * soft_count / np.maximum(tokens.counts, 1)
    return np.column_stack(
        [
            np.ones(len(soft_count)),
            max_marginal,
            np.log1p(soft_count),
            np.log1p(toxic_percent),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> Columns:
    words = _read(texts)
    marginals = _compute_marginals(words, model.keys, model.tagger)
    scores = _sigmoid(
        _compute_document_features(words.tokens, marginals) @ model.score_weights
    )
    spans = words.tokens.spanning(*words.tokens.runs(marginals > 0.5))
    starts, ends = spans.code_points(spans.rows, np.stack([spans.starts, spans.ends]))
    return scores, to_range_list_array(spans.offsets, starts, ends)


def _fit(texts: pa.Array, labels: pa.Array) -> ToxicityModel:
    sample = _build_training_sample(texts)
    if pa.types.is_list(labels.type):
        is_toxic = np.asarray(labels.value_lengths()) > 0
        token_labels = _in_spans(
            split_words(pc.utf8_lower(texts), ALPHANUMERIC), labels
        )
    else:
        is_toxic = np.asarray(labels) > 0
        token_labels = (
            _has_toxic_feature(sample, is_toxic)[sample.types] & is_toxic[sample.rows]
        )
    keys, tagger = _fit_tagger(sample, token_labels)
    if not is_toxic.any():
        return ToxicityModel(keys, tagger, np.array([-np.inf, 0, 0, 0]))
    batches = (_read(texts[chunk]) for chunk in iter_chunk_slices(texts, CHUNK_BYTES))
    doc_features = np.vstack(
        [
            _compute_document_features(
                batch.tokens, _compute_marginals(batch, keys, tagger)
            )
            for batch in batches
        ]
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = doc_features @ weights
        return (
            np.logaddexp(0, logits).sum() - logits @ is_toxic,
            (_sigmoid(logits) - is_toxic) @ doc_features,
        )

    return ToxicityModel(
        keys, tagger, minimise(loss_and_gradient, doc_features.shape[1], _SCORE_PENALTY)
    )


def _fit_tagger(
    sample: _TrainingSample, token_labels: np.ndarray
) -> tuple[np.ndarray, ChainCrf]:
    """Fit the CRF on context windows around all occurrences of words labeled toxic at least once."""
    rows = sample.rows
    candidate_types = count_by_key(sample.types[token_labels])[0]
    occurrences = np.flatnonzero(lookup_indices(sample.types, candidate_types) >= 0)
    windows = occurrences[:, None] + np.arange(-_CONTEXT_WORDS, _CONTEXT_WORDS + 1)
    train_indices, _ = count_by_key(windows.clip(0, len(rows) - 1).ravel())
    is_start = (np.diff(train_indices, prepend=-2) > 1) | (
        np.diff(rows[train_indices], prepend=-1) > 0
    )

    keys, _ = count_by_key(sample.features[candidate_types].ravel())
    keys = keys[keys != 0]
    features = sample.features[sample.types[train_indices]]
    feature_ids = lookup_indices(features.ravel(), keys).reshape(features.shape)
    return keys, ChainCrf.fit(
        feature_ids, len(keys), is_start, token_labels[train_indices], _TAGGER_PENALTY
    )


def _in_spans(tokens: Tokens, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the tokens that start inside one of their text's spans."""
    packed_offsets = tokens.rows << 32 | tokens.code_points(tokens.rows, tokens.starts)
    rows, *bounds = flatten_ranges(spans)
    starts, stops = (
        packed_offsets.searchsorted(rows << 32 | bound) for bound in bounds
    )
    return np.bincount(expand_ranges(starts, stops - starts), minlength=len(tokens)) > 0


def _pack_int_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _has_toxic_feature(sample: _TrainingSample, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of word types with a feature significantly associated with toxic documents."""
    # Count a token only if both of its bigrams are first occurrences, so duplicate texts add nothing.
    is_new_bigram = np.zeros(len(sample.types), bool)
    is_new_bigram[
        np.unique(
            _pack_int_pairs(sample.types, np.roll(sample.types, -1)), return_index=True
        )[1]
    ] = True
    has_new_context = is_new_bigram & np.roll(is_new_bigram, 1)
    doc_word_pairs = count_by_key(
        _pack_int_pairs(sample.rows[has_new_context], sample.types[has_new_context])
    )[0]
    rows = doc_word_pairs >> 32
    types = doc_word_pairs & 0xFFFFFFFF
    in_toxic = is_toxic[rows]
    base_rate = (in_toxic.sum() + 1) / (len(doc_word_pairs) + 2)

    has_cue = np.zeros(len(sample.features), bool)
    for column in sample.features.T:
        keys, feature_ids = np.unique(column, return_inverse=True)
        count = functools.partial(np.bincount, minlength=len(keys))
        positives = count(feature_ids[types[in_toxic]])
        negatives = count(feature_ids[types[~in_toxic]])
        toxic_doc_counts = count(
            count_by_key(_pack_int_pairs(rows[in_toxic], feature_ids[types[in_toxic]]))[
                0
            ]
            & 0xFFFFFFFF
        )
        positives = np.minimum(positives, _USES_PER_DOCUMENT * toxic_doc_counts)
        precision = (positives + 0.1 * base_rate) / (positives + negatives + 0.1)
        llr = positives * np.log(precision / base_rate) + negatives * np.log(
            (1 - precision) / (1 - base_rate)
        )
        # Multiple-testing correction: the likelihood ratio must exceed the number of eligible features.
        is_significant = llr > np.log1p(
            np.count_nonzero(positives + negatives >= _CUE_DOCUMENTS)
        )
        is_precise = precision - base_rate >= _CUE_PRECISION * (1 - base_rate)
        has_cue |= (
            is_significant
            & is_precise
            & (toxic_doc_counts >= _CUE_DOCUMENTS)
            & (keys != 0)
        )[feature_ids]
    return has_cue
