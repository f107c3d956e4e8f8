"""Text quality filtering with heuristic rules and a line-level conditional random field (CRF).

The CRF labels each line as content or boilerplate using only surface features: its length, its
ratios of symbols, capitals, digits and repeated words, and its final character. It uses no
vocabulary, so it transfers across languages. Viterbi decoding lets short, ambiguous lines take the
label of their neighbours.
"""

import functools
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from orderloom.llm.arrays import (
    combine_hashes,
    lookup_indices,
    is_first_occurrence,
    mix,
    segment_sums,
    count_by_key,
    window_hashes,
)
from orderloom.llm.corpus import fit_on_sample
from orderloom.llm.crf import ChainCrf
from orderloom.llm.tasks import Columns, map_texts
from orderloom.llm.tokens import UTF8_CONTINUATION, build_byte_class, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPEAT_WORDS = 3
_SYMBOLS = build_byte_class(b"#*$%&|<>")
_OTHER_MARKS = build_byte_class(b"!?+=/\\@^_`~[]{}")
_CAPITALS = build_byte_class(range(ord("A"), ord("Z") + 1))
_DIGITS = build_byte_class(b"0123456789")
_SENTENCE_ENDS = np.frombuffer(build_byte_class(b".!?\"'"), bool)

# Each line metric lies between 0 and 1 and is binned into a categorical feature.
_BIN_EDGES = np.array([1e-9, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8])
_SPLICED_LINES = 6
_L2_PENALTY = 3.0

_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, content string"""


def train_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 4_000,
    max_bytes: int = 2**24,
) -> ChainCrf:
    """Train the CRF on texts that `labels` marks by `doc_id` as high (1) or low (0) quality.

    Lines of high-quality texts are treated as content and the rest as boilerplate; a text may be a
    single line. See `fit_on_sample` for the sample limits. Unless the sample contains both classes,
    the model labels every line as content.
    """
    return fit_on_sample(
        docs, labels, label_col, _fit_line_labeller, max_documents, max_bytes
    )


def score_text_quality(
    text: Column | str, labeller: ChainCrf, min_content_share: float = 0.5
) -> Column:
    """Return a struct of quality metrics and filter results. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `base_failed`: fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` repeated words.
    - `content`, `content_share`: the text without boilerplate lines, and its fraction of the words.
    - `kept`: the base rules pass and `content_share` is at least `min_content_share`.

    A null or blank text has all-zero metrics and is not kept.
    """
    return map_texts(
        text,
        functools.partial(_evaluate_quality, labeller, min_content_share),
        _QUALITY_SCHEMA,
    )


class _TextLayout:
    """Words, non-blank lines and line-level features for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(texts)
        self.lines = self.words.lines(trimmed=False)
        first_word_indices = np.searchsorted(self.words.starts, self.lines.starts)
        self.line_offsets = np.append(first_word_indices, len(self.words))
        self.line_words = np.diff(self.line_offsets)
        self._hashes = combine_hashes(self.words.rows, self.words.hashes())

    @cached_property
    def repeated_words(self) -> np.ndarray:
        starts = self.words.window_starts(_REPEAT_WORDS)
        ngram_hashes = window_hashes(self._hashes, _REPEAT_WORDS)[starts]
        unique_hashes, counts = count_by_key(ngram_hashes)
        starts = starts[lookup_indices(ngram_hashes, unique_hashes[counts > 1]) >= 0]
        is_repeated = np.zeros(len(self.words), bool)
        is_repeated[starts[:, None] + np.arange(_REPEAT_WORDS)] = True
        return is_repeated

    @cached_property
    def repeated_lines(self) -> np.ndarray:
        return ~is_first_occurrence(
            combine_hashes(self.lines.rows, self.lines.hashes())
        )

    @cached_property
    def symbols(self) -> np.ndarray:
        return self._bytes_per_line(_SYMBOLS)

    @cached_property
    def letters(self) -> np.ndarray:
        """Number of code points in each line's words."""
        byte_counts = segment_sums(
            self.words.ends - self.words.starts, self.line_offsets
        )
        return byte_counts - self._bytes_per_line(UTF8_CONTINUATION)

    def features(self) -> np.ndarray:
        """Return one row of feature indices per line."""
        word_counts = self.line_words
        char_counts = self.letters
        word_flags = (
            self.repeated_words,
            (self._hashes == np.roll(self._hashes, 1)) & (self.words.positions > 0),
            self.words.ends - self.words.starts <= 3,
        )
        last_bytes = self.words.leading_bytes(
            self.words.ends[self.line_offsets[1:] - 1] - 1, 1
        )
        metrics = [
            word_counts**-0.7,
            word_counts / char_counts,
            self.symbols / char_counts,
            *(
                self._bytes_per_line(byte_class) / char_counts
                for byte_class in (_OTHER_MARKS, _CAPITALS, _DIGITS)
            ),
            *(
                segment_sums(flags, self.line_offsets) / word_counts
                for flags in word_flags
            ),
            _SENTENCE_ENDS[last_bytes],
            self.repeated_lines,
        ]
        bins = np.searchsorted(_BIN_EDGES, np.column_stack(metrics))
        return bins + (len(_BIN_EDGES) + 1) * np.arange(len(metrics))

    def _bytes_per_line(self, byte_class: bytes) -> np.ndarray:
        positions = self.words.places_of(byte_class)
        return positions.searchsorted(self.lines.ends) - positions.searchsorted(
            self.lines.starts
        )


def _fit_line_labeller(texts: pa.Array, labels: pa.Array) -> ChainCrf:
    layout = _TextLayout(texts)
    is_high_quality = np.asarray(labels) > 0
    features = layout.features()
    is_boilerplate = ~is_high_quality[layout.lines.rows]
    # Labels never change within a training text, so concatenate short runs of lines in random
    # order. This teaches the CRF that adjacent lines usually, but not always, share a label.
    run_ids = np.cumsum(layout.lines.positions % _SPLICED_LINES == 0, dtype=np.uint64)
    order = np.argsort(mix(run_ids), kind="stable")
    if is_boilerplate.all() or not is_boilerplate.any():
        order = order[:0]
    num_features = (len(_BIN_EDGES) + 1) * features.shape[1]
    is_sequence_start = np.arange(len(order)) == 0
    return ChainCrf.fit(
        features[order],
        num_features,
        is_sequence_start,
        is_boilerplate[order],
        _L2_PENALTY,
    )


def _evaluate_quality(
    labeller: ChainCrf, min_content_share: float, texts: pa.Array
) -> Columns:
    layout = _TextLayout(texts)
    lines, n_words = layout.lines, layout.words.counts
    is_boilerplate = labeller.best_labels(
        labeller.scores(layout.features()), lines.positions == 0
    )
    content_share = segment_sums(
        layout.line_words * ~is_boilerplate, lines.offsets
    ) / np.maximum(n_words, 1)

    line_metrics = layout.letters, layout.symbols, layout.repeated_lines
    n_repeat_words = segment_sums(layout.repeated_words, layout.words.offsets)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return (
        n_words,
        *(segment_sums(values, lines.offsets) for values in line_metrics),
        n_repeat_words,
        base_failed,
        ~base_failed & (content_share >= min_content_share),
        content_share,
        lines.texts_without(*lines.runs(is_boilerplate)),
    )
