"""Brute-force reference implementations of the operators in pure Python."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def folded(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def get_covered_positions(items, width, predicate):
    """Return the positions covered by any sliding window that satisfies `predicate`."""
    starts = (
        i for i, window in enumerate(sliding_windows(items, width)) if predicate(window)
    )
    return {start + offset for start in starts for offset in range(width)}


class SmoothedModel:
    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for text in texts:
            for context, token in self.predictions(text):
                for start in range(len(context) + 1):
                    self.successors[context[start:]][token] += 1
        self.unigrams = self.successors[()]
        self.totals = {
            context: counts.total() for context, counts in self.successors.items()
        }

    def predictions(self, text):
        tokens = ["\n", *words_of(folded(text)), "\n"]
        positions = range(1, len(tokens))
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in positions
        ]

    def probability(self, context, token):
        if not context:
            smoothed_total = self.totals[()] + 0.5 * (len(self.unigrams) + 1)
            return (self.unigrams[token] + 0.5) / smoothed_total
        counts = self.successors.get(context, {})
        backoff_prob = self.probability(context[1:], token)
        discounted = max(counts.get(token, 0) - 1, 0)
        return (discounted + (len(counts) + 1) * backoff_prob) / (
            self.totals.get(context, 0) + 1
        )

    def figures(self, text):
        ngrams = self.predictions(text)
        return (
            len(ngrams),
            sum(token in self.unigrams for _, token in ngrams),
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def remove_repeated_word_spans(texts, width):
    words_by_doc = {doc_id: words_of(text) for doc_id, text in texts.items()}
    counts = Counter(
        window
        for words in words_by_doc.values()
        for window in sliding_windows(words, width)
    )

    def remove_repeats(words):
        removed = get_covered_positions(words, width, lambda window: counts[window] > 1)
        return [word for i, word in enumerate(words) if i not in removed]

    return {doc_id: remove_repeats(words) for doc_id, words in words_by_doc.items()}


def lines_of(text):
    return [
        line.strip(" \t\v\f\r") for line in (text or "").split("\n") if words_of(line)
    ]


def remove_repeated_line_runs(texts, width):
    seen, result = set(), {}

    def check_and_mark_seen(window):
        is_duplicate = window in seen
        seen.add(window)
        return is_duplicate

    for doc_id in sorted(texts):
        lines = lines_of(texts[doc_id])
        removed = get_covered_positions(lines, width, check_and_mark_seen)
        result[doc_id] = [line for i, line in enumerate(lines) if i not in removed]
    return result


def get_shingles(text):
    words = words_of(folded(text))
    return set(sliding_windows(words, min(len(words), 5))) if words else set()


def find_similarity_components(texts, threshold_pct):
    """Return each document's shingle count and the smallest id in its connected component."""
    shingles = {
        doc_id: set(map(hash, get_shingles(text))) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        sizes = len(shingles[a]), len(shingles[b])
        if (
            min(sizes)
            and 100 * min(sizes) >= threshold_pct * max(sizes)
            and components[a] is not components[b]
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    }


def find_benchmark_matches(texts, items, width):
    """Return each document's word count, matched word count and matching benchmark item ids."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for window in sliding_windows(words, min(width, len(words))):
                ngram_index[window].add(item_id)
    sizes, result = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set().union(
            *(
                get_covered_positions(words, size, ngram_index.__contains__)
                for size in sizes
            )
        )
        matched_ids = [
            ngram_index.get(window, ())
            for size in sizes
            for window in sliding_windows(words, size)
        ]
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(set().union(*matched_ids) - {None}),
        )
    return result


def compute_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    counts = Counter(sliding_windows(words, 3))
    n_repeat_words = len(
        get_covered_positions(words, 3, lambda window: counts[window] > 1)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def find_known_secret_spans(text, group=2):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({keywords})["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    candidates = [
        (
            "assign",
            [
                match.span(group)
                for match in re.finditer(assignment_pattern, folded(text))
            ],
            8,
        ),
        (
            "access",
            [match.span() for match in re.finditer("AKIA[A-Z0-9]+", text or "")],
            16,
        ),
        ("hex", [match.span() for match in re.finditer("[0-9a-f]+", text or "")], 32),
    ]
    spans = [
        (kind, start, end)
        for kind, matches, min_len in candidates
        for start, end in matches
        if end - start >= min_len
    ]
    return sorted(spans, key=lambda span: span[1])
