"""A corpus-wide n-gram language model, stored as a sharded Elias-Fano trie.

Text is split on ASCII whitespace, A to Z are lowercased, and each text gets one end token.
Probabilities use interpolated absolute discounting with a discount of one:

    P(w | context) = max(c(context w) - 1, 0) / (c(context) + 1) + backoff(context) * P(w | shorter)
    P(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1))

where `backoff` is the probability mass left over by the first term. An n-gram seen once has no mass
of its own and needs no node, so a training text gets no credit for n-grams unique to it.

Each node stores a quantised value: the log10 ratio of its smoothed probability to the lower-order
estimate it replaces, plus the log10 of its backoff weight (Heafield et al., "Language Model Rest
Costs and Space-Efficient Storage", 2012). A text's score is then its unigram score plus the values
of all matching nodes. Each position needs one trie traversal in one shard, so n-grams are shuffled
to their shards and no machine ever loads the full model. Only the head shard, which holds the
bounded set of frequent prefixes, is read by every scoring task.

An n-gram's first word is a 64-bit hash. The remaining words are 32-bit labels, so one pair of words
in four billion collides and shares its smoothed statistics.
"""

import dataclasses
import functools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    combine_hashes,
    lookup_indices,
    mix,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
)
from orderloom.llm.corpus import get_document_texts
from orderloom.llm.ngram_trie import (
    LABEL_MASK,
    NgramTrie,
    TrieNodes,
    build_trie,
    read_arrays,
    write_arrays,
)
from orderloom.llm.prefixes import FrequentPrefixes, find_frequent_prefixes
from orderloom.llm.tasks import (
    BLOCK_SCHEMA,
    LARGE_CHUNK_BYTES,
    Columns,
    Layout,
    pack_blocks,
    unpack_blocks,
    map_chunks,
    map_groups,
    estimate_num_partitions,
)
from orderloom.llm.tokens import split_words
from orderloom.sources.filesystem import SharedPath
from orderloom.sources.scratch import (
    discard,
    freeing_shuffles,
    materialize,
    create_scratch_folder,
)

# Quantisation step for node values, in log10 units. Each value takes about eleven bits.
QUANTIZATION_STEP = 1 / 256
TOKENS_PER_TASK = 1_000_000

_PSEUDOCOUNT = 0.5
_AVG_TOKEN_BYTES = 6
# Reserved symbols: the start/end-of-text marker and the padding label.
_BOUNDARY, _ABSENT = 1, 0

_NODE_LAYOUT = (np.uint8, np.int64, np.uint64, np.int64, np.bool_)
_REQUEST_LAYOUT = (np.int64, np.uint64, np.int64, np.int64)
_RESPONSE_LAYOUT = (np.int64, np.int64, np.int64)
_PARTIAL_SCORE_LAYOUT = (np.int64, np.int64, np.int64, np.float64, np.int64)


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Trained model metadata: folder, shard routing, N (`tokens`) and vocabulary size V (`types`)."""

    folder: str
    order: int
    shards: int
    frequent: FrequentPrefixes
    tokens: int = 0
    types: int = 0
    stored_bytes: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that `train_language_model` wrote to `folder`."""
        folder = str(SharedPath(spark, folder))
        metadata, symbols, lengths = read_arrays(f"{folder}/model.arrow")
        order, num_shards, *sizes = metadata.tolist()
        frequent = FrequentPrefixes(
            symbols.reshape(-1, order).copy(), lengths.astype(np.int64)
        )
        return cls(folder, order, num_shards, frequent, *sizes)

    @property
    def head(self) -> int:
        """The id of the shard that holds the frequent prefixes."""
        return self.shards

    @property
    def unigram_mass(self) -> float:
        return self.tokens + _PSEUDOCOUNT * (self.types + 1)

    @property
    def gram_layout(self) -> Layout:
        return (np.uint64, *[np.uint32] * (self.order - 1))

    @functools.cached_property
    def head_figures(self) -> np.ndarray:
        """Counts and codes: one column per frequent prefix, then a zero column for no match."""
        head_trie = NgramTrie.open(self.shard_path(self.head))
        return np.pad(
            head_trie.look_up(list(self.frequent.symbols.T)), [(0, 0), (0, 1)]
        )

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard}.arrow"


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    shard_tokens: int = TOKENS_PER_TASK,
) -> LanguageModel:
    """Count every n-gram in the documents, smooth the counts and write the trie.

    `folder` must be new and accessible to all executors; it defaults to scratch space. Each task
    holds about `shard_tokens` tokens at a time. A null or empty text counts as one end token. With
    an empty corpus, every token has probability 1.
    """
    if order < 2:
        raise ValueError("The order must be 2 or more")
    spark = docs.sparkSession
    texts = get_document_texts(docs).select("text")
    folder = (
        str(SharedPath(spark, folder).make_folder())
        if folder
        else create_scratch_folder(spark, "lm")
    )

    estimated_tokens = _estimate_token_count(texts)
    num_shards = estimate_num_partitions(spark, estimated_tokens, shard_tokens)
    frequent = find_frequent_prefixes(
        texts,
        lambda batch: _extract_ngrams(batch, order)[0],
        order,
        estimated_tokens,
        num_shards,
    )
    model = LanguageModel(folder, order, num_shards, frequent)

    count_blocks = map_chunks(
        texts,
        functools.partial(_partition_ngram_counts, model),
        BLOCK_SCHEMA,
        LARGE_CHUNK_BYTES,
    )
    all_shards = spark.range(0, num_shards + 1, numPartitions=1).select(
        F.col("id").alias("part")
    )
    shard_counts = materialize(
        map_groups(
            count_blocks.unionByName(all_shards, allowMissingColumns=True),
            ["part"],
            functools.partial(_count_shard, model),
            "part long, nodes binary, tokens long, types long",
        )
    )
    num_tokens, vocab_size = shard_counts.agg(F.sum("tokens"), F.sum("types")).first()
    model = dataclasses.replace(model, tokens=num_tokens, types=vocab_size)

    # Smoothing needs counts from other shards. Each shard sends its partial count for every key it
    # needs and receives the global totals in response.
    requests = map_chunks(
        shard_counts,
        functools.partial(_request_totals, model),
        BLOCK_SCHEMA,
        1,
        "nodes",
    )
    responses = map_groups(requests, ["part"], _sum_totals, BLOCK_SCHEMA)
    shard_sizes = map_groups(
        responses.unionByName(
            shard_counts.select("part", "nodes"), allowMissingColumns=True
        ),
        ["part"],
        functools.partial(_write_shard, model),
        "size long",
    )
    with freeing_shuffles(spark):
        (stored_bytes,) = shard_sizes.agg(F.sum("size")).first()
    discard(shard_counts)

    metadata = np.array(
        [order, num_shards, num_tokens, vocab_size, stored_bytes], np.uint64
    )
    model_arrays = [
        metadata,
        frequent.symbols.ravel(),
        frequent.lengths.astype(np.uint64),
    ]
    write_arrays(f"{folder}/model.arrow", model_arrays)
    return dataclasses.replace(model, stored_bytes=stored_bytes)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens`, `n_known` (seen in training) and two log10 probabilities per `doc_id`.

    `base_score` uses only the unigram model and `score` uses the full model. A null or empty text
    is scored as one end token. See `deduplicate_by_doc_id` for how rows map to documents.
    """
    texts = get_document_texts(docs)
    lookup_blocks = map_chunks(
        texts,
        functools.partial(_partition_lookups, model),
        BLOCK_SCHEMA,
        LARGE_CHUNK_BYTES,
    )
    # Any task can open any shard, so Spark is free to split skewed partitions.
    by_shard = lookup_blocks.hint("rebalance", "part").sortWithinPartitions("part")
    # Each lookup task sends a block to every partition, so use only as many as memory requires.
    num_partitions = _estimate_token_count(texts) // TOKENS_PER_TASK + 1
    score_chunk = functools.partial(_score_ngrams, model, num_partitions)
    partial_scores = map_chunks(
        by_shard, score_chunk, BLOCK_SCHEMA, LARGE_CHUNK_BYTES, "block"
    )
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, codes long"
    totals = map_groups(partial_scores, ["part"], _merge_partial_scores, schema)
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.unigram_mass
    )
    score = base_score + F.col("codes") * QUANTIZATION_STEP
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
    )


class _LevelCounts(NamedTuple):
    """Node counts for one level of a shard's trie. A frequent prefix appears in many shards, each
    with a partial count, but is owned only by the head shard."""

    parents: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    owned: np.ndarray


def _estimate_token_count(texts: DataFrame) -> int:
    (num_tokens,) = texts.agg(
        F.sum(F.octet_length("text") / _AVG_TOKEN_BYTES + 1)
    ).first()
    return math.ceil(num_tokens or 0)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams beginning at each start marker and each word, and their count per text."""
    words = split_words(texts, fold_ascii=True)
    first_words = np.insert(words.hashes(), words.offsets[:-1], _BOUNDARY)
    counts = words.counts + 1
    labels = _to_trie_labels(first_words)
    remaining = np.repeat(counts, counts) - expand_ranges(0, counts)
    next_labels = [
        np.roll(labels, -step) * (remaining >= step) for step in range(1, order)
    ]
    return [first_words, *next_labels], counts


def _to_trie_labels(word_hashes: np.ndarray) -> np.ndarray:
    return np.maximum(word_hashes & LABEL_MASK, _ABSENT + 1).astype(np.uint32)


def _argsort_by_prefix(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Return indices that almost always group equal prefixes together, using a single sort."""
    bits = 64 // len(ngrams)
    keys = functools.reduce(
        lambda key, column: key << bits | column & (1 << bits) - 1, ngrams
    )
    return np.argsort(keys)


def _partition_ngram_counts(model: LanguageModel, chunk: pa.RecordBatch) -> Columns:
    ngrams, _ = _extract_ngrams(chunk["text"], model.order)
    sort_indices = _argsort_by_prefix(ngrams)
    offsets = run_offsets(*(column[sort_indices] for column in ngrams))
    ngrams = [column[sort_indices[offsets[:-1]]] for column in ngrams]
    shard_ids = model.frequent.route(ngrams).keys % model.shards
    return pack_blocks(
        shard_ids, [*ngrams, np.diff(offsets)], (*model.gram_layout, np.uint32)
    )


def _count_shard(model: LanguageModel, blocks: pa.RecordBatch) -> Columns:
    shard = blocks["part"][0].as_py()
    *ngrams, weights = unpack_blocks(blocks["block"], (*model.gram_layout, np.uint32))
    if shard == model.head:
        ngrams = list(model.frequent.symbols.T)
        weights = np.zeros(len(model.frequent.lengths))
    tree, nodes = build_trie(ngrams)
    counts = []
    for level in reversed(tree):
        weights = np.bincount(nodes, weights).astype(np.int64)
        nodes = level.parents
        counts.insert(0, weights)

    levels = []
    keys = np.zeros(1, np.uint64)
    new_indices = np.zeros(1, np.int64)
    for depth, (level, count) in enumerate(zip(tree, counts)):
        keys = combine_hashes(keys[level.parents], level.symbols)
        is_frequent = lookup_indices(keys, model.frequent.keys) >= 0
        keep_mask = (is_frequent | (count > 1)) & (level.symbols != _ABSENT) | (
            depth == 0
        )
        columns = (
            new_indices[level.parents],
            level.symbols,
            count,
            is_frequent == (shard == model.head),
        )
        levels.append(_LevelCounts(*(column[keep_mask] for column in columns)))
        new_indices = np.cumsum(keep_mask) - 1

    depths = np.repeat(np.arange(model.order), [len(level.counts) for level in levels])
    columns = [depths, *map(np.concatenate, zip(*levels))]
    _, packed = pack_blocks(np.zeros_like(depths), columns, _NODE_LAYOUT)
    return [shard], packed or [None], [levels[0].counts.sum()], [levels[0].owned.sum()]


def _unpack_levels(packed: pa.Array, order: int) -> list[_LevelCounts]:
    depths, *columns = unpack_blocks(packed, _NODE_LAYOUT)
    return [
        _LevelCounts(*(column[depths == depth] for column in columns))
        for depth in range(order)
    ]


def _build_total_keys(levels: Sequence[_LevelCounts]) -> list[np.ndarray]:
    """Build keys for the global totals a shard needs: the full hashes of its first words, then for
    each level one row of keys per n-gram suffix, from the longest down to the last word.
    """
    keys = [levels[0].symbols[None, :]]
    contexts = np.zeros((0, 1), np.uint64)
    for level in levels:
        empty_context = np.zeros(len(level.parents), np.uint64)
        contexts = np.vstack([contexts[:, level.parents], empty_context])
        contexts = combine_hashes(contexts, _to_trie_labels(level.symbols))
        keys.append(contexts)
    return keys


def _factorize_keys(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted unique keys, and the input arrays with each key replaced by its index."""
    unique_keys, inverse = np.unique(
        np.concatenate(keys, axis=None), return_inverse=True
    )
    index_arrays = np.split(
        inverse, lengths_to_offsets([array.size for array in keys])[1:-1]
    )
    return unique_keys, [
        indices.reshape(array.shape) for indices, array in zip(index_arrays, keys)
    ]


def _request_totals(model: LanguageModel, shards: pa.RecordBatch) -> Columns:
    """Emit the shard's partial count and partial sum of discounted successor counts per key."""
    levels = _unpack_levels(shards["nodes"], model.order)
    keys, (words, *suffixes) = _factorize_keys(_build_total_keys(levels))
    counts, discounted = np.zeros((2, len(keys)), np.int64)
    counts[words[0]] = levels[0].counts
    for depth, level in enumerate(levels):
        np.add.at(counts, suffixes[depth][0], level.counts)
        if depth:
            np.add.at(
                discounted,
                suffixes[depth - 1][0, level.parents],
                level.counts - level.owned,
            )
    # Only the last shard in a chunk has nodes.
    source_shard = np.full(len(keys), shards["part"][-1].as_py())
    # Range-partition by key, so responses sorted by partition are in key order and can omit the keys.
    partition_ids = (keys >> 32) * model.shards >> 32
    return pack_blocks(
        partition_ids, [source_shard, keys, counts, discounted], _REQUEST_LAYOUT
    )


def _sum_totals(blocks: pa.RecordBatch) -> Columns:
    source_shards, keys, *partial_counts = unpack_blocks(
        blocks["block"], _REQUEST_LAYOUT
    )
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = [
        np.bincount(key_indices, column)[key_indices] for column in partial_counts
    ]
    return pack_blocks(
        source_shards,
        [np.full(len(keys), blocks["part"][0].as_py()), *totals],
        _RESPONSE_LAYOUT,
    )


def _write_shard(model: LanguageModel, blocks: pa.RecordBatch) -> Columns:
    levels = _unpack_levels(blocks["nodes"], model.order)
    _, (words, *suffixes) = _factorize_keys(_build_total_keys(levels))
    partition_ids, *totals = unpack_blocks(blocks["block"], _RESPONSE_LAYOUT)
    counts, discounted = np.stack(totals)[:, np.argsort(partition_ids, kind="stable")]
    backoff = 1 - discounted / (counts + 1)

    codes = []
    for depth, (level, ngrams) in enumerate(zip(levels, suffixes)):
        prob = backoff_prob = (counts[ngrams[-1]] + _PSEUDOCOUNT) / model.unigram_mass
        for start in reversed(range(depth)):
            context = suffixes[depth - 1][start, level.parents]
            backoff_prob = backoff[context] * prob
            prob = (
                np.maximum(counts[ngrams[start]] - 1, 0) / (counts[context] + 1)
                + backoff_prob
            )
        values = np.log10(prob / backoff_prob * backoff[ngrams[0]])
        codes.append(np.rint(values / QUANTIZATION_STEP).astype(np.int64) * level.owned)

    tree = [TrieNodes(level.parents, level.symbols) for level in levels]
    trie = NgramTrie.encode(tree, counts[words[0]] * levels[0].owned, codes)
    return ([trie.write(model.shard_path(blocks["part"][0].as_py()))],)


def _partition_lookups(model: LanguageModel, chunk: pa.RecordBatch) -> Columns:
    ngrams, counts = _extract_ngrams(chunk["text"], model.order)
    sort_indices = _argsort_by_prefix(ngrams)
    ngrams = [column[sort_indices] for column in ngrams]
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)[sort_indices]
    shard_ids = model.frequent.route(ngrams).keys % model.shards
    return pack_blocks(shard_ids, [*ngrams, doc_ids], (*model.gram_layout, np.int64))


def _score_ngrams(model: LanguageModel, parts: int, blocks: pa.RecordBatch) -> Columns:
    """Look up the n-grams in `blocks` and emit partial scores, hash-partitioned by `doc_id`."""
    shard_ids, results = blocks["part"].to_numpy(), []
    offsets = run_offsets(shard_ids)
    for start, stop in zip(offsets, offsets[1:]):
        *ngrams, doc_ids = unpack_blocks(
            blocks["block"][start:stop], (*model.gram_layout, np.int64)
        )
        shard_values = NgramTrie.open(model.shard_path(shard_ids[start])).look_up(
            ngrams
        )
        head_values = model.head_figures[:, model.frequent.route(ngrams).longest]
        results.append((doc_ids, *(head_values + shard_values)))

    doc_ids, counts, codes = map(np.concatenate, zip(*results))
    log_counts = np.log10(counts + _PSEUDOCOUNT)
    partial_scores = _sum_by_document(
        doc_ids, np.ones(len(counts)), counts > 0, log_counts, codes
    )
    return pack_blocks(
        mix(partial_scores[0].view(np.uint64)) % parts,
        partial_scores,
        _PARTIAL_SCORE_LAYOUT,
    )


def _merge_partial_scores(blocks: pa.RecordBatch) -> Columns:
    return _sum_by_document(*unpack_blocks(blocks["block"], _PARTIAL_SCORE_LAYOUT))


def _sum_by_document(doc_ids: np.ndarray, *metrics: np.ndarray) -> list[np.ndarray]:
    """Return the distinct document ids and the per-document sum of each metric."""
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    doc_indices = encoded_ids.indices.to_numpy().astype(np.int64)
    return [
        encoded_ids.dictionary.to_numpy(),
        *(np.bincount(doc_indices, metric) for metric in metrics),
    ]
