import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import near_duplicates as grouping
from orderloom.llm.arrays import mix, lengths_to_offsets
from orderloom.llm.near_duplicates import find_near_duplicate_groups, union_find
from orderloom.llm.queries import near_duplicates
from orderloom.llm.superminhash import SIGNATURE_SIZE, ShingleSets, compute_signatures
from tests.llm.brute_force import find_similarity_components, words_of
from tests.llm.support import (
    EDGE_CASE_CORPUS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    create_dirty_docs_df,
)


def build_shingle_sets(*sets):
    return ShingleSets(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def unhurried_signature(elements):
    """Compute a reference SuperMinHash signature without early termination."""
    signature = [SIGNATURE_SIZE << 32] * SIGNATURE_SIZE
    for element in elements:
        slots = list(range(SIGNATURE_SIZE))
        rng_state = np.array([element], np.uint64)
        for rank in range(SIGNATURE_SIZE):
            rng_state = mix(rng_state)
            fraction, index_bits = divmod(int(rng_state[0]), 2**32)
            swap_index = rank + index_bits * (SIGNATURE_SIZE - rank) // 2**32
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(signature[slots[rank]], rank << 32 | fraction)
    return signature


def add_suffix_to_words(words, positions, suffix):
    return " ".join(
        f"{word}{suffix}" if i in positions else word for i, word in enumerate(words)
    )


def assert_groups_match_reference(groups_df, texts, percent):
    assert collect_by_doc_id(groups_df, "n_shingles", "component_id", "kept") == {
        doc_id: (n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id) in find_similarity_components(
            texts, percent
        ).items()
    }


def test_early_termination_does_not_change_signatures():
    sets = [
        mix(np.arange(size, dtype=np.uint64) + 1000 * size) for size in (60, 0, 1, 7)
    ]
    assert compute_signatures(build_shingle_sets(*sets)).tolist() == list(
        map(unhurried_signature, sets)
    )


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix(np.arange(600 * 100, dtype=np.uint64)).reshape(600, 100)
    left, right = (
        compute_signatures(build_shingle_sets(*side))
        for side in (unions[:, :75], unions[:, 25:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.5 * 0.5 / SIGNATURE_SIZE


def test_union_find_resolves_shuffled_chain():
    chain = np.random.default_rng(2).permutation(500) + 10
    nodes, roots = union_find(
        np.append(chain[1:], [3, 5]), np.append(chain[:-1], [2, 5])
    )
    assert dict(zip(nodes, roots)) == {3: 2, **dict.fromkeys(range(11, 510), 10)}


def test_report_matches_all_pairs_comparison(spark, sample_data, sample_texts):
    assert_groups_match_reference(near_duplicates(spark, sample_data), sample_texts, 85)


def test_groups_near_threshold_cluster_chain_and_edge_cases(spark):
    rng = random.Random(3)
    cluster = words_of(generate_text(1, 150))
    chain = words_of(generate_text(2, 200))
    texts = {
        100
        + i: add_suffix_to_words(
            cluster, rng.sample(range(0, 150, 9), rng.randint(1, 5)), i % 3
        )
        for i in range(250)
    }
    texts |= {
        1000 - step: add_suffix_to_words(chain, range(0, 10 * step, 10), "!")
        for step in range(20)
    }
    texts |= dict.fromkeys(range(2000, 2200), " ".join(chain).upper())
    texts |= {3000: "a b c d e f g h i", 3001: "a b c d e f g h", **EDGE_CASE_CORPUS}
    groups_df = find_near_duplicate_groups(
        create_dirty_docs_df(spark, texts), block_shingles=8_000
    )
    assert_groups_match_reference(groups_df, texts, 80)


def test_groups_templated_documents_without_all_pairs_comparison(spark, monkeypatch):
    template = generate_text("template", 200)
    comparisons = []
    map_groups = grouping.map_groups

    def spy_map_groups(df, keys, *args):
        if "tile" in keys:
            pair_count = (F.count_if("probe") * F.count("*")).alias("pairs")
            comparisons.extend(
                tile.pairs for tile in df.groupBy(*keys).agg(pair_count).collect()
            )
        return map_groups(df, keys, *args)

    # Pairwise similarity is 0.77, except for one pair sharing a suffix and three texts with short suffixes.
    texts = {i: f"{template} {generate_text(i, 30)}" for i in range(600)}
    texts |= {1000: texts[7] + " more"}
    texts |= {
        1000 + size: f"{template} {generate_text(1000 + size, size)}"
        for size in (22, 24, 27)
    }
    monkeypatch.setattr(grouping, "map_groups", spy_map_groups)
    assert_groups_match_reference(
        find_near_duplicate_groups(create_docs_df(spark, texts)), texts, 80
    )
    assert sum(comparisons) < 60 * len(texts)


@pytest.mark.parametrize(("percent", "ending_words"), [(80, 23), (85, 16)])
def test_large_cluster_member_keeps_its_only_match_in_small_bucket(
    spark, percent, ending_words
):
    # With this seed, document 1 is in the large cluster and its near-duplicate 2 is not. They share
    # only small candidate buckets, whose centres have longer suffixes and match neither document.
    prefix = generate_text(111, 200)
    suffix = generate_text("ending", ending_words)
    template = " ".join([*words_of(prefix)[85:], suffix])
    texts = {
        1: f"{prefix} {suffix}",
        2: f"{prefix} {generate_text('other', ending_words)}",
    }
    texts |= {
        100 + n: f"{prefix} {generate_text(n // 30, ending_words + 8)} x{n}"
        for n in range(180)
    }
    texts |= {1000 + n: f"{template} y{n}" for n in range(210)}
    assert find_similarity_components(texts, percent)[2][1] == 1
    assert_groups_match_reference(
        find_near_duplicate_groups(create_docs_df(spark, texts), percent / 100),
        texts,
        percent,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, {})).collect() == []
