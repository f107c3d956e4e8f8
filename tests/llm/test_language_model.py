import bisect
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.elias_fano import EliasFano, PackedInts
from orderloom.llm.language_model import (
    QUANTIZATION_STEP,
    LanguageModel,
    score_documents,
    train_language_model,
)
from orderloom.llm.ngram_trie import NgramTrie
from orderloom.llm.queries import language_model_scores
from tests.llm.brute_force import SmoothedModel
from tests.llm.support import (
    EDGE_CASE_CORPUS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    create_dirty_docs_df,
)

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
UINT64_LIST_STRATEGY = st.lists(
    st.integers(0, 400) | st.integers(0, 2**64 - 1), max_size=200
)


def assert_scores_match_reference(actual, reference_model, texts):
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        n_tokens, n_known, base_score, score = reference_model.figures(text)
        tolerance = n_tokens * reference_model.order * QUANTIZATION_STEP / 2
        expected = n_tokens, n_known, pytest.approx(base_score, rel=1e-9, abs=1e-9)
        assert actual[doc_id][:4] == (*expected, pytest.approx(score, abs=tolerance))


@settings(deadline=None, database=None)
@given(
    UINT64_LIST_STRATEGY | st.lists(st.integers(0, 400), max_size=300),
    UINT64_LIST_STRATEGY,
)
def test_elias_fano_round_trips_and_finds_successors(values, queries):
    values, queries = sorted(values), queries + values
    sequence = EliasFano(EliasFano.encode(np.array(values, np.uint64)).words.copy())
    assert sequence[np.arange(len(values))].tolist() == values
    positions, is_exact_match = sequence.successor(np.array(queries, np.uint64))
    assert positions.tolist() == [
        bisect.bisect_left(values, query) for query in queries
    ]
    assert is_exact_match.tolist() == [query in values for query in queries]


def test_integer_encodings_are_compact():
    values = np.sort(np.random.default_rng(1).integers(0, 2**24, 2**16))
    assert 64 * len(EliasFano.encode(values).words) / len(values) < 2 + 8 + 0.1
    packed = PackedInts.encode(np.arange(-300, 200))
    assert packed.width == 9
    assert packed[np.arange(500)].tolist() == list(range(-300, 200))


def test_smoothed_probabilities_sum_to_one():
    model = SmoothedModel(
        [generate_text(seed, 60, vocabulary=6) for seed in range(20)], order=3
    )
    for context in [(), ("w1",), ("w1", "w2"), ("\n",), ("unseen", "w3")]:
        total = sum(
            model.probability(context, token) for token in [*model.unigrams, "unseen"]
        )
        assert total == pytest.approx(1)


def test_report_matches_reference_and_outperforms_unigram_baseline(
    spark, sample_data, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    reference_model = SmoothedModel(
        [sample_texts[doc_id] for doc_id in sample_texts.keys() - held_out_ids], order=3
    )
    actual = collect_by_doc_id(
        language_model_scores(spark, sample_data),
        *SCORE_COLUMNS,
        "held_out",
        "train_tokens",
    )
    assert_scores_match_reference(actual, reference_model, sample_texts)
    assert {doc_id for doc_id, row in actual.items() if row[4]} == held_out_ids
    assert {row[5] for row in actual.values()} == {reference_model.unigrams.total()}
    assert sum(
        actual[doc_id][3] > actual[doc_id][2] for doc_id in held_out_ids
    ) > 0.8 * len(held_out_ids)


@pytest.mark.parametrize("order", [2, 4])
def test_saved_model_handles_edge_cases_and_skewed_ngrams(spark, tmp_path, order):
    skewed_texts = {
        100 + seed: f"of the of the w{seed % 7} {generate_text(seed, 5, 9)} " * 40
        for seed in range(60)
    }
    texts = skewed_texts | EDGE_CASE_CORPUS
    model_dir = str(tmp_path / "a model")
    model = train_language_model(
        create_dirty_docs_df(spark, texts), model_dir, order, shard_tokens=3_000
    )
    assert model.shards > 8 and model.frequent.lengths.max() == order
    assert not NgramTrie.open(model.shard_path(0)).words.words.flags.owndata

    eval_texts = {7_000: "of unseen of the the", **texts}
    scores_df = score_documents(
        create_dirty_docs_df(spark, eval_texts), LanguageModel.load(spark, model_dir)
    )
    assert_scores_match_reference(
        collect_by_doc_id(scores_df, *SCORE_COLUMNS),
        SmoothedModel(texts.values(), order),
        eval_texts,
    )
    with pytest.raises(FileExistsError):
        train_language_model(create_docs_df(spark, texts), model_dir)


def test_empty_tables(spark):
    model = train_language_model(create_docs_df(spark, {}))
    assert score_documents(create_docs_df(spark, {}), model).isEmpty()
    actual = collect_by_doc_id(
        score_documents(create_docs_df(spark, {1: "a b"}), model), *SCORE_COLUMNS
    )
    assert actual == {1: (3, 0, pytest.approx(0), pytest.approx(0))}
