import pytest

from orderloom.llm.queries import repeated_line_removal, repeated_passage_removal
from orderloom.llm.repeated_lines import remove_repeated_lines
from orderloom.llm.substrings import remove_repeated_passages
from tests.llm.brute_force import (
    lines_of,
    remove_repeated_line_runs,
    sha256,
    words_of,
    remove_repeated_word_spans,
)
from tests.llm.support import (
    EDGE_CASE_CORPUS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    create_dirty_docs_df,
)


def assert_retained_content(actual, expected, texts, split):
    assert actual.keys() == expected.keys()
    for doc_id, retained in expected.items():
        total, n_removed, text = actual[doc_id]
        assert (total, total - n_removed, split(text)) == (
            len(split(texts[doc_id])),
            len(retained),
            retained,
        )
        assert n_removed or text == (texts[doc_id] or "")


def test_passage_report_matches_brute_force(spark, sample_data, sample_texts):
    report_df = repeated_passage_removal(spark, sample_data)
    word_counts = {doc_id: len(words_of(text)) for doc_id, text in sample_texts.items()}
    assert collect_by_doc_id(report_df, "n_words", "n_removed", "kept_sha256") == {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(retained),
            sha256(" ".join(retained)),
        )
        for doc_id, retained in remove_repeated_word_spans(sample_texts, 35).items()
    }


@pytest.mark.parametrize("window", [1, 9, 35])
def test_passage_dedup_handles_edge_cases_and_many_small_groups(spark, window):
    passage = words_of(generate_text("shared", window))
    texts = {100 + seed: generate_text(seed, 150, vocabulary=2) for seed in range(20)}
    texts |= {
        200 + seed: f"a{seed} {' '.join(passage)}\nz{seed}" for seed in range(150)
    }
    texts |= {
        400: f"x {' '.join(passage[1:])} y",
        401: " ".join(passage).upper(),
        **EDGE_CASE_CORPUS,
    }
    cleaned_df = remove_repeated_passages(
        create_dirty_docs_df(spark, texts), window, group_suffixes=300
    )
    actual = collect_by_doc_id(cleaned_df, "n_words", "n_removed", "text")
    assert_retained_content(
        actual, remove_repeated_word_spans(texts, window), texts, words_of
    )
    assert collect_by_doc_id(cleaned_df.filter("doc_id = 200"), "passages", "text") == {
        200: ([(1, window + 1)], "a0 z0")
    }


def test_line_report_matches_brute_force(spark, sample_data, sample_texts):
    actual = collect_by_doc_id(
        repeated_line_removal(spark, sample_data), "n_lines", "n_removed", "text"
    )
    assert_retained_content(
        actual, remove_repeated_line_runs(sample_texts, 1), sample_texts, lines_of
    )


@pytest.mark.parametrize(("min_run", "gram"), [(1, 1), (3, 2), (6, 2)])
def test_line_dedup_handles_edge_cases(spark, min_run, gram):
    texts = {
        100 + seed: generate_text(seed, 60, vocabulary=3).replace(" ", "\n")
        for seed in range(30)
    }
    texts |= EDGE_CASE_CORPUS
    cleaned_df = remove_repeated_lines(
        create_dirty_docs_df(spark, texts), min_run, gram
    )
    actual = collect_by_doc_id(cleaned_df, "n_lines", "n_removed", "text")
    assert_retained_content(
        actual, remove_repeated_line_runs(texts, min_run), texts, lines_of
    )


def test_line_dedup_extends_runs_in_both_directions_and_keeps_first_occurrence(spark):
    texts = {
        2: "new\n a\nb\n\nc\r\nd\ne\nend\nb\nc",
        1: "a\nb\nc\nd\ne",
        3: "d\ne\nend",
    }
    assert collect_by_doc_id(
        remove_repeated_lines(create_docs_df(spark, texts), 3, 2), "runs", "text"
    ) == {
        1: ([], texts[1]),
        2: ([(1, 6)], "new\n end\nb\nc"),
        3: ([(0, 3)], ""),
    }


def test_removes_one_and_two_line_duplicates_by_default(spark):
    texts = {1: "a\nb\nc", 2: "d\nb\ne", 3: "f\na\nb", 4: "c", 5: "g\ng"}
    assert collect_by_doc_id(
        remove_repeated_lines(create_docs_df(spark, texts)), "runs", "text"
    ) == {
        1: ([], texts[1]),
        2: ([(1, 2)], "d\ne"),
        3: ([(1, 3)], "f"),
        4: ([(0, 1)], ""),
        5: ([(1, 2)], "g"),
    }


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_lines])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_docs_df(spark, {})).collect() == []
