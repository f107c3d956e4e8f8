import zlib

import pytest

from orderloom.llm.corpus import fit_on_sample
from orderloom.llm.quality import score_text_quality, train_line_labeller
from orderloom.llm.queries import quality_verdicts, read_table, toxicity_scores
from orderloom.llm.tasks import RANGES_TYPE
from orderloom.llm.toxicity import TOXICITY_THRESHOLD, toxicity, train_toxicity
from tests.llm.brute_force import compute_quality_metrics, words_of
from tests.llm.support import (
    EDGE_CASE_CORPUS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    create_dirty_docs_df,
)

QUALITY_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def create_labels_df(spark, label_col, labels):
    """Create a labels DataFrame that includes a duplicate row, a null label and a null id."""
    rows = [*labels.items(), *list(labels.items())[:1], (0, None), (None, 1)]
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


def generate_toxic_text(seed):
    # The toxic words are synthetic: one stem with varying suffixes.
    return f"{generate_text(seed, 30)} grolx{seed % 9} {generate_text(-seed, 30)}, Grolx{seed % 4}ish!"


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_docs_df(spark, {doc_id: f"{doc_id:010d}" for doc_id in range(200)})
    labels_df = create_labels_df(
        spark, "odd", {doc_id: doc_id % 2 for doc_id in range(400)}
    )

    def collect_sample(df, max_docs, max_size):
        def to_pairs(texts, labels):
            return list(zip(texts.to_pylist(), labels.to_pylist()))

        return fit_on_sample(df, labels_df, "odd", to_pairs, max_docs, max_size)

    sample = collect_sample(docs_df, 30, 10_000)
    assert len(sample) == 30 and all(int(text) % 2 == label for text, label in sample)
    assert collect_sample(docs_df.union(docs_df).repartition(7), 30, 125) == sample[:12]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_data):
    report_df = toxicity_scores(spark, large_data)
    rows = report_df.join(read_table(spark, large_data, "labels"), "doc_id").collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [row for row in rows if row.held_out]
    flagged_labels = [row.toxic for row in held_out if row.predicted]
    assert sum(flagged_labels) > 0.95 * len(flagged_labels)
    # Exclude corrupted texts from recall: they keep their label even if the toxic words were lost.
    intact_predictions = [
        row.predicted for row in held_out if row.toxic and row.quality
    ]
    assert sum(intact_predictions) > 0.99 * len(intact_predictions)


def test_spans_cover_toxic_words_and_edge_cases_are_not_flagged(spark):
    texts = {
        seed: generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 60)
        for seed in range(1, 200)
    }
    labels_df = create_labels_df(
        spark, "toxic", {seed: int(seed % 5 == 0) for seed in texts}
    )
    model = train_toxicity(create_dirty_docs_df(spark, texts), labels_df)

    unseen_text = "İ 😀 w1 GROLXED w2 w3, grolxing grolxer."
    docs_df = create_dirty_docs_df(spark, {500: unseen_text, **EDGE_CASE_CORPUS})
    rows = docs_df.select("doc_id", toxicity("text", model).alias("verdict")).collect()
    assert len(rows) == docs_df.count()
    for doc_id, (score, spans) in rows:
        toxic_phrases = [unseen_text[start:end] for start, end in spans]
        assert toxic_phrases == (
            ["GROLXED", "grolxing grolxer"] if doc_id == 500 else []
        )
        assert 0 <= score <= 1 and (score >= TOXICITY_THRESHOLD) == (doc_id == 500)


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    texts, spans = {}, []
    for seed in range(120):
        phrase = ["old", "rotten old turnip", "turnip"][seed % 3]
        texts[seed] = f"é {generate_text(seed, 20)} {phrase} {generate_text(-seed, 20)}"
        start = texts[seed].index(phrase)
        spans.append((seed, [(start, start + len(phrase))] if seed % 3 == 1 else []))
    labels_df = spark.createDataFrame(spans, f"doc_id long, spans {RANGES_TYPE}")
    model = train_toxicity(create_docs_df(spark, texts), labels_df, "spans")

    unseen_df = create_docs_df(
        spark, {1: "you rotten old turnip, you", 2: "an old man ate a turnip there"}
    )
    predictions_df = unseen_df.select(
        "doc_id", toxicity("text", model)["spans"].alias("spans")
    )
    assert collect_by_doc_id(predictions_df, "spans") == {1: ([(4, 21)],), 2: ([],)}


def test_quality_report_matches_reference_metrics_and_held_out_labels(
    spark, sample_data, sample_texts
):
    actual = collect_by_doc_id(
        quality_verdicts(spark, sample_data),
        *QUALITY_METRIC_COLUMNS,
        "kept",
        "held_out",
    )
    assert {doc_id: row[:6] for doc_id, row in actual.items()} == {
        doc_id: compute_quality_metrics(text) for doc_id, text in sample_texts.items()
    }
    assert not any(base_failed and kept for *_, base_failed, kept, _ in actual.values())
    labels = collect_by_doc_id(read_table(spark, sample_data, "labels"), "quality")
    eval_ids = [
        doc_id for doc_id in labels if actual[doc_id][7] and not actual[doc_id][5]
    ]
    assert sum(
        actual[doc_id][6] == labels[doc_id][0] for doc_id in eval_ids
    ) > 0.97 * len(eval_ids)


def test_removes_boilerplate_lines_and_rejects_mostly_boilerplate_documents(spark):
    def generate_menu(seed, n_words):
        return generate_text(seed, n_words).replace(" ", " | ").replace(".", "")

    texts = {
        seed: generate_menu(seed, 90) if seed % 4 == 0 else generate_text(seed, 90)
        for seed in range(1, 160)
    }
    labels_df = create_labels_df(
        spark, "quality", {seed: int(seed % 4 > 0) for seed in texts}
    )
    labeller = train_line_labeller(create_dirty_docs_df(spark, texts), labels_df)

    article = " ".join(words_of(generate_text("a", 120))) + "."
    navbar = generate_menu("b", 20).replace("\n", " | ")
    mixed_texts = {
        500: f"{navbar}\n{article}\n{navbar} | w1",
        501: f"{article}\n{generate_menu('c', 300)}",
    }
    docs_df = create_dirty_docs_df(spark, mixed_texts | EDGE_CASE_CORPUS)
    rows = docs_df.select(
        "doc_id", "text", score_text_quality("text", labeller).alias("verdict")
    ).collect()
    assert len(rows) == docs_df.count()
    assert all(result[:6] == compute_quality_metrics(text) for _, text, result in rows)
    results = {row.doc_id: row.verdict for row in rows}
    assert (results[500].kept, results[500].content) == (True, article)
    assert not results[501].kept and not results[501].base_failed
    assert results[-3][6:] == (False, 0, "")


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "only clean words"}])
def test_classifiers_flag_nothing_without_training_examples(spark, texts):
    docs_df = create_docs_df(spark, texts)
    labels_df = create_labels_df(spark, "label", {1: 0})
    score_cols = [
        toxicity("text", train_toxicity(docs_df, labels_df, "label"))["score"],
        score_text_quality("text", train_line_labeller(docs_df, labels_df, "label"))[
            "content_share"
        ],
    ]
    assert create_docs_df(spark, {1: generate_text(1, 60)}).select(
        *score_cols
    ).collect() == [(0, 1)]
    assert docs_df.select(*score_cols).count() == len(texts)
