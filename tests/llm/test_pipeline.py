import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_CORPUS,
    collect_by_doc_id,
    generate_text,
    create_dirty_docs_df,
)

QUESTION = generate_text("question", 30)
FOOTER = "Home\nAbout us\nContact"


def generate_single_line(seed, n_words):
    return generate_text(seed, n_words).replace("\n", " ")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # "grolx" is a made-up placeholder for a toxic word.
    texts = [
        f"{generate_text(n, 40)} {'grolx' * (n % 4 == 0)} {generate_text(-n, 9)}"
        for n in range(1, 121)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = range(1, 121)
    tables = {
        "documents": pa.table([doc_ids, texts], schema=DOCUMENT_SCHEMA),
        "labels": pa.table(
            {"doc_id": doc_ids, "toxic": [int(n % 4 == 0) for n in doc_ids]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [QUESTION]}),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_filters_documents_and_preserves_schema(spark, data_dir):
    texts = {
        100: f"{generate_single_line(100, 200)}\n{FOOTER}",
        101: f"{generate_single_line(101, 200)}\n{FOOTER}",
        102: f"{generate_single_line(102, 30)} grolx {generate_single_line(-102, 9)}",
        103: FOOTER,
        104: f"{generate_single_line(101, 200)} and more",
        105: f"{generate_single_line(105, 100)} {QUESTION.replace(chr(10), ' ')}",
        **EDGE_CASE_CORPUS,
    }
    docs_df = create_dirty_docs_df(spark, texts).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    remaining_ids, dropped_ids = set(texts), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = remaining_ids - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        remaining_ids -= dropped_ids[name]
    assert dropped_ids == {
        "toxicity": {102},
        "line_dedup": {103, 9},
        "near_dedup": {104, 1},
        "decontamination": {105},
    }
    retained_docs = collect_by_doc_id(docs_df, "text", "n_chars")
    assert retained_docs[100] == (texts[100], len(texts[100]))
    assert retained_docs[101] == (
        generate_single_line(101, 200),
        len(generate_single_line(101, 200)),
    )
    assert retained_docs[-3] == (None, None)
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    } == remaining_ids


def test_line_dedup_removes_single_repeated_line_and_drops_short_duplicate(
    spark, data_dir
):
    texts = {1: "first\nContact", 2: "second\nContact", 3: "first\nContact"}
    cleaned_df = corpus_pipeline.drop_repeated_lines(
        spark, create_dirty_docs_df(spark, texts), data_dir
    )
    assert collect_by_doc_id(cleaned_df, "text") == {1: (texts[1],), 2: ("second",)}


def test_end_to_end_run_packs_clean_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_by_doc_id(packed_df, "piece") == {
        n: (0,) for n in range(1, 121) if n % 4
    }


def test_empty_input_returns_no_rows(spark, data_dir):
    empty_df = create_dirty_docs_df(spark, {1: "a"}).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, data_dir).collect() == []
