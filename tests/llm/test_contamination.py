import pytest
from pyspark.sql.classic.dataframe import DataFrame

from orderloom.llm.contamination import compute_benchmark_overlap
from orderloom.llm.queries import benchmark_contamination, read_table
from tests.llm.brute_force import find_benchmark_matches, sha256, words_of
from tests.llm.support import (
    EDGE_CASE_CORPUS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    create_dirty_docs_df,
)
from tests.support import get_executed_plan, settings

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def test_report_matches_reference(spark, sample_data, sample_texts):
    items = read_table(spark, sample_data, "benchmark").collect()
    report_df = benchmark_contamination(spark, sample_data)
    assert collect_by_doc_id(report_df, *report_df.columns[1:]) == {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            0 < n_hit >= n_words / 20,
        )
        for doc_id, (n_words, n_hit, ids) in find_benchmark_matches(
            sample_texts, items, 13
        ).items()
    }


@pytest.mark.parametrize(("window", "broadcast_limit"), [(13, "10m"), (5, "-1")])
def test_handles_edge_case_items_and_documents(spark, window, broadcast_limit):
    long_doc_words = words_of(generate_text("long", 30_000))
    items = [
        (1, " ".join(long_doc_words[500:530]).upper()),
        (2, " ".join(long_doc_words[:13])),
        (2, "-".join(long_doc_words[-14:])),
        (3, " ".join(long_doc_words[1020:1032]) + " other"),
        (4, "ONE"),
        (5, "two words"),
        (6, "la " * 20),
        (7, "é"),
        (8, None),
        (9, "?!"),
        (None, "greatest id"),
        *(
            (10 + seed, generate_text(seed, 3 + seed, vocabulary=2))
            for seed in range(14)
        ),
    ]
    texts = {
        100 + seed: generate_text(-seed, 700, vocabulary=2) for seed in range(4)
    } | EDGE_CASE_CORPUS
    benchmark_df = spark.createDataFrame(items + items[:2], BENCHMARK_ITEM_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        overlap_df = compute_benchmark_overlap(
            create_dirty_docs_df(spark, texts), benchmark_df, window
        )
        actual = collect_by_doc_id(overlap_df, "n_words", "n_hit", "item_ids")
    assert actual == find_benchmark_matches(texts, items, window)


def test_flags_five_percent_overlap_without_python_udfs(spark, monkeypatch):
    plans, original_write = [], DataFrame.write.fget
    write_spy = property(
        lambda df: plans.append(get_executed_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(DataFrame, "write", write_spy)
    docs_df = create_docs_df(
        spark, {1: "quoted" + " x" * 19, 2: "quoted" + " x" * 20, 3: ""}
    )
    overlap_df = compute_benchmark_overlap(
        docs_df, spark.sql("SELECT 1 AS item_id, 'Quoted' AS text")
    )
    assert collect_by_doc_id(overlap_df, "contaminated") == {
        1: (True,),
        2: (False,),
        3: (False,),
    }
    assert plans
    for plan in [*plans, get_executed_plan(overlap_df)]:
        assert not any(
            name in plan for name in ("Python", "Arrow", "Pandas", "NestedLoop")
        )


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_ITEM_SCHEMA)
    overlap_df = compute_benchmark_overlap(
        create_docs_df(spark, {1: "a b"}), empty_benchmark_df
    )
    assert overlap_df.collect() == [(1, 2, 0, [], False)]
    assert (
        compute_benchmark_overlap(
            create_docs_df(spark, {}), empty_benchmark_df
        ).collect()
        == []
    )
