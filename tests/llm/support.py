"""Test helpers and small corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names the operators use themselves, which input columns could collide with.
CONFLICTING_COLUMN_NAMES = """row score count n_words n_removed n_lines kept part block words start end length
    offset rank root node bucket runs passages window change verdict spans flag""".split()


def generate_text(seed, n_words, vocabulary=5_000):
    """Generate seeded random words, split into sentences and lines."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 2], k=n_words)
    return "".join(f"w{rng.randrange(vocabulary)}{sep}" for sep in separators).rstrip(
        " ,.\n"
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One",
    " two  words\n",
    "É É é\xa0é ü x 日本語 😀 \x00 \x1c\x85",
    "x" * 30_000,
    "la " * 400,
    "same line\r\n" * 20,
    generate_text("long", 30_000),
    generate_text("tie", 80),
    generate_text("tie", 80),
]
EDGE_CASE_CORPUS = {
    -(2**63): "least id",
    2**63 - 1: "greatest id",
    **dict(enumerate(EDGE_CASE_TEXTS, -3)),
}


def create_docs_df(spark, texts):
    """Create a documents DataFrame from a dict or from (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)).coalesce(
        3
    )


def create_dirty_docs_df(spark, texts):
    """Create documents with duplicate rows, a null-text duplicate, a null id and extra columns."""
    pairs = list(texts.items())
    docs_df = create_docs_df(
        spark, [*pairs, *pairs[-2:], (pairs[-1][0], None), (None, pairs[-1][1])]
    )
    return docs_df.selectExpr(
        "*", *(f"CAST(NULL AS string) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df, *columns):
    """Collect a dict mapping `doc_id` to a tuple of `columns`, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1:]) for row in rows}
