"""Secret scanning tests. All credentials in this file are fake, and most are randomly generated."""

import random
import string

import pytest

from orderloom.llm.queries import secret_findings
from orderloom.llm.secret_scan import (
    NoveltyScorer,
    find_common_identifiers,
    redact_spans,
    find_secret_spans,
)
from tests.llm.brute_force import find_known_secret_spans, sha256
from tests.llm.support import (
    EDGE_CASE_CORPUS,
    collect_by_doc_id,
    create_docs_df,
    create_dirty_docs_df,
)

NON_SECRET_IDENTIFIERS = [
    "default_session_timeout",
    "YOUR_ACCESS_TOKEN_HERE",
    "getAuthenticationProvider",
    "internationalization",
    "warehouse-inventory-reader",
    "/usr/local/share/certificates",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "abcdefghijklmnopqrstuvwxyz",
]


def generate_fake_key(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_report_matches_regex_reference(spark, sample_data, sample_texts):
    report_df = secret_findings(spark, sample_data)
    actual = collect_by_doc_id(
        report_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    assert actual.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        spans = find_known_secret_spans(text, group=0)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert actual[doc_id][:4] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(actual[doc_id][4].split(","))


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        f'😀 my_Token = "{"c0ffee" * 6}"': "assign:5:50,hex:14:50",
        f"API_KEY:AKIA{'A1' * 8} passwd=short": "assign:0:28,access:8:28",
        None: "",
    }
    create_docs_df(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_doc_id(
        secret_findings(spark, str(tmp_path)), "spans", "base_sha256"
    )
    assert actual == {
        doc_id: (spans, sha256(spans)) for doc_id, spans in enumerate(cases.values())
    }


def test_detects_known_patterns_in_edge_case_documents(spark):
    rng = random.Random(1)
    parts = ["ToKen", "api_key", "ſecret", "=", " : ", '"', "😀", "\n"]
    parts += ["AKIA", "A1B2C3", "c0ffee" * 3]
    texts = {100 + i: "".join(rng.choices(parts, k=60)) for i in range(200)}
    docs_df = create_dirty_docs_df(spark, texts | EDGE_CASE_CORPUS)
    rows = docs_df.select("text", find_secret_spans("text")).collect()
    assert len(rows) == docs_df.count()
    assert {span.kind for _, spans in rows for span in spans} >= {
        "assign",
        "access",
        "hex",
    }
    for text, spans in rows:
        assert [
            span[:3] for span in spans if span.kind != "novel"
        ] == find_known_secret_spans(text)
    assert docs_df.limit(0).select(find_secret_spans("text")).collect() == []


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_lowercase, "ABCDEF"]
)
def test_novelty_score_separates_random_keys_from_identifiers(letters):
    alphabet = letters + string.digits
    scorer = NoveltyScorer()
    keys = [generate_fake_key(seed, 16 + seed, alphabet) for seed in range(50)]
    assert sum(scorer.novelty(key, f"auth({key})") >= 0.7 for key in keys) >= 49
    assert [
        name
        for name in NON_SECRET_IDENTIFIERS
        if scorer.novelty(name, f"auth({name})") >= 0.7
    ] == []


def test_context_and_common_identifiers_lower_novelty_score(spark):
    name = "zqxjVwkzJqxvZwqkXjvqKzwx"
    texts = {
        1: f"{name}() {generate_fake_key(1)}",
        2: f"{generate_fake_key(1)} {name} used_once",
        3: None,
    }
    identifiers = find_common_identifiers(create_docs_df(spark, texts))
    assert identifiers == [name]
    assert NoveltyScorer().novelty(name, "") > 0.7
    assert NoveltyScorer(identifiers).novelty(name, "") < 0.4
    assert NoveltyScorer().novelty(name, f"{name[:-2]} = 1") < 0.5


def test_redacts_novel_strings_only_in_sensitive_context(spark):
    key = generate_fake_key(7)
    digest = generate_fake_key(8, 40, "0123456789abcdef")
    body = "\n".join(generate_fake_key(line, 64) for line in range(5))
    cases = {
        f"é Authorization: Bearer {key} or key {key}": "é Authorization: Bearer # or key #",
        f"postgres://app:{key}@db/shop": "postgres://app:#@db/shop",
        f"use ghp_{key}.": "use #.",
        f"got eyJ{key}.{generate_fake_key(9)}.{generate_fake_key(10)} back": "got # back",
        f"-----BEGIN MADE-UP KEY-----\n{body}\n": "-----BEGIN MADE-UP KEY-----\n#\n",
        f'token = "{digest}"': 'token = "#"',
        f"the picture {key}.png": f"the picture {key}.png",
        "session key: default_session_timeout": "session key: default_session_timeout",
        None: None,
    }
    docs_df = create_docs_df(spark, enumerate(cases)).withColumn(
        "spans", find_secret_spans("text")
    )
    assert (
        dict(docs_df.select("text", redact_spans("text", "spans", "#")).collect())
        == cases
    )
