"""All credentials in this file are fake test values."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets, search_index
from rowtide.llm.trigram_index import find_candidates, build_trigram_index
from rowtide.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from rowtide.storage import materialize
from tests.helpers import physical_plan, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

RULES = (*BASE_RULES, *FORMAT_RULES)
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
TEXTS_WITH_SECRETS = [
    '\U0001f600é PassWord\' : "not-a-real-one" and passwd=short and APIKEY=12345678',
    "token=secret=abcdefgh to\u212aen=abcdefghij",
    f"AKIA{'X' * 12} AKIA{'X' * 11} akia{'X' * 12}",
    f"{'a' * 31} x{'0f' * 16}x api_key = {'ab' * 20}",
    "-----BEGIN TEST PRIVATE KEY----- db://someone:made-up@example.com",
    f"ghp_{'x' * 36} xoxb-{'x' * 12} sk_live_{'x' * 16} AIza{'x' * 35}",
    f"eyJ{'x' * 9}.eyJ{'x' * 9}.{'x' * 9}",
    "tok",
    "en=abcdefghij",
]


def matches_query(query, text: bytes) -> bool:
    if isinstance(query, bytes):
        return query in text
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_query_contains_required_trigrams():
    assert build_trigram_query(re.compile("Abcd+|xyz")) == AnyOf(
        frozenset([b"abc", b"xyz"])
    )
    assert build_trigram_query(re.compile(r"abc\d+def")) == AllOf(
        frozenset([b"abc", b"def"])
    )
    for unselective_pattern in ("ab|xyz", "(abc)*", "[^abc]{5}", "(?i)kkk", "a?b?c?"):
        assert build_trigram_query(re.compile(unselective_pattern)) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.compiled) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "Bc", "abc", "é", "[ab]", "[a-cB]", "[^a]", ".", r"\d", "(?i:ab)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "{0,2}", "{2}", "{4}", "{1,2}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    compiled = re.compile(pattern, re.ASCII)
    text = data.draw(st.from_regex(compiled, fullmatch=True))
    assert matches_query(build_trigram_query(compiled), text.encode().lower())


@pytest.fixture
def planted_dir(spark, tmp_path) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS_WITH_SECRETS,
        f"{generate_text(1, 300_000)} secret: at-the-very-end",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["sample_dir", "planted_dir"])
def test_base_spans_match_full_scan(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    spans_df = queries.secret_spans(spark, data_dir)
    assert "Exchange" not in physical_plan(spans_df)
    actual = collect_by_id(spans_df)
    for doc in read_rows(data_dir, "documents"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        )
        row = actual.pop(doc["doc_id"])
        expected_spans = [span for _, _, span in spans]
        assert list(row[1:4]) == [sum(span[1] == n for span in spans) for n in range(3)]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(row.spans.split(","))
    assert not actual


def test_materialized_index_finds_all_secret_kinds_and_prunes_clean_texts(spark):
    texts = [*TEXTS_WITH_SECRETS, generate_text(1, 500)]
    index_df = materialize(build_trigram_index(make_documents_df(spark, texts)))
    actual = collect_by_id(search_index(index_df, RULES))
    for doc_id, text in enumerate(texts):
        expected = {finding for rule in RULES for finding in rule.findings(text)}
        assert set(map(tuple, actual[doc_id].findings)) == expected
    assert {f.kind for row in actual.values() for f in row.findings} == {
        r.kind for r in RULES
    }
    candidates = collect_by_id(
        find_candidates(
            index_df, [build_trigram_query(rule.compiled) for rule in RULES]
        )
    )
    assert candidates[len(TEXTS_WITH_SECRETS)].may_match == [
        rule.kind == "hex" for rule in RULES
    ]


def test_handles_duplicate_rows_and_empty_input(spark):
    rows = find_secrets(
        make_documents_df(spark, [TEXTS_WITH_SECRETS[2]] * 2, [None, None])
    ).collect()
    assert [(row.doc_id, len(row.findings)) for row in rows] == [(None, 1)] * 2
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
