"""Test secret scanning against a Python regex reference. All credentials are synthetic."""

import hashlib
import re
from random import Random

import pytest
from hypothesis import given, settings, strategies

from tests.llm.brute_force import find_base_secrets
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    make_documents_df,
    read_sample_rows,
)
from tests.support import plan_of, sample_dir
from tillhouse.llm import jobs
from tillhouse.llm.secrets import BASE_RULES, RULES, Rule, find_secrets, redact_secrets
from tillhouse.llm.trigrams import (
    MATCH_ALL,
    search_postings,
    build_trigram_postings,
    build_trigram_query,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
PATTERNS = [rule.pattern for rule in RULES] + [
    "(abc|d)ef",
    "ab(cd)*ef",
    "a(bc){2,}d",
    "[^a]bcd?",
]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query[0] == "and" else any)(
        matches_query(subquery, text) for subquery in query[1]
    )


def test_builds_trigram_queries_from_regex_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == ("and", ("aki", "kia"))
    assert build_trigram_query("(foo|bar).*baz") == (
        "and",
        (("or", ("bar", "foo")), "baz"),
    )
    assert (
        build_trigram_query("[0-9a-f]{24,}")
        == build_trigram_query("abc|x")
        == MATCH_ALL
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, max_examples=25)
@given(data=strategies.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(strategies.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(build_trigram_query(pattern), text)


def test_index_returns_only_documents_with_all_trigrams(spark):
    corpus = make_documents_df(
        spark, [(1, "TOKEN"), (2, "tok oke ken"), (3, "toke"), (4, None)]
    )
    postings = build_trigram_postings(corpus, ["tok", "oke", "ken"])
    candidates_df = search_postings(postings, {"token": build_trigram_query("token")})
    assert_rows_equal(candidates_df.select("doc_id"), [(1,), (2,)])


def test_spans_match_brute_force_scan(spread_spark):
    rng = Random(1)
    fragments = [
        "PassWord",
        "api_key",
        "apikey",
        "token",
        "to\u212aen",
        "AKIA",
        ACCESS,
        HEX,
        HEX[:12],
        "😀é",
    ]
    fragments += [*"=:= \"'\n", "abcde"]
    rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(400)
    ] + EDGE_CASE_ROWS
    rows += [
        (None, f"😀 {HEX}"),
        (9009, "secret: token: abcdefgh"),
        (1, f"é token={HEX} " * 3000),
    ]
    findings_df = find_secrets(make_documents_df(spread_spark, rows), BASE_RULES)
    spans_expr = (
        "array_join(transform(spans, s -> concat_ws(':', s.kind, s.start, s.end)), ' ')"
    )
    expected = [
        (n, " ".join("%s:%d:%d" % span for span in find_base_secrets(text)))
        for n, text in rows
    ]
    assert_rows_equal(findings_df.selectExpr("doc_id", spans_expr), expected)


def test_assignment_rule_includes_key_in_span_and_checks_value_length(spark, tmp_path):
    cases = {
        "😀 Password = 'abcdef'": "assign:2:20",
        "password = 'abcde'": "",
        f"token={HEX} {ACCESS}": "assign:0:38,hex:6:38,access:39:59",
    }
    make_documents_df(spark, [*enumerate(cases)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings_df = jobs.secret_findings(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )
    expected = [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(cases.values())
    ]
    assert_rows_equal(findings_df, expected)


def test_redacts_all_secret_formats_and_preserves_other_data(spark):
    cases = {
        f'😀 token = "{HEX}" é {ACCESS}.': '😀 token = "<SECRET>" é <SECRET>.',
        f"﻿secret=x{HEX}x{HEX}x﻿!": "﻿secret=<SECRET>﻿!",
        "ghp_" + "Z" * 36 + " xoxb-1-madeup-token": "<SECRET> <SECRET>",
        "sk_live_" + "Z" * 16 + " AIza" + "Z" * 35: "<SECRET> <SECRET>",
        "eyJmadeupmadeup.eyJmadeupmadeup.zz": "<SECRET>",
        "Bearer " + "Z" * 20: "Bearer <SECRET>",
        "db://user:madeup@host.example": "db://user:<SECRET>@host.example",
        f"-----BEGIN PRIVATE KEY-----\n{'Z' * 64}\n-": "-----BEGIN PRIVATE KEY-----\n<SECRET>-",
        f"{HEX} " * 3000: "<SECRET> " * 3000,
    }
    corpus = make_documents_df(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    redacted_df = redact_secrets(corpus)
    assert redacted_df.dtypes == corpus.dtypes
    changed = [(n, text, len(text), 7) for n, text in enumerate(cases.values())]
    unchanged = [(*row, 7, 7) for row in EDGE_CASE_ROWS]
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "n_chars", "spans"), changed + unchanged
    )


def test_secret_findings_job_matches_reference_without_python_udfs(spark):
    result = jobs.secret_findings(spark, sample_dir("sf0.01"))
    expected = []
    for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            "%s:%d:%d" % span for span in find_base_secrets(text)
        )
        counts = [serialized_spans.count(rule.kind) for rule in BASE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(result.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas", plan_of(result))


@pytest.mark.parametrize("rows", [[], [(1, "a 12")]])
def test_rules_without_trigrams_fall_back_to_full_scan(spark, rows):
    findings = find_secrets(
        make_documents_df(spark, rows), [Rule("number", "[0-9]+")]
    ).collect()
    assert [row.spans for row in findings] == [[(2, 0, 4, "number")]] * len(rows)
