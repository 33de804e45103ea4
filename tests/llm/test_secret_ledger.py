"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from dataclasses import replace

from candlewake.llm.queries import secret_scan
from candlewake.llm.secret_ledger import BASE_RULES, SecretLedger
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, sort_rows

HEX = "0123456789abcdef" * 2


def collect_spans(scanned_df):
    rows = [list(row.values()) for row in scanned_df.toArrow().to_pylist()]
    return sort_rows(
        (*keys, [(s["kind"], s["start"], s["end"]) for s in secrets])
        for *keys, secrets in rows
    )


def reference_base_spans(text, group=1):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in (
            ("assign", assignment_pattern, 8),
            ("access", "(AKIA[A-Z0-9]+)", 16),
            ("hex", "([0-9a-f]+)", 32),
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regex_search(spark, tmp_path, without_broadcasts):
    rng = random.Random(1)
    fragments = [
        "token=",
        "API_KEY' : \"",
        "ſecret=",
        "passwd",
        "AKIA",
        "MADEUP",
        HEX,
        HEX[:31],
        "1234567",
        "😀",
        " ",
        "\n",
        "=",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 25)))
        for doc_id in range(300)
    ]
    rows += [
        (300, f"{LONG_TEXT} token={HEX}"),
        (301, f"{HEX} é " * 20_000),
        *EDGE_CASE_ROWS,
    ]
    scanned_df = SecretLedger(spark, str(tmp_path), BASE_RULES).scan(
        documents(spark, rows)
    )
    assert collect_spans(scanned_df) == sort_rows(
        (doc_id, reference_base_spans(text)) for doc_id, text, *_ in rows
    )


def test_secret_scan_reports_full_matches_and_filters_by_value_length(spark, tmp_path):
    rows = [
        (1, f'😀 Token = "{HEX}"'),
        (2, "password = 1234567"),
        (3, "apikey:12345678 AKIAMADEUPMADEUP"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        secret_scan(spark, str(tmp_path)),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "spans",
    ) == [
        (1, 1, 0, 1, "assign:2:43,hex:11:43"),
        (2, 0, 0, 0, ""),
        (3, 1, 1, 0, "assign:0:15,access:16:32"),
    ]


def test_default_rules_detect_additional_secret_formats(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "web_token": ".".join(["eyJ" + "X" * 8] * 3),
        "url_password": "madeup",
    }
    text = "{private_key} {github_token} {slack_token} {web_token} db://me:{url_password}@example.org".format(
        **secrets
    )
    ((_, spans),) = collect_spans(
        SecretLedger(spark, str(tmp_path)).scan(documents(spark, [(1, text)]))
    )
    assert {kind: text[start:end] for kind, start, end in spans} == secrets


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    initial_revisions = [
        ("a.txt", 1, "token=12345678"),
        ("b.txt", 1, "token=12345678"),
        ("a.txt", 2, "clean"),
    ]

    def scan(revisions, rules):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        scanned_df = ledger.scan(
            create_df(spark, "path string, revision int, text string", revisions),
            ["path", "revision"],
        )
        return collect_spans(scanned_df), sorted(
            len(rule_versions)
            for (rule_versions,) in collect_sorted_rows(ledger.entries(), "rules")
        )

    token_spans = [("assign", 6, 14)]
    assert scan(initial_revisions, BASE_RULES) == (
        [("a.txt", 1, token_spans), ("a.txt", 2, []), ("b.txt", 1, token_spans)],
        [3, 3],
    )
    new_revisions = [("c.txt", 3, "token=12345678"), ("c.txt", 4, HEX)]
    assert scan(new_revisions, BASE_RULES) == (
        [("c.txt", 3, token_spans), ("c.txt", 4, [("hex", 0, 32)])],
        [3, 3, 3],
    )
    stricter_rules = (replace(BASE_RULES[0], min_length=9), *BASE_RULES[1:])
    assert scan(new_revisions, stricter_rules) == (
        [("c.txt", 3, []), ("c.txt", 4, [("hex", 0, 32)])],
        [1, 1, 3, 3, 3],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert SecretLedger(spark, str(tmp_path)).scan(documents(spark, [])).isEmpty()
