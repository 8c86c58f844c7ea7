"""Tests for secret scanning and the blob ledger. All credentials in this file are fake."""

import hashlib
import re

from pyspark.sql import functions as F

from offerlens.llm import queries
from offerlens.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule
from tests.llm.corpora import awkward, collect_by_id, documents
from tests.support import values

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def find_reference_spans(text):
    """Return the spans expected from the base rules, using greedy regexes and minimum lengths."""
    assignment_pattern = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_findings_match_reference_for_every_row(spark, tmp_path, as_if_huge):
    custom_texts = [
        f'😀 Token" = "{HEX}" {FAKE_ACCESS_KEY}',
        f"passwd=short {HEX[:23]} {FAKE_ACCESS_KEY[:19]} ſecret=notfolded",
        "APIKEY:token=abc api_key='abcdef'",
        *[f"password: {HEX}"] * 50,
    ]
    docs_df, _ = awkward(spark, custom_texts)
    actual = BlobLedger(spark, str(tmp_path)).scan(docs_df, rules=BASE_RULES).collect()
    expected = [
        (row.doc_id, find_reference_spans(row.text)) for row in docs_df.collect()
    ]
    actual = [(row.doc_id, list(map(tuple, row.findings))) for row in actual]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (0, [("assign", 2, 44), ("hex", 12, 44), ("access", 46, 66)]) in actual


def test_detects_known_secret_formats(spark, tmp_path):
    texts = {
        "private_key": "-----BEGIN " + "RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "web_token": ".".join(["eyJ" + "X" * 16] * 3),
        "url_password": "db://someone:madeup@example.org",
    }
    findings_df = BlobLedger(spark, str(tmp_path)).scan(
        documents(spark, enumerate(texts.values()))
    )
    assert collect_by_id(findings_df, "findings.kind") == {
        n: [kind] for n, kind in enumerate(texts)
    }


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    history = [("a.py", 1, HEX), ("a.py", 2, "clean"), ("copy.py", 2, HEX)]

    def scan(rows, rules):
        versions_df = spark.createDataFrame(
            rows, "path string, commit int, text string"
        )
        findings_df = ledger.scan(versions_df, ["path", "commit"], rules).where(
            "size(findings) > 0"
        )
        n_pairs = ledger.entries().agg(F.sum(F.size("rule_versions"))).first()[0]
        return values(findings_df, "path", "commit"), n_pairs

    assert scan(history, BASE_RULES) == ([("a.py", 1), ("copy.py", 2)], 6)
    assert scan(history, BASE_RULES)[1] == 6 and len(ledger.scans.complete()) == 1
    history += [("b.py", 3, FAKE_ACCESS_KEY), ("a.py", 3, HEX)]
    assert scan(history, BASE_RULES) == (
        [("a.py", 1), ("a.py", 3), ("b.py", 3), ("copy.py", 2)],
        9,
    )
    assert scan(history, [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{40,}")]) == (
        [("b.py", 3)],
        12,
    )


def test_report_matches_reference_on_sample_documents(spark, data_root):
    folder, expected = str(data_root / "sf0.01"), {}
    for doc_id, text in collect_by_id(
        spark.read.parquet(f"{folder}/documents.parquet"), "text"
    ).items():
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        expected[doc_id] = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
    report_df = queries.secret_findings(spark, folder)
    assert (
        collect_by_id(report_df, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )
