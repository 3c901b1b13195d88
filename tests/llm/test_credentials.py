"""Test the credential scanner against a reference that uses Python regexes and compares all matches pairwise."""

import random
import re

from evenkeel.llm.credentials import RULES, SECRET, find_credentials
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, random_text, table

# All keys, passwords, usernames and hosts in this file are fake test data.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_OPAQUE_TOKEN = "MadeUpForTheTest0" * 2


def reference_findings(text, max_distance):
    paragraph_breaks = [match.end() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    candidates = [
        (
            match.start(1),
            rule_index,
            match.end(1),
            sum(offset <= match.end(1) for offset in paragraph_breaks),
            rule,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.shortest
    ]
    findings = []
    for start, _, end, paragraph, rule in sorted(candidates):
        gaps = [
            (max(start - other[2], other[0] - end), other[4])
            for other in candidates
            if other[3] == paragraph
        ]
        is_linked = any(
            0 <= gap <= max_distance and (other.role == SECRET) != (rule.role == SECRET)
            for gap, other in gaps
        )
        overlaps_strong_match = any(
            gap < 0 and other.strong and other.role == rule.role for gap, other in gaps
        )
        if rule.strong or (is_linked and not overlaps_strong_match):
            findings.append((start, end, rule.kind, rule.role, rule.strong, is_linked))
    return findings


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "user=ann host=db.example": [],
        "pwd=abc": [],
        "user=ann pwd=abc": [("account", "ann"), ("passphrase", "abc")],
        "user=ann\n\npwd=abc": [],
        "user=ann" + " " * 300 + "pwd=abc": [],
        FAKE_OPAQUE_TOKEN: [],
        f"😀 {FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_OPAQUE_TOKEN),
        ],
        "db://ann:p!w@db.example:99/x": [
            ("url_user", "ann"),
            ("url_password", "p!w"),
            ("url_host", "db.example:99"),
        ],
        f"API_Key = '{FAKE_HEX_SECRET}' https://api.example": [
            ("assign", FAKE_HEX_SECRET),
            ("hex", FAKE_HEX_SECRET),
            ("url_host", "api.example"),
        ],
        "token:token:abcdefg": [],
        f"{FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_SECRET[:23]} ſecret=abcdefg to\u212aen=abcdefg": [],
    }
    actual = index_by_id(find_credentials(documents(spark, cases)))
    assert {
        text: [
            (finding.kind, text[finding.start : finding.end])
            for finding in actual[doc_id].findings
        ]
        for doc_id, text in enumerate(cases)
    } == cases


def test_findings_match_reference(spark):
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
        FAKE_OPAQUE_TOKEN,
        "password",
        "Secret",
        "token",
        "apikey",
        "pwd",
        "user",
        "host",
        "x://",
        "a.example",
    ]
    fragments += [*" \n=:=:'\"@é😀", "\n\n", " = ", "abc", "abcdef", " " * 25]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{random_text(0, 200_000)} user=ann {FAKE_HEX_SECRET}",
        f"login:x {FAKE_HEX_SECRET}. " * 300,
        "f" * 50_000 + " uid=7",
    ]
    actual = index_by_id(find_credentials(documents(spark, texts), reach=30))
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, actual[doc_id].findings)) == reference_findings(
            text or "", 30
        ), text


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    rows = [
        (1, FAKE_HEX_SECRET),
        (1, FAKE_HEX_SECRET),
        (1, f" {FAKE_HEX_SECRET}"),
        (None, f"  {FAKE_HEX_SECRET}"),
    ]
    actual = [
        ([finding.start for finding in row.findings], row.doc_id)
        for row in find_credentials(table(spark, rows)).collect()
    ]
    assert sorted(actual) == [([0], 1), ([0], 1), ([1], 1), ([2], None)]
    assert find_credentials(table(spark, [])).count() == 0
