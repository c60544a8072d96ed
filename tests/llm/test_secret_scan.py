"""Tests for secret scanning, checked against Python's re module. All credentials are synthetic test data."""

import random
import re

import pytest

from tests.llm.support import DOCS_SCHEMA
from tests.support import assert_rows_equal, get_physical_plan
from tierwise.llm.secret_scan import OwnershipConfig, find_secrets, redact_secrets

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
ASSIGNMENT_RE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def reference_base_findings(text):
    findings = [
        ("assign", *match.span())
        for match in ASSIGNMENT_RE.finditer(text)
        if len(match[2]) >= 6
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    return findings + [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]


def test_offsets_are_code_points_and_short_matches_consume_input(table):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "ZZZZ9999", "0123456789ab"]
    rng = random.Random(8)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=60)), "a") for doc_id in range(400)
    ]
    rows += [
        (400, "token=token: abcdefgh", "a"),
        (401, "é token=abcdef " * 20_000, "a"),
    ]
    expected = [
        (doc_id, *finding)
        for doc_id, text, _ in rows
        for finding in reference_base_findings(text)
    ]
    assert {finding[1] for finding in expected} == {"assign", "access", "hex"}
    assert_rows_equal(
        find_secrets(table(SOURCED_DOCS_SCHEMA, rows)).select(
            "doc_id", "kind", "start", "end"
        ),
        expected,
    )


def test_verdict_depends_on_owner_and_repository_counts(table):
    def make_vendor_token(letter):
        return "ghp_" + letter * 30

    rows = [
        (f"guide {n}: token=Tutorial123 {make_vendor_token('T')}", f"owner{n % 6}")
        for n in range(300)
    ]
    rows += [(f"file {n}: token=OneOwner123", None) for n in range(40)]
    rows += [("mirrored: token=OneFile123", f"owner{n}") for n in range(12)]
    rows += [
        (f"{n} secret: 'TwoTeams123' {make_vendor_token('Q')}", f"owner{n}")
        for n in range(2)
    ] + [("passwd=changeme", "a")]
    findings_df = find_secrets(
        table(SOURCED_DOCS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    assert_rows_equal(
        findings_df.groupBy(
            "kind", "verdict", "is_live", "n_owners", "n_repositories"
        ).count(),
        [
            ("assign", "example", False, 6, 300, 300),
            ("assign", "owned", True, 1, 40, 40),
            ("assign", "owned", True, 12, 1, 12),
            ("assign", "shared", True, 2, 2, 2),
            ("vendor", "shared", True, 2, 2, 2),
            ("assign", "placeholder", False, 1, 1, 1),
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_redacts_live_secrets_in_edge_case_rows_without_python_udfs(
    table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tierwise.llm.secret_scan.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("tierwise.llm.secret_scan.materialize", lambda df: df)
    pem_template = "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END"
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, f'😀 Token = "{"9f" * 20}" end', '😀 Token = "<SECRET>" end'),
        (3, f'😀 Token = "{"9f" * 20}" end', '😀 Token = "<SECRET>" end'),
        (3, "same id, no secret", "same id, no secret"),
        (None, "AKIA" + "Q7" * 8, "<SECRET>"),
        (
            4,
            "db://me:hunter22@host, Bearer " + "Zq" * 12,
            "db://me:<SECRET>@host, Bearer <SECRET>",
        ),
        (5, pem_template.format("Zq+/\n" * 12 + "=="), pem_template.format("<SECRET>")),
        (
            6,
            f"eyJ{'h' * 9}.{'p' * 9}.{'s' * 20} api_key=your_key_here",
            "<SECRET> api_key=your_key_here",
        ),
        (
            7,
            "password=Zq81Lm!x#9tail and secret: 'a&b-7Q'",
            "password=<SECRET> and secret: '<SECRET>'",
        ),
        (
            8,
            "password=Sample9Xq81LmZ token=horse.staple",
            "password=<SECRET> token=<SECRET>",
        ),
        (9, f"the hash key is {'3e' * 20}", "the hash key is <SECRET>"),
        (
            10,
            *[
                f"commit {'7c' * 20}\ntoken = tokenizer.next_token\npassword=${{DB_PASSWORD}}"
            ]
            * 2,
        ),
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, spans string, text_key int",
        [(doc_id, text, "team", None) for doc_id, text, _ in cases],
    )
    redacted_df = redact_secrets(
        docs_df, OwnershipConfig(owner="spans", repository="doc_id")
    )
    assert_rows_equal(
        redacted_df, [(doc_id, text, "team", None) for doc_id, _, text in cases]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(redacted_df))


def test_redacts_secrets_at_any_offset_in_long_texts(table):
    rng = random.Random(3)
    texts = [
        "".join(
            "😀\né" * rng.randrange(1, 900) + f"{rng.getrandbits(128):032x}"
            for _ in range(40)
        )
    ]
    texts += [
        "é" * prefix_len + "9f" * 16 + "é" * suffix_len
        for prefix_len in (992, 1023, 1024)
        for suffix_len in (0, 1024)
    ]
    texts += [" é ".join(f"{rng.getrandbits(128):032x}" for _ in range(60_000))]
    redacted_df = redact_secrets(
        table(
            SOURCED_DOCS_SCHEMA,
            [(doc_id, text, "a") for doc_id, text in enumerate(texts)],
        )
    )
    assert_rows_equal(
        redacted_df,
        [
            (doc_id, re.sub("[0-9a-f]{32}", "<SECRET>", text), "a")
            for doc_id, text in enumerate(texts)
        ],
    )


def test_empty_input_returns_no_rows(table):
    assert redact_secrets(table(SOURCED_DOCS_SCHEMA, [])).collect() == []
