"""All keys and passwords in this file are synthetic test data, mostly from a seeded generator."""

from __future__ import annotations

import random
import string

import pytest

from perkmill.llm.secret_scan import (
    SecretScanner,
    find_candidates,
    frequent_words,
    redact,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import get_executed_plan, values

WORDS = "apple river stone cloud window garden yellow summer market letter".split()
FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
SAMPLE_SECRET = "q7Zp2Lk9Xw4Rb8Nc1Vd6Hs3Jm5Tg0Fy"


def make_labeled_findings(spark, seed: int, n_rows: int):
    """Generate findings whose false positives differ from secrets only in format, context or path."""
    rng = random.Random(seed)

    def make_finding() -> tuple:
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        identifier = "".join(
            word.title() for word in rng.choices(WORDS, k=rng.randint(4, 6))
        )
        path = rng.choice(["web", "app/settings.py", None])
        prefix = f"{rng.choice(WORDS)} {rng.choice(['token = ', 'api_key: '])}"
        secret = (path, prefix, key, f" {rng.choice(WORDS)}", True)
        false_positives = [
            (path, prefix, identifier),
            (path, "checksum = ", key),
            ("tests/fixtures.py", prefix, key),
        ]
        return (
            secret
            if rng.random() < 0.4
            else (*rng.choice(false_positives), secret[3], False)
        )

    return spark.createDataFrame(
        [make_finding() for _ in range(n_rows)], FINDINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def scanner(spark):
    incomplete_df = spark.createDataFrame(
        [(None,) * 5, (None, None, None, None, False)], FINDINGS_SCHEMA
    )
    return SecretScanner.train(
        make_labeled_findings(spark, 0, 900).union(incomplete_df),
        WORDS,
        max_findings=600,
    )


def test_held_out_precision_and_recall_after_save_and_load(spark, scanner, tmp_path):
    scanner.save(spark, str(tmp_path / "scanner"))
    loaded = SecretScanner.load(spark, str(tmp_path / "scanner"))
    held_out_df = make_labeled_findings(spark, 1, 500)
    scores = values(loaded.score(held_out_df), "is_secret", "probability")
    assert scores == values(scanner.score(held_out_df), "is_secret", "probability")
    flagged_labels = [
        is_secret for is_secret, probability in scores if probability >= 0.5
    ]
    assert sum(flagged_labels) >= 0.98 * len(flagged_labels)
    assert sum(flagged_labels) >= 0.98 * sum(is_secret for is_secret, _ in scores)


def test_finds_candidates_with_start_offsets(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    expected = ["pa$$w0rd", "s3cr3t", SAMPLE_SECRET, f"{SAMPLE_SECRET}==", pem_block]
    text = (
        "😀 DB_PASSWORD='{}', db://me:{}@host Authorization: Bearer {} ({})\n{}".format(
            *expected
        )
    )
    candidates = values(
        find_candidates(documents(spark, [(1, text)])), "start", "value"
    )
    assert [value for _, value in candidates] == expected
    assert all(text.startswith(value, start) for start, value in candidates)


def test_candidates_capture_full_secret_in_uncommon_formats(spark):
    def make_key_block(key_type: str, headers: str) -> str:
        return f"-----BEGIN {key_type}-----\n{headers}\n\nbWFkZSB1cA==\n-----END {key_type}-----"

    cases = [
        ("password     =\t{}\nuser = me", "hunter22"),
        ('token := "{}"', "a1b2c3d4"),
        ('{{"passwd":"{}","user":"me"}}', "abc123,d;e'f"),
        ("pwd='{}';", 'a,b"c;d'),
        ("redis://:{}@cache:6379", "s3cr3t"),
        (
            "{}\nnext",
            make_key_block(
                "RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00"
            ),
        ),
        ("{}\nnext", make_key_block("PGP PRIVATE KEY BLOCK", "Version: 1.0")),
    ]
    docs_df = documents(
        spark,
        [(i, template.format(value)) for i, (template, value) in enumerate(cases)],
    )
    expected = [(i, value) for i, (_, value) in enumerate(cases)]
    assert values(find_candidates(docs_df), "doc_id", "value") == expected


def test_only_secrets_are_reported_and_redacted(spark, scanner):
    template = (
        f"{'😀 river ' * 20_000}token = {{}} stone checksum = {SAMPLE_SECRET} apple"
    )
    secret_rows, redacted_rows = (
        [(i, template.format(value), None, None) for i in (1, 1, None)]
        for value in (SAMPLE_SECRET, "<SECRET>")
    )
    docs_df = with_clashing_columns(documents(spark, secret_rows + EDGE_CASE_ROWS))
    findings_df = scanner.scan(docs_df)
    assert values(findings_df, "doc_id", "start", "length") == [
        (i, 160_008, 31) for i in (None, 1, 1)
    ]
    assert "Exchange" not in get_executed_plan(findings_df)
    redacted_df = redact(docs_df, findings_df)
    expected_df = documents(spark, redacted_rows + EDGE_CASE_ROWS)
    assert values(redacted_df, *expected_df.columns) == values(expected_df)
    assert_columns_preserved(redacted_df)


def test_empty_input_returns_no_findings(spark, scanner):
    assert scanner.scan(documents(spark, [])).collect() == []


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both"):
        SecretScanner.train(make_labeled_findings(spark, 0, 20).filter("is_secret"))


def test_frequent_words_uses_document_frequency(spark):
    docs_df = documents(
        spark, [(1, "rare rare rare, The cat"), (2, "the cat abc1 of"), (3, None)]
    )
    assert frequent_words(docs_df, 2) == ["cat", "the"]
