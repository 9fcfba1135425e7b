"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import re

import pytest
from pyspark.sql.functions import avg, col, concat, inline, lit

from tabsieve.llm import plans
from tabsieve.llm.secret_examples import generate_synthetic_findings
from tabsieve.llm.secret_scan import SecretForest
from tests.helpers import get_physical_plan, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_sentinel_columns_unchanged,
    column,
    make_documents_df,
    numbered,
    prose,
    add_sentinel_columns,
)

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "q7Zr2LmX9vKd4TnB8wYc1HsF6gJp3RaE5uNo"

# Maps each line template to the secret that fills its placeholder.
SECRETS = {
    'kato token = "{}" kato': HEX_TOKEN,
    "export AWS_SECRET_ACCESS_KEY={}": ALPHANUMERIC_TOKEN + "/+Qz",
    "use {} to log in": "ghp_" + ALPHANUMERIC_TOKEN,
    "the id is {}.": "AKIA" + ALPHANUMERIC_TOKEN[:16].upper(),
    '"password": "{}",': "Tr0ub4dor&3x",
    "postgres://app:{}@db.example.org/main": "s3cr3tPw9x",
    "Authorization: Bearer {}": ALPHANUMERIC_TOKEN,
    "key file:\n{}\nend": f"-----BEGIN RSA PRIVATE KEY-----\n{ALPHANUMERIC_TOKEN * 2}\nQz==\n-----END RSA PRIVATE KEY-----",
}
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_TOKEN}",
    f'sha256: "{HEX_TOKEN}"',
    'api_key = "YOUR_API_KEY_HERE"',
    "password = os.environ[name]",
    "token: xxxxxxxxxxxxxxxxxxxxxxxx",
    "a Donaudampfschifffahrtsgesellschaft and an AbstractSingletonProxyFactoryBean",
    "order 4821907365120947 of 123e4567-e89b-12d3-a456-426614174000",
    "see https://example.org/docs/getting-started/installation",
]


@pytest.fixture(scope="module")
def forest(spark):
    return SecretForest.fit(generate_synthetic_findings(spark))


def test_redact_masks_only_secrets(spark, forest):
    texts = (
        [template.format(secret) for template, secret in SECRETS.items()]
        + NON_SECRET_TEXTS
        + EDGE_CASE_TEXTS
    )
    expected = (
        [template.format("[SECRET]") for template in SECRETS]
        + NON_SECRET_TEXTS
        + EDGE_CASE_TEXTS
    )
    docs_df = add_sentinel_columns(
        numbered(spark, texts * 2), "doc found gaps matches features i"
    )
    redacted_df = forest.redact(docs_df)
    assert (redacted_df.columns, column(redacted_df, "text")) == (
        docs_df.columns,
        expected * 2,
    )
    assert_sentinel_columns_unchanged(redacted_df, "doc found gaps matches features i")


def test_scan_reports_correct_offsets_in_long_text(spark, forest):
    text = "".join(
        f'é😀 {prose(n % 300, n)} token="{HEX_TOKEN}" commit {HEX_TOKEN}\n'
        for n in range(1000)
    )
    (findings,) = column(
        forest.scan(make_documents_df(spark, [(None, text, None, None)])), "findings"
    )
    assert all(
        text.startswith(finding.candidate, finding.start) for finding in findings
    )
    assert [finding.start for finding in findings if finding.score >= 0.5] == [
        match.end() for match in re.finditer('n="', text)
    ]


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    held_out_df = generate_synthetic_findings(spark, lines=1500, first_line=10**6)
    docs_df = held_out_df.withColumn("text", concat("before", "candidate", "after"))
    predictions_df = forest.redact(docs_df, "path").selectExpr(
        "is_secret", "contains(text, '[SECRET]') AS masked", "candidate"
    )
    predictions_df = predictions_df.where("candidate <> 'aws_secret_access_key'")
    redaction_rates = dict(
        predictions_df.groupBy("is_secret")
        .agg(avg(col("masked").cast("int")))
        .collect()
    )
    assert redaction_rates[True] > 0.96 and redaction_rates[False] < 0.04


def test_forest_learns_custom_rule_from_labelled_findings(spark, forest):
    paths = ["tests/data.py", "src/app.py"]
    docs_df = make_documents_df(
        spark,
        [(n, f"token = {HEX_TOKEN[n % 9 :]}", None, paths[n % 2]) for n in range(90)],
    )
    findings_df = forest.scan(docs_df).select(inline("findings"))
    custom_forest = SecretForest.fit(
        findings_df.withColumn("is_secret", col("path") == paths[1]),
        trees=1,
        max_findings=60,
    )
    assert [
        finding.score for (finding,) in column(custom_forest.scan(docs_df), "findings")
    ] == [0, 1] * 45

    for label, score in {None: 1, True: 1, False: 0}.items():
        single_class_forest = SecretForest.fit(
            findings_df.withColumn("is_secret", lit(label).cast("boolean"))
        )
        assert {
            finding.score
            for (finding,) in column(single_class_forest.scan(docs_df), "findings")
        } == {score}


def test_secret_findings_plan_detects_tokens_without_python_udfs_or_shuffle(
    spark, medium_dir, stored_plans
):
    findings_df = plans.secret_findings(spark, medium_dir)
    expected = {
        doc["doc_id"]: [
            (match.start(1), 40)
            for match in re.finditer(r'(?i)token = "(\w{40})"', doc["text"])
        ]
        for doc in read_table_rows(medium_dir, "documents")
    }
    assert {
        row.doc_id: [secret[:2] for secret in row.secrets]
        for row in findings_df.collect()
    } == expected
    assert any(expected.values()) and "Exchange" not in get_physical_plan(findings_df)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([get_physical_plan(findings_df), *stored_plans])
    )
