"""Tests for secret scanning. All credentials are fake."""

import re
from dataclasses import astuple
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_docs_df,
    prose,
)
from traceloom.llm import char_network
from traceloom.llm.calibration import fit_platt_scaling, recall_threshold
from traceloom.llm.char_network import CharNetwork, Encoded
from traceloom.llm.descent import sigmoid
from traceloom.llm.secret_scan import LEARNED_KIND, scan_secrets, train_secret_model

FINDINGS_SCHEMA = "before string, candidate string, after string, is_secret boolean"


def findings(seed, count):
    """Generate labelled findings where only the preceding key name distinguishes secrets."""
    rng, rows = Random(seed), []
    for i in range(count):
        key_name = rng.choice(["auth", "signing"] if i % 2 else ["build", "ticket"])
        value = "".join(rng.choices(ascii_letters + digits, k=rng.randint(12, 30)))
        rows.append(
            (f"{prose(rng, 6)} {key_name}: ", value, f" {prose(rng, 6)}", i % 2 == 1)
        )
    return rows


def expected_rule_findings(text):
    key_pattern = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (rf"""(?ai)({key_pattern})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": ("AKIA[A-Z0-9]+", 20),
        "hex": ("[0-9a-f]+", 24),
    }
    rule_findings = [
        (kind, *match.span(match.re.groups))
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[match.re.groups]) >= min_length
    ]
    return sorted(rule_findings, key=lambda finding: finding[1])


@pytest.fixture(scope="module")
def model(spark):
    rows = findings(0, 1_200) + [(None, None, None, False), ("a", "b", "c", None)]
    return train_secret_model(spark.createDataFrame(rows, FINDINGS_SCHEMA), recall=0.95)


def test_model_classifies_held_out_candidates_by_context(spark, model):
    rows = findings(1, 200)
    docs_df = make_docs_df(spark, ["".join(row[:3]) for row in rows])
    secrets_per_doc = collect_ordered_by_id(scan_secrets(docs_df, model), "secrets")
    expected = [
        [(LEARNED_KIND, len(prefix), len(prefix + value))] * is_secret
        for prefix, value, _, is_secret in rows
    ]
    is_correct = [
        [secret[:3] for secret in secrets] == expected_secrets
        for secrets, expected_secrets in zip(secrets_per_doc, expected)
    ]
    assert np.mean(is_correct) >= 0.97


def test_rule_findings_match_reference_regexes_on_edge_case_texts(spark, model):
    rng = Random(6)
    fragments = [
        "Token",
        "API_KEY",
        "paſſword",
        "secret",
        "=",
        " : ",
        '"',
        "\n",
        "😀",
        "AKIA",
        "abc",
    ]
    fragments += ["0123456789ab", "Z9Z9Z9Z9", " ", "\r", "token=abcde", "toKen="]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "é\n" * 50_000 + "f" * 200_000]
    docs_df = make_docs_df(spark, texts + texts).withColumn("secrets", F.lit("stale"))
    secrets_per_doc = collect_ordered_by_id(scan_secrets(docs_df, model), "secrets")
    rule_findings = [
        [secret[:3] for secret in secrets if secret.kind != LEARNED_KIND]
        for secrets in secrets_per_doc
    ]
    assert rule_findings == [expected_rule_findings(text) for text in texts + texts]
    assert scan_secrets(docs_df.limit(0), model).collect() == []


def test_assignment_finding_reports_key_and_value_offsets(spark, model):
    docs_df = make_docs_df(spark, ["😀\nmy Token = '" + "f" * 24 + "'"])
    [secrets] = collect_ordered_by_id(scan_secrets(docs_df, model), "secrets")
    assert [
        (secret.kind, secret.match_start, secret.start, secret.end)
        for secret in secrets
    ] == [
        ("assign", 5, 14, 38),
        ("hex", 14, 14, 38),
    ]


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="at least four"):
        train_secret_model(spark.createDataFrame([], FINDINGS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork(
        *(weights.astype(float) for weights in astuple(CharNetwork.initial(2, rng)))
    )
    examples = [("key=", "Zx81é"), ("", "plain words")]
    labels = np.array([True, False])

    def compute_loss():
        return np.logaddexp(
            0, network.logits(examples) * np.where(labels, -1, 1)
        ).mean()

    gradients = network.gradients(Encoded.of(examples), labels)
    for parameter, gradient in zip(network.parameters(), gradients):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=parameter.shape)
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_chunked_pooling_of_long_sequences_preserves_logits(monkeypatch):
    network = CharNetwork.initial(2, np.random.default_rng(0))
    examples = [(prose(Random(n), 9), prose(Random(-n), 30)) for n in range(5)]
    expected_logits = [network.logits([example])[0] for example in examples]
    monkeypatch.setattr(char_network, "_POSITIONS_AT_ONCE", 7)
    assert network.logits(examples) == pytest.approx(expected_logits, abs=1e-5)


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = rng.random(len(logits)) < sigmoid(0.4 * logits - 1)
    assert fit_platt_scaling(logits, labels) == pytest.approx((0.4, -1), abs=0.06)


def test_threshold_meets_target_recall_at_requested_confidence():
    samples = np.random.default_rng(0).random((2_000, 300))
    thresholds = np.array([recall_threshold(scores, 0.95, 0.9) for scores in samples])
    assert 0.9 <= np.mean(thresholds <= 0.05) <= 0.97
