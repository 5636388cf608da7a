"""Tests for PII pseudonymization. All names, numbers and keys are fake."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_ordered_by_id, make_docs_df
from traceloom.llm.feistel import FeistelCipher
from traceloom.llm.pseudonyms import pseudonymize, depseudonymize

SECRET_KEY = "made-up key"
VALUES = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "192.0.2.17": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Zoë.doe7@mail.example.com": "email",
}
INVALID_PII_TEXT = (
    "1983-02-29 1492-10-12 666-12-3456 300.1.1.1 1.2.3.4.5 GB83WEST12345698765432 12345"
)


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


def passes_luhn(text):
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    return (
        sum(sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)) % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    matches_per_doc = collect_ordered_by_id(
        pseudonymize(
            make_docs_df(spark, [f"({value})." for value in VALUES]), SECRET_KEY
        ),
        "pii",
    )
    assert [[match.kind for match in matches] for matches in matches_per_doc] == [
        [kind] for kind in VALUES.values()
    ]
    return {
        value: matches[0].replacement for value, matches in zip(VALUES, matches_per_doc)
    }


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and (
            shape(pseudonym) == shape(value) or VALUES[value] == "ipv4"
        )
        if VALUES[value] in ("card", "account"):
            assert passes_luhn(pseudonym) == passes_luhn(value)
        if VALUES[value] == "iban":
            rearranged_iban = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert (
                int("".join(str(int(char, 36)) for char in rearranged_iban)) % 97 == 1
            )
    assert IPv4Address(pseudonyms["192.0.2.17"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    phones = [
        re.sub(r"\D", "", pseudonyms[phone])
        for phone in ("+1 (202) 555-0143", "202-555-0143")
    ]
    assert phones[0] == "1" + phones[1]
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.1984"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/1984"], "%m/%d/%Y").date() == expected_date
    )


def test_feistel_cipher_is_a_key_dependent_permutation(spark):
    digits_df = spark.range(210).selectExpr(
        "array(id % 7, id div 7 % 10, id div 70) AS digits"
    )
    encrypted_columns = [
        FeistelCipher(key)(F.col("digits"), F.lit([7, 10, 3]), "test")
        for key in (SECRET_KEY, "other")
    ]
    plaintexts, ciphertexts, other_ciphertexts = zip(
        *collect_sorted_rows(
            digits_df.select("digits", *encrypted_columns).toDF("a", "b", "c")
        )
    )
    assert (
        sorted(ciphertexts) == sorted(other_ciphertexts) == list(plaintexts)
        and len({plaintexts, ciphertexts, other_ciphertexts}) == 3
    )


def test_depseudonymize_restores_original_texts(spark):
    rng = Random(5)

    def perturb_digits(value):
        return re.sub(
            "[0-9]", lambda match: rng.choice(match[0] * 9 + "0123456789"), value
        )

    texts = [
        ", ".join(perturb_digits(value) for value in rng.choices([*VALUES], k=9))
        for _ in range(100)
    ]
    texts += [*EDGE_CASE_TEXTS, INVALID_PII_TEXT, "word " * 50_000 + "192.0.2.1"]
    pseudonymized_texts = collect_ordered_by_id(
        pseudonymize(make_docs_df(spark, texts), SECRET_KEY), "text"
    )
    assert pseudonymized_texts[100:-1] == texts[100:-1] and not pseudonymized_texts[
        -1
    ].endswith("192.0.2.1")
    assert (
        collect_ordered_by_id(
            depseudonymize(make_docs_df(spark, pseudonymized_texts), SECRET_KEY), "text"
        )
        == texts
    )


def test_handles_pii_kind_filter_duplicate_rows_and_column_name_collisions(
    spark, pseudonyms
):
    docs_df = make_docs_df(spark, ["1984-02-29 192.0.2.17"])
    docs_df = docs_df.union(docs_df).withColumns(
        {name: F.lit(1) for name in ("row", "new_text", "pii")}
    )
    pseudonym = pseudonyms["192.0.2.17"]
    expected = (0, f"1984-02-29 {pseudonym}", 1, 1, (("ipv4", pseudonym),))
    assert (
        collect_sorted_rows(pseudonymize(docs_df, SECRET_KEY, ["ipv4"]))
        == [expected] * 2
    )
    with pytest.raises(ValueError):
        pseudonymize(docs_df, "")
