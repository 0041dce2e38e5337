"""Tests for format-preserving pseudonymisation. All PII and secrets here are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, lit

from loadloom.llm import queries
from loadloom.llm.feistel import FeistelCipher
from loadloom.llm.pii import pseudonymise
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text, table, with_conflicting_columns

SECRET = "made-up secret"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "123-45-6789": "social_security",
    "192.0.2.17": "ip_address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "Zoë.Doe+7@mail.example.com": "email",
    'token = "0123456789abcdef0123': "secret",
}


def run_pii_replacement(
    spark, texts: list, secret: str = SECRET, inverse: bool = False
) -> list:
    result = pseudonymise(
        table(spark, enumerate(texts)).repartition(2), secret, inverse
    )
    return sorted(result.collect())


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def test_feistel_cipher_is_an_invertible_permutation(spark):
    digits = spark.range(210).selectExpr(
        "array(id % 7, id DIV 7 % 10, id DIV 70) AS digits"
    )
    radixes, tweak = lit([7, 10, 3]), lit("any")
    encrypted = FeistelCipher(SECRET).numbers(col("digits"), radixes, tweak)
    decrypted = FeistelCipher(SECRET, inverse=True).numbers(encrypted, radixes, tweak)
    original, permuted, restored = zip(
        *digits.select("digits", encrypted, decrypted).collect()
    )
    assert original == restored != permuted and sorted(permuted) == sorted(original)


def test_pseudonyms_are_format_preserving_valid_and_reversible(spark):
    texts = [f"See {value}, or {value}." for value in PII_TYPE_BY_VALUE]
    rows = run_pii_replacement(spark, texts)
    for row, text, (value, pii_type) in zip(rows, texts, PII_TYPE_BY_VALUE.items()):
        assert [pseudonym.kind for pseudonym in row.pseudonyms] == [
            pii_type,
            pii_type,
        ], value
        assert value not in row.text and shape(row.text) == shape(text)
        assert row.text == "See {0}, or {0}.".format(row.pseudonyms[0].value)
    # Only valid values are replaced, so a successful round trip proves the pseudonyms are valid.
    assert [
        row.text
        for row in run_pii_replacement(spark, [r.text for r in rows], inverse=True)
    ] == texts
    assert all(
        a.text != b.text
        for a, b in zip(rows, run_pii_replacement(spark, texts, "another"))
    )

    pseudonyms = {
        value: row.pseudonyms[0].value for value, row in zip(PII_TYPE_BY_VALUE, rows)
    }
    digits = {
        value: re.sub(r"\D", "", pseudonym) for value, pseudonym in pseudonyms.items()
    }
    card = digits["4111111111111111"]
    assert card == digits["4111 1111 1111 1111"]
    assert (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    assert digits["+1 (202) 555-0143"] == "1" + digits["202-555-0143"]
    day = datetime.strptime(pseudonyms["1984-02-29"], "%Y-%m-%d")
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_date_pseudonyms_do_not_collide(spark):
    days = [date(1900, 1, 1) + timedelta(61 * step) for step in range(1198)] + [
        date(2099, 12, 31)
    ]
    texts = sorted(
        {day.strftime(fmt) for day in days for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    )
    rows = run_pii_replacement(spark, texts)
    assert all(len(row.pseudonyms) == 1 for row in rows)
    assert len({row.text for row in rows}) == len(texts)


def test_invalid_values_are_not_replaced(spark):
    texts = [
        *(
            "4111111111111112",
            "GB83WEST12345698765432",
            "666-45-6789",
            "123-00-6789",
            "2023-02-29",
        ),
        *(
            "13/13/2000",
            "256.1.1.1",
            "1.2.3.4.5",
            "x4111111111111111",
            "version 2.0",
            "a@b",
            "",
            None,
        ),
    ]
    assert [
        (row.text, row.pseudonyms) for row in run_pii_replacement(spark, texts)
    ] == [(t, []) for t in texts]


def test_handles_long_texts_duplicate_rows_and_extra_columns(spark):
    long_text = f"{generate_text(5, 100_000)} {'7' * 50_000} {'a.' * 50_000} 192.0.2.17"
    docs = with_conflicting_columns(
        table(spark, [(1, long_text), (1, long_text), (None, long_text)]).repartition(2)
    )
    result = pseudonymise(docs.withColumn("pseudonyms", lit(1)), SECRET)
    assert result.columns == [*docs.columns, "pseudonyms"]
    texts = [row.text for row in result.collect()]
    assert (
        texts == [texts[0]] * 3
        and texts[0] != long_text
        and texts[0][:-10] == long_text[:-10]
    )
    assert run_pii_replacement(spark, []) == []


def test_query_replaces_all_emails_without_python_udfs(spark, data_dir):
    result = queries.pseudonymised_documents(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    original_texts = dict(
        to_sorted_tuples(queries.read(spark, data_dir, "documents"), "doc_id", "text")
    )
    rows = result.collect()
    assert any(row.n_pseudonyms for row in rows)
    for row in rows:
        assert (row.text == original_texts[row.doc_id]) == (row.n_pseudonyms == 0)
        assert not any(
            email in row.text
            for email in re.findall(r"\S+@\S+", original_texts[row.doc_id])
        )
