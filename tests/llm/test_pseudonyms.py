"""All PII and credentials in these tests are synthetic or published test values."""

import re
from datetime import date, datetime, timedelta

import pytest

from tallyspan.llm import queries
from tallyspan.llm.pseudonyms import pseudonymize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    load_texts_by_id,
    with_extra_columns,
)
from tests.support import data_dir, physical_plan, rows

VALID_PII = {
    "Ann.Lee+7@mail.example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "078-05-1120": "social_security",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "192.0.2.45": "ip_address",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
}
INVALID_PII = "4111111111111112, 666-12-3456, 2023-02-29, 1899-12-31, 300.1.2.3, 1.2.3.4.5, DE00370400440532013000, x@y"


def pseudonymize_texts(spark, texts, secret="test"):
    return [
        row[1]
        for row in rows(pseudonymize(documents(spark, texts), secret), "doc_id", "text")
    ]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(extract_digits(number)))
        )
        % 10
        == 0
    )


def test_pseudonyms_preserve_format_validity_and_referential_integrity(spark):
    result = pseudonymize(
        documents(spark, [f"see {value}, or ({value})." for value in VALID_PII]), "test"
    )
    pseudonyms = {}
    for (_, text, kinds), (value, kind) in zip(
        rows(result, "doc_id", "text", "pii_kinds"), VALID_PII.items()
    ):
        pseudonyms[value] = text[4 : 4 + len(value)]
        assert (
            text == f"see {pseudonyms[value]}, or ({pseudonyms[value]})."
            and kinds == [kind, kind]
        )
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)

    assert all(
        passes_luhn(pseudonyms[value])
        for value, kind in VALID_PII.items()
        if kind == "card"
    )
    for iban in (
        pseudonyms[value].replace(" ", "")
        for value, kind in VALID_PII.items()
        if kind == "iban"
    ):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "02/29/2024": "%m/%d/%Y",
        "29.02.2024": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )
    assert not set(pseudonymize_texts(spark, VALID_PII, "another secret")) & set(
        pseudonyms.values()
    )
    assert "Python" not in physical_plan(result) and "Exchange" not in physical_plan(
        result
    )


def test_dates_are_permuted_within_supported_range(spark):
    dates = [str(date(1900, 1, 1) + timedelta(offset)) for offset in range(73_049)]
    pseudonyms = " ".join(
        pseudonymize_texts(
            spark,
            [" ".join(dates[i : i + 20_000]) for i in range(0, len(dates), 20_000)],
        )
    ).split()
    assert sorted(pseudonyms) == dates and dates[-1] == "2099-12-31"
    assert sum(map(str.__eq__, pseudonyms, dates)) < 10


def test_ip_and_ssn_pseudonyms_are_unique_and_valid(spark):
    ips = [
        f"{a}.{b}.{c}.1"
        for a in range(100, 256, 5)
        for b in range(10)
        for c in range(10)
    ]
    ssns = [f"{area:03}-01-0001" for area in range(1, 900) if area != 666]
    ip_pseudonyms, ssn_pseudonyms = (
        text.split()
        for text in pseudonymize_texts(spark, [" ".join(ips), " ".join(ssns)])
    )
    assert len(set(ip_pseudonyms)) == len(ips) and len(set(ssn_pseudonyms)) == len(ssns)
    assert all(100 <= int(ip[:3]) <= 255 for ip in ip_pseudonyms)
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in ssn_pseudonyms
    )


def test_hex_strings_are_replaced_only_when_labeled_as_secrets(spark):
    token = "0123456789abcdef" * 2
    secret, checksum = pseudonymize_texts(
        spark, [f'API_TOKEN = "{token}"', f"checksum {token}"]
    )
    assert (
        re.fullmatch('API_TOKEN = "[0-9a-f]{32}"', secret)
        and token not in secret
        and token in checksum
    )


def test_non_pii_text_is_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        INVALID_PII,
        make_random_text(100_000, 1),
        "1" * 100_000 + "@" + "a." * 50_000,
    ]
    assert pseudonymize_texts(spark, texts) == texts
    assert pseudonymize_texts(spark, []) == []


def test_replaces_only_selected_pii_kinds_and_preserves_columns(spark):
    docs = with_extra_columns(
        documents(spark, ["192.0.2.45 on 2024-02-29T10:00"]), "pii_kinds"
    )
    result = pseudonymize(docs, "test", ["date"])
    ((text, kinds),) = rows(result, "text", "pii_kinds")
    assert (
        text.startswith("192.0.2.45 on ")
        and kinds == ["date"]
        and result.columns == docs.columns
    )
    with pytest.raises(ValueError):
        pseudonymize(docs, "test", ["date", "passport"])


def test_pseudonymized_documents_query(spark):
    pii_pattern = re.compile(
        r"\b\d{16}\b|[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\b[0-9a-f]{40}\b"
    )
    texts = load_texts_by_id("sf0.01")
    total_replaced = 0
    for doc_id, text, n_replaced in rows(
        queries.pseudonymized_documents(spark, data_dir("sf0.01"))
    ):
        candidates = pii_pattern.findall(texts[doc_id])
        invalid_cards = [
            value
            for value in candidates
            if value.isdigit() and (value[0] == "0" or not passes_luhn(value))
        ]
        pii_values = [value for value in candidates if value not in invalid_cards]
        assert all(value in text for value in invalid_cards)
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", texts[doc_id])
        total_replaced += n_replaced
    assert total_replaced > 50
