"""Test that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

import datetime as dt
import re
from ipaddress import IPv6Address

import pytest

from kerbside.llm import queries
from kerbside.llm.corpus import read_corpus
from kerbside.llm.feistel import FeistelCipher
from kerbside.llm.pseudonyms import pseudonymise, replace_pii
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_edge_case_texts, generate_text

KEY = b"a key made up for the tests"

VALUES = [
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("card", "4111\u00a01111\u202f1111 1111"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("social_security", "123-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "202\u2011555\u20110143"),
    ("phone", "+44 20 7946 0958"),
    ("ip_address", "203.0.113.42"),
    ("email", "Pat.Doe_7+x@mail2.example.com"),
    ("date", "1984-02-29"),
    ("date", "31.12.1999"),
    ("date", "07/04/2001"),
    ("date", "25/12/2001"),
]


def pseudonymise_text(text, key=KEY, **options):
    return replace_pii(text, FeistelCipher(key, **options))[0]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 156, 257])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    outputs = [
        FeistelCipher(KEY).permute(number, size, "test") for number in range(size)
    ]
    assert all(output != number for number, output in enumerate(outputs))
    inverse_cipher = FeistelCipher(KEY, reverse=True)
    assert [
        inverse_cipher.permute(output, size, "test") for output in outputs
    ] == sorted(outputs)


@pytest.mark.parametrize(("kind", "value"), VALUES)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"é, see {value}. Again:{value}!!"
    result, spans = replace_pii(text, FeistelCipher(KEY))
    first, second = (result[start : start + length] for _, start, length in spans)
    assert [span[0] for span in spans] == [kind, kind]
    assert first == second != value and shape(result) == shape(text)
    assert pseudonymise_text(text, b"another key") != result
    assert pseudonymise_text(result, reverse=True) == text


def test_replaces_adjacent_values_independently():
    values = [value for _, value in VALUES]
    for left in values:
        for right in values:
            assert (
                pseudonymise_text(f"{left} {right}")
                == f"{pseudonymise_text(left)} {pseudonymise_text(right)}"
            )


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text):
        return re.sub(r"\D", "", pseudonymise_text(text))

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert (
        get_pseudonym_digits("+1 (202) 555-0143")
        == get_pseudonym_digits("+12025550143")
        == "1" + get_pseudonym_digits("202-555-0143")
    )
    date = dt.datetime(1990, 3, 15)
    formats = [
        "%Y-%m-%d",
        "%Y-%m-%dT%H:%M",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    formats += ["%b %d, %Y", "%b. %d %Y", "%d %b %Y", "%d-%b-%Y"]
    pseudonyms = {
        dt.datetime.strptime(pseudonymise_text(date.strftime(fmt)), fmt)
        for fmt in formats
    }
    assert len(pseudonyms) == 1 and date not in pseudonyms


@pytest.mark.parametrize(
    "address", ["josé@example.com", "JÖRG.Weiß@bücher.example.org"]
)
def test_replaces_entire_accented_email_address(address):
    text = f"連絡先{address}まで"
    result, spans = replace_pii(text, FeistelCipher(KEY))
    assert spans == [("email", 3, len(address))] and result[3:6] != address[:3]
    assert pseudonymise_text(result, reverse=True) == text


@pytest.mark.parametrize(
    "written", ["15 août 1990", "15. August 1990", "15 de agosto de 1990"]
)
def test_date_pseudonyms_are_consistent_across_languages(written):
    pseudonym = dt.date.fromisoformat(pseudonymise_text("1990-08-15"))
    assert re.findall(r"\d+", pseudonymise_text(written)) == [
        str(pseudonym.day),
        str(pseudonym.year),
    ]
    # Each pseudonym is a date in the same language, so repeated application covers every month.
    months = set()
    for _ in range(200):
        previous = written
        written = pseudonymise_text(written)
        assert (
            written != previous and pseudonymise_text(written, reverse=True) == previous
        )
        months.add(re.sub(r"\d", "", written))
    assert len(months) == 12


def test_ordinal_suffix_matches_pseudonymised_day():
    def format_with_ordinal(date):
        suffixes = {} if 11 <= date.day <= 13 else {1: "st", 2: "nd", 3: "rd"}
        return f"{date:%B} {date.day}{suffixes.get(date.day % 10, 'th')}, {date.year}"

    for offset in range(200):
        date = dt.date(1990, 1, 1) + dt.timedelta(offset)
        assert pseudonymise_text(format_with_ordinal(date)) == format_with_ordinal(
            dt.date.fromisoformat(pseudonymise_text(date.isoformat()))
        )


def test_ipv6_pseudonyms_are_consistent_across_notations():
    address = IPv6Address("2001:db8:85a3::8a2e:370:7")
    notations = [address.compressed, address.exploded, address.compressed.upper()]
    pseudonyms = [pseudonymise_text(notation) for notation in notations]
    assert (
        len({address, *map(IPv6Address, pseudonyms)}) == 2
        and IPv6Address(pseudonyms[0]) != address
    )
    assert list(map(len, pseudonyms)) == list(map(len, notations))
    assert [
        pseudonymise_text(pseudonym, reverse=True) for pseudonym in pseudonyms
    ] == notations


def test_leaves_invalid_values_unchanged():
    text = (
        "4111111111111112, GB83 WEST 1234 5698 7654 32, 666-45-6789, 256.1.1.1, 1.2.3.4.5, "
        "2023-02-30, 1066-10-14, version 2.0, x4111111111111111, 3.4111111111111111, a@b, +12, "
        "Feb 30th, 2023, 2024:10:30:15, 2001::1::2, 2000::0, 30 février 2023, 31. Juni 2023"
    )
    assert replace_pii(text, FeistelCipher(KEY)) == (text, [])


def test_preserves_edge_case_rows_and_replaces_pii_at_end_of_long_text(
    spark, make_corpus, settings
):
    settings({queries.PSEUDONYM_KEY_SETTING: KEY.decode()})
    clean_rows = make_documents(make_edge_case_texts()) * 2
    long_text = generate_text(1, 50_000) + "203.0.113.42"
    tables_dir = make_corpus(
        documents=[*clean_rows, {"doc_id": None, "text": long_text}]
    )
    assert_same_rows(
        queries.pseudonymised_texts(spark, tables_dir),
        [(row["doc_id"], row["text"], 0, "") for row in clean_rows]
        + [
            (None, long_text[:-12] + pseudonymise_text("203.0.113.42"), 1, "ip_address")
        ],
    )


def test_pseudonymisation_is_reversible_on_sample_data(spark, sample_tables):
    docs_df = read_corpus(spark, sample_tables)
    pseudonymised_df = pseudonymise(docs_df, KEY)
    assert pseudonymised_df.filter("size(replaced) > 0").count() > 10
    assert_same_rows(
        pseudonymise(pseudonymised_df, KEY, reverse=True).drop("replaced"), docs_df
    )
