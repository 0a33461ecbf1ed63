"""PII formats, with their patterns, validation and format-preserving pseudonymisation.

Each format's function returns the pseudonym for a match, or None if the match is not a valid value.
It permutes the underlying value regardless of formatting, then restores the original separators.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from ipaddress import AddressValueError, IPv6Address
from string import ascii_lowercase, digits
from typing import NamedTuple

from kerbside.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH = rf"(?:{'|'.join(_MONTHS)}|(?:{'|'.join(_SHORT_MONTHS)})\.?)"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
# English ordinal suffixes for days of the month that do not take "th".
_ORDINALS = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# French, German and Spanish month names, with the separators before and after the month.
_OTHER_MONTHS = (
    (
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        " ",
        " ",
    ),
    (
        "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
        ". ",
        " ",
    ),
    (
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
        " de ",
        " de ",
    ),
)
# The non-ASCII Latin-1 letters, and the lowercase ones that have an uppercase form in Latin-1.
_ACCENTED = "À-ÖØ-öø-ÿ"
_ACCENTED_LOWERCASE = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_CLASS_OF = {
    character: characters
    for characters in (digits, ascii_lowercase, _ACCENTED_LOWERCASE, "ßÿ")
    for character in characters
}
_WORD = rf"\w{_ACCENTED}"
_EMAIL_PATTERN = (
    rf"(?<![{_WORD}%+-])[{_WORD}%+-][{_WORD}.%+-]{{0,63}}"
    rf"@(?:(?!_)[{_WORD}][{_WORD}-]{{0,62}}\.){{1,8}}[A-Za-z]{{2,}}"
)
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEXTETS = {width: range(16 ** (width - 1), 16**width) for width in range(1, 5)}
# Valid area, group and serial number ranges for US Social Security numbers.
_SSN_RANGES = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))


class PiiFormat(NamedTuple):
    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[str, FeistelCipher], str | None]


def _pseudonymise_email(text: str, cipher: FeistelCipher) -> str:
    """Permute the local part and domain separately, so a domain always maps to one pseudonym."""
    local_part, domain = text.lower().split("@")
    domain, tld = domain.rsplit(".", 1)
    return _replace_alphanumerics(
        text,
        _permute_characters(local_part, cipher, "name")
        + _permute_characters(domain, cipher, "host")
        + tld,
    )


def _pseudonymise_card(text: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""
    number = _extract_alphanumerics(text)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_characters(number[1:-1], cipher, f"card {number[0]}")
    return _replace_alphanumerics(text, payload + _luhn_check_digit(payload))


def _pseudonymise_iban(text: str, cipher: FeistelCipher) -> str | None:
    country = text[:2].lower()
    check_digits = text[2:4]
    account = _extract_alphanumerics(text[4:]).lower()
    if len(account) < 11 or _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(account, cipher, f"iban {country}")
    return _replace_alphanumerics(
        text, country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(text: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in text.split("-")]
    if any(part not in valid_range for part, valid_range in zip(parts, _SSN_RANGES)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_choices(parts, _SSN_RANGES, "ssn")
    )


def _pseudonymise_phone(text: str, cipher: FeistelCipher) -> str:
    """Permute at most the last ten digits, so results match with or without a country code."""
    number = _extract_alphanumerics(text)
    prefix_length = max(len(number) - 10, text.startswith("+"))
    return _replace_alphanumerics(
        text,
        number[:prefix_length]
        + _permute_characters(number[prefix_length:], cipher, "phone"),
    )


def _pseudonymise_ipv4(text: str, cipher: FeistelCipher) -> str | None:
    parts = text.split(".")
    octets = [int(part) for part in parts]
    choices = [_OCTETS[len(part)] for part in parts]
    if any(octet not in valid_range for octet, valid_range in zip(octets, choices)):
        return None
    return ".".join(map(str, cipher.permute_choices(octets, choices, "ip")))


def _pseudonymise_ipv6(text: str, cipher: FeistelCipher) -> str | None:
    """Permute all groups except the first (the range prefix) and zeros, which may be omitted."""
    try:
        IPv6Address(text)
    except AddressValueError:
        return None
    groups = text.split(":")
    indices = [i for i, group in enumerate(groups) if i and group.strip("0")]
    values = [int(groups[i], 16) for i in indices]
    choices = [_HEXTETS[len(f"{value:x}")] for value in values]
    for i, value in zip(indices, cipher.permute_choices(values, choices, "ipv6")):
        groups[i] = f"{value:0{len(groups[i])}{'X' if text.isupper() else 'x'}}"
    return ":".join(groups) if indices else None


def _pseudonymise_date(text: str, cipher: FeistelCipher) -> str | None:
    """Permute a date, preserving its format.

    Slash-separated dates are parsed month-first unless the first field cannot be a month. Day-first
    ones get a pseudonym whose day is also above 12, so that it parses the same way.
    """
    fields = re.findall(r"\w+", text)
    if fields[0].isdigit() and len(fields[0]) == 4:
        order = "ymd"
    elif fields[0].isalpha() or "/" in text and int(fields[0]) <= 12:
        order = "mdy"
    else:
        order = "dmy"
    year, month, day = (fields[order.index(part)] for part in "ymd")
    day, is_ordinal = day.rstrip(ascii_lowercase), not day.isdigit()
    month_number = _SHORT_MONTHS.index(month[:3]) + 1 if month.isalpha() else int(month)
    min_day = 13 if "/" in text and order == "dmy" else 1
    if not (value := _permute_date(int(year), month_number, int(day), cipher, min_day)):
        return None

    width = 2 if len(month) == len(day) == 2 or day.startswith("0") else 1
    names = _MONTHS if month in _MONTHS and "-" not in text else _SHORT_MONTHS
    month = names[value.month - 1] if month.isalpha() else f"{value.month:0{width}}"
    suffix = _ORDINALS.get(value.day, "th") if is_ordinal else ""
    formatted = {"y": str(value.year), "m": month, "d": f"{value.day:0{width}}{suffix}"}
    parts = iter(order)
    return re.sub(r"\w+", lambda _: formatted[next(parts)], text)


def _build_month_name_format(months: str, sep_before: str, sep_after: str) -> PiiFormat:
    """Build a day-month-year format from month names and the separators around the month."""
    names = months.split()
    pattern = _compile_with_boundaries(
        rf"(\d\d?){re.escape(sep_before)}({'|'.join(names)}){sep_after}(\d{{4}})"
    )

    def pseudonymise(text: str, cipher: FeistelCipher) -> str | None:
        day, month, year = pattern.fullmatch(text).groups()
        if not (
            value := _permute_date(int(year), names.index(month) + 1, int(day), cipher)
        ):
            return None
        width = 2 if day.startswith("0") else 1
        return f"{value.day:0{width}}{sep_before}{names[value.month - 1]}{sep_after}{value.year}"

    return PiiFormat("date", pattern, pseudonymise)


def _permute_date(
    year: int, month: int, day: int, cipher: FeistelCipher, min_day: int = 1
) -> date | None:
    """Permute a date, cycle-walking until the day of the month is at least ``min_day``.

    Return None if the date is invalid or out of range.
    """
    try:
        value = date(year, month, day)
    except ValueError:
        return None
    if not FIRST_DAY <= value <= LAST_DAY:
        return None
    num_days = (LAST_DAY - FIRST_DAY).days + 1
    while True:
        value = FIRST_DAY + timedelta(
            cipher.permute((value - FIRST_DAY).days, num_days, "date")
        )
        if value.day >= min_day:
            return value


def _extract_alphanumerics(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _permute_characters(text: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute the digits and lowercase letters of a text, preserving each character's class."""
    characters = _extract_alphanumerics(text)
    choices = [_CLASS_OF[character] for character in characters]
    return "".join(cipher.permute_choices(characters, choices, tweak))


def _replace_alphanumerics(text: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits of a text, preserving its case and separators."""
    replacements = iter(characters)
    return re.sub(
        r"[^\W_]",
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        text,
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in account + country + "00")
    )
    return f"{98 - number % 97:02}"


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile a pattern so that it cannot match inside a word or a longer dotted number."""
    return re.compile(
        rf"(?<![^\W_])(?<!\d\.)(?:{pattern})(?!\.\d)(?:(?![^\W_])|(?=T\d))", re.ASCII
    )


# When matches overlap, the format listed first takes precedence.
FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN, re.ASCII), _pseudonymise_email),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(
            r"(?i:(?:[23][\da-f]{3}|fe80)(?:::?[\da-f]{1,4}){1,7})"
        ),
        _pseudonymise_ipv6,
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        # One in ten numbers passes the Luhn check, so a match must not start inside another number.
        _compile_with_boundaries(
            r"\d{13,19}|(?<!\d[-/])\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _pseudonymise_card,
    ),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymise_ipv4,
    ),
    PiiFormat(
        "social_security",
        _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"),
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(
            r"\d{4}([-/])\d\d\1\d\d|\d\d?([./-])\d\d?\2\d{4}"
            rf"|(?:{_MONTH} {_DAY},? |{_DAY} {_MONTH},? |\d\d?-{_MONTH}-)\d{{4}}"
        ),
        _pseudonymise_date,
    ),
    *(_build_month_name_format(*language) for language in _OTHER_MONTHS),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        ),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[1-9](?:[ .()-]{0,2}\d){7,14}"),
        _pseudonymise_phone,
    ),
)
