"""Replaces personal data by pseudonyms of the same format.

Card, account, social security and phone numbers, dates, IP addresses and e-mail names are validated,
read as a number within all values of their format, and permuted there by a keyed
Feistel network.  Equal values get equal pseudonyms in every document, different ones
different pseudonyms, and the key's holder can reverse them.
"""

from __future__ import annotations

import calendar
import re
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address

from pyspark.sql import DataFrame

from loadstar.llm.text_rows import add_columns

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
MONTHS = list(calendar.month_name)
#: What may be personal, by kind; matches are validated before they are replaced.
PERSONAL = re.compile(
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]*(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))"
    r"|(?P<iban>(?<![\w-])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?)(?![\w-]))"
    r"|(?P<ipv6>(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:|::)[0-9A-Fa-f:]{3,}[0-9A-Fa-f](?![\w:]))"
    r"|(?P<ip>(?<![\w.])(?<![Vv]ersion )\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"
    r"|(?P<ssn>(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<written>(?<!\w)(?:" + "|".join(MONTHS[1:]) + r") \d{1,2}, \d{4}(?!\w))"
    r"|(?P<phone>(?<![\w+])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    r"|(?:\+|00(?=[1-9]))\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3})(?!\d)"
    r"|(?<![\w+./-])(?:(?:1[ .-])?(?:\([2-9]\d{2}\)[ .-]?|[2-9]\d{2}[ .-])\d{3}[ .-]\d{4}"
    r"|0[1-9]\d{1,3}[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,4}))(?![\w-]))"
    r"|(?P<date>(?<![\w.-])(?:\d{4}-\d{2}-\d{2}(?=T\d{2}|(?![\w-]))|\d{1,2}(?P<mark>[./])\d{1,2}(?P=mark)\d{4}(?![\w-])))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))", re.ASCII)
#: A phone number of ten digits or more before a year.
BEFORE_YEAR = re.compile(r"((?:[^0-9]*[0-9]){10,}) (?:19|20)[0-9]{2}")
#: Groups of digits as on cards.
CARD_GROUPS = re.compile(r"[0-9]{4,}(?:[ -][0-9]{3,})*")
HINT = re.compile(r"@|[0-9].?[0-9]|[0-9A-Fa-f]:[0-9A-Fa-f:]|::")


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0 .. ``size`` - 1.

    A balanced Feistel network permutes the next even number of bits; results
    outside the range are permuted again until they fall inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for number in range(ROUNDS):
            mixed = b"".join(blake2b(right.to_bytes(width, "big") + bytes([number, block]) + size.to_bytes(
                (size.bit_length() + 7) // 8, "big"), key=key).digest() for block in range((width + 63) // 64))
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The Luhn digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def with_digits(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    given = iter(digits)
    return re.sub("[0-9]", lambda _: next(given), pattern)


def other_digits(digits: str, key: bytes) -> str:
    """A digit string permuted among those of its length."""
    return str(permute(int(digits), 10 ** len(digits), key)).zfill(len(digits))


def card(found: str, key: bytes) -> str | None:
    """Another card number with a valid check digit; None for numbers without one."""
    digits = re.sub("[^0-9]", "", found)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    other = other_digits(digits[:-1], key)
    return with_digits(found, other + check_digit(other))


def phone(found: str, key: bytes) -> str | None:
    """Another number in the same country; None outside 7 to 14 digits after its code.

    Numbers without a country code change as those with one do, so that both stay linked.
    """
    country, rest = re.match(r"((?:\+|00)\d{1,3}?(?=[ .(-]|\d{7})|[01]|)(.*)", found, re.DOTALL).groups()
    digits = re.sub("[^0-9]", "", rest)
    return country + with_digits(rest, other_digits(digits, key)) if 7 <= len(digits) <= 14 else None


def day(found: str, key: bytes) -> str | None:
    """Another date of 1900 to 2099 as written; None for no such date.

    Dates with slashes are read month first, or day first if only that is a date.
    """
    order = "ymd" if "-" in found else "dmy" if "." in found else "mdy"
    numbers = re.findall("[0-9]+", found)
    width = min(map(len, numbers))
    for fields in (order, "dmy") if order == "mdy" else (order,):
        parts = dict(zip(fields, map(int, numbers)))
        try:
            given = date(parts["y"], parts["m"], parts["d"])
        except ValueError:
            continue
        if FIRST_DAY <= given <= LAST_DAY:
            other = FIRST_DAY + timedelta(permute((given - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key))
            written = {"y": f"{other.year:04}", "m": f"{other.month:0{width}}", "d": f"{other.day:0{width}}"}
            return re.search("[^0-9]", found)[0].join(written[field] for field in fields)
    return None


def written_day(found: str, key: bytes) -> str | None:
    """Another date as in ``March 3, 1980``, the same as for its other spellings."""
    month, number, year = found.replace(",", "").split()
    other = day(f"{year}-{MONTHS.index(month):02}-{number:0>2}", key)
    return other and f"{MONTHS[int(other[5:7])]} {int(other[8:])}, {other[:4]}"


def walk(value: int, size: int, key: bytes, valid: Callable[[int], bool]) -> int:
    """A keyed permutation of the ``valid`` values below ``size``: others are permuted again."""
    value = permute(value, size, key)
    while not valid(value):
        value = permute(value, size, key)
    return value


def valid_ssn(number: int) -> bool:
    """Whether nine digits can be a social security number."""
    area, group, serial = number // 10 ** 6, number // 10 ** 4 % 100, number % 10 ** 4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def ssn(found: str, key: bytes) -> str | None:
    """Another social security number; None for one that can't be."""
    number = int(found.replace("-", ""))
    return with_digits(found, f"{walk(number, 10 ** 9, key, valid_ssn):09}") if valid_ssn(number) else None


def account_check(country: str, account: str) -> str:
    """The two check digits of an international account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def iban(found: str, key: bytes) -> str | None:
    """Another account number of the same country, form and bank letters; None if the check digits are wrong."""
    plain = found.replace(" ", "")
    if account_check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = with_digits(plain[4:], other_digits(re.sub("[^0-9]", "", plain[4:]), key))
    return with_digits(found, re.sub("[^0-9]", "", account_check(plain[:2], account) + account))


def ipv6(found: str, key: bytes) -> str | None:
    """Another IPv6 address, in its short form; None for what is none."""
    try:
        return str(IPv6Address(permute(int(IPv6Address(found)), 1 << 128, key)))
    except AddressValueError:
        return None


def ip(found: str, key: bytes) -> str | None:
    """Another IPv4 address; None if a part exceeds 255."""
    parts = list(map(int, found.split(".")))
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big"))) if max(
        parts) < 256 else None


def email(found: str, key: bytes) -> str:
    """Another mailbox name at the same host, with letters and digits in the same places."""
    bases = {"0": 10, "a": 26, "A": 26}
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "" for c in found]
    value, size = 0, 1
    for c, kind in zip(found, kinds):
        if kind:
            value, size = value * bases[kind] + ord(c) - ord(kind), size * bases[kind]
    value, other = permute(value, size, key), []
    for c, kind in zip(reversed(found), reversed(kinds)):
        if kind:
            value, place = divmod(value, bases[kind])
            c = chr(ord(kind) + place)
        other.append(c)
    return "".join(reversed(other))


PSEUDONYMS = {"card": card, "phone": phone, "date": day, "written": written_day, "ip": ip, "ipv6": ipv6, "email": email,
              "ssn": ssn, "iban": iban}


def readings(kind: str, found: str, again: bool) -> list[str]:
    """What a match may stand for, longest first: itself, or its start if other numbers follow.

    ``again`` says that the match lies in one that was no card; then only card-like groups count.
    """
    if kind == "phone" and (year := BEFORE_YEAR.fullmatch(found)):
        return [year[1]]
    if kind != "card":
        return [found]
    starts = [found[:at.start()] for at in re.finditer("[ -]", found)][::-1]
    return [found] * (not again or bool(CARD_GROUPS.fullmatch(found))) + [
        start for start in starts if CARD_GROUPS.fullmatch(start) and len(re.sub("[ -]", "", start)) >= 13]


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with personal data replaced, and the number of replacements."""
    if not text or not HINT.search(text):
        return text, 0
    parts, replaced, done, at, no_card = [], 0, 0, 0, 0
    while match := PERSONAL.search(text, at):
        kind, start = next(kind for kind in PSEUDONYMS if match[kind] is not None), match.start()
        for found in readings(kind, match[0], start < no_card):
            value = PSEUDONYMS[kind](found, key)
            if value is not None:
                parts += [text[done:start], value]
                done = at = start + len(found)
                replaced += 1
                break
        else:
            # Another number may start inside this one.
            at = start + 1
            no_card = max(no_card, match.end()) if kind == "card" else no_card
    return "".join(parts) + text[done:], replaced


def replace_personal_data(documents: DataFrame, key: bytes, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``text`` with pseudonyms, and ``n_replaced``.

    Numbers that fail validation stay as they are; so do null and empty texts.
    ``key`` has 1 to 64 bytes.  Whoever knows it can reverse the pseudonyms.
    """
    return add_columns(documents, [name for name in keep if name != "text"], ["text"], "text string, n_replaced long",
                       lambda texts: (pseudonymise(text, key) for text in texts))
