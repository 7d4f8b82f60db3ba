"""Candidate PII span extraction and the labeling functions that vote on each span.

Each PII type has a pattern, a format validator, a gazetteer and context keywords. The patterns are
written to run in linear time on any input.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

type Span = tuple[int, int]

# Gazetteers: common top-level domains, card network prefixes, calling codes, IBAN country
# codes, well-known access key prefixes, and common given names and surnames.
_TOP_LEVEL_DOMAINS = (
    ".com",
    ".org",
    ".net",
    ".edu",
    ".gov",
    ".io",
    ".de",
    ".fr",
    ".es",
    ".uk",
    ".jp",
)
_CARD_PREFIXES = (
    "4",
    "34",
    "35",
    "37",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+41",
    "+44",
    "+49",
    "+52",
    "+55",
    "+81",
    "+86",
    "+91",
)
_IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "ES",
    "FR",
    "GB",
    "IE",
    "IT",
    "NL",
    "PL",
    "PT",
    "SE",
)
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "xoxp-",
)
_GIVEN_NAMES = frozenset(
    "Ana Anna Carlos Carmen Daniel David Elizabeth Emma Hans James Jane Jean Jennifer John Jose "
    "Juan Laura Linda Maria Marie Mary Michael Paul Peter Pierre Robert Sarah Sophie Thomas".split()
)
_SURNAMES = frozenset(
    "Bernard Brown Davis Dubois Fernandez Fischer Garcia Gonzalez Johnson Jones Lopez Martin "
    "Martinez Meyer Miller Moreau Rodriguez Schmidt Schneider Smith Taylor Weber Williams".split()
)
# Placeholder values used in documentation, and keywords that precede a non-PII number or code.
_PLACEHOLDERS = (
    "0.0.0.0",
    "127.0.0.1",
    "noreply@",
    "no-reply@",
    "changeme",
    "xxxx",
    "your",
    "<",
)
_NON_PII_CUES = frozenset(
    "build checksum commit hash invoice isbn md order release serial sha sku version".split()
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LONG_NUMBER_PATTERN = re.compile(r"[0-9][0-9]{12,}+")
_NAME_START_PATTERN = re.compile(
    r"[A-Z](?=([a-z]++ [A-Z][a-z]++)\b)(?<!\w.)(?!(?:ear|rs?|s|err|rau|adame) )"
)
_DATE_OR_REPEAT_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d.*|\d\d-\d\d-\d{4}.*|(.)\1*|(\w+) \2"
)
_NOT_DIGIT = re.compile(r"[^0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3


def _make_regex_finder(pattern: str, group: int = 0) -> Callable[[str], Iterator[Span]]:
    find_matches = re.compile(pattern).finditer
    return lambda text: (match.span(group) for match in find_matches(text))


def _find_emails(text: str) -> Iterator[Span]:
    """Yield leftmost non-overlapping email spans by scanning backwards from each domain."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _find_capitalised_pairs(text: str) -> Iterator[Span]:
    """Find pairs of consecutive capitalised words, unless the first is a title or salutation."""
    return (
        (match.start(), match.end(1)) for match in _NAME_START_PATTERN.finditer(text)
    )


def _find_unseparated_cards(text: str) -> Iterator[Span]:
    """Find unseparated card numbers, which the base pattern misses next to another number."""
    return (
        match.span()
        for match in _LONG_NUMBER_PATTERN.finditer(text)
        if _is_card(match[0])
    )


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _NOT_DIGIT.sub("", value)
    if not 12 <= len(digits) <= 19:
        return False
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_like_secret(value: str) -> bool:
    return len(set(value)) >= 6 and not (value.isalpha() and value[1:].islower())


def _is_known_name(value: str) -> bool:
    given_name, surname = value.split()
    return given_name in _GIVEN_NAMES and surname in _SURNAMES


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Texts without a ``trigger`` character are skipped. Matches of a ``base`` type are reported if
    and only if they are well formed. A ``loose`` pattern mostly produces false positives.
    """

    name: str
    trigger: str
    find: Callable[[str], Iterator[Span]]
    well_formed: Callable[[str], bool] = lambda value: True
    listed: Callable[[str], bool] = lambda value: False
    cues: str = ""
    base: bool = False
    loose: bool = False


_EMAIL_CUES = "contact correo courriel email mail mailto write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_ACCOUNT_CUES = (
    "account amex card carte cuenta iban karte konto mastercard tarjeta visa"
)
_SECRET_CUES = "apikey bearer key passwd password pwd secret token"

PII_TYPES = (
    PiiType(
        "email",
        trigger="@",
        find=_find_emails,
        listed=lambda value: value.lower().endswith(_TOP_LEVEL_DOMAINS),
        cues=_EMAIL_CUES,
        base=True,
    ),
    PiiType(
        "ip",
        trigger=string.digits,
        find=_make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        well_formed=_is_ip_address,
        cues="address client host ip server",
        base=True,
    ),
    PiiType(
        "card",
        trigger=string.digits,
        find=_make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        well_formed=_is_card,
        listed=lambda value: value.startswith(_CARD_PREFIXES),
        cues=_ACCOUNT_CUES,
        base=True,
    ),
    PiiType(
        "phone",
        trigger="+",
        find=_make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        well_formed=_is_phone,
        listed=lambda value: value.startswith(_CALLING_CODES),
        cues=_PHONE_CUES,
        base=True,
    ),
    PiiType(
        "spelled_email",
        trigger="[(",
        find=_make_regex_finder(
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
        ),
        cues=_EMAIL_CUES,
    ),
    PiiType(
        "account",
        trigger=string.digits,
        find=_find_unseparated_cards,
        listed=lambda value: value.startswith(_CARD_PREFIXES),
        cues=_ACCOUNT_CUES,
    ),
    PiiType(
        "iban",
        trigger=string.digits,
        find=_make_regex_finder(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
        ),
        well_formed=_is_iban,
        listed=lambda value: value.startswith(_IBAN_COUNTRIES),
        cues=_ACCOUNT_CUES,
    ),
    PiiType(
        "national_id",
        trigger="-",
        find=_make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        well_formed=_is_ssn,
        cues="security social ssn",
    ),
    PiiType(
        "local_phone",
        trigger=string.digits,
        find=_make_regex_finder(
            r"[(0-9](?<![\w.+-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])"
        ),
        well_formed=_is_phone,
        listed=lambda value: bool(
            re.fullmatch(r"(\([2-9]..\) |[2-9]..-)[0-9]{3}-[0-9]{4}", value)
        ),
        cues=_PHONE_CUES,
        loose=True,
    ),
    PiiType(
        "password",
        trigger="=:",
        find=_make_regex_finder(
            r"""(?i:pass(?:word|wd)|pwd)["']? ?[=:] ?["']?([^\s"']{6,})""", group=1
        ),
        well_formed=_looks_like_secret,
        cues=_SECRET_CUES,
    ),
    PiiType(
        "access_key",
        trigger=string.digits + "_K",
        find=_make_regex_finder(
            r"(?<![\w-])(?=[\w-]{20})(?:A[KS]IA|[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]*+(?!\w)"
        ),
        well_formed=_looks_like_secret,
        listed=lambda value: value.startswith(_KEY_PREFIXES),
        cues=_SECRET_CUES,
        loose=True,
    ),
    PiiType(
        "name",
        trigger=" ",
        find=_find_capitalised_pairs,
        listed=_is_known_name,
        cues="dear dr frau herr madame mr mrs ms name señor señora signed",
        loose=True,
    ),
)

LABELERS = ("regex", "gazetteer", "context")


class Evidence(NamedTuple):
    """Labeler votes and features for a candidate, with only a few thousand possible combinations.

    ``kind`` is an index into ``PII_TYPES``. Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
    The remaining fields are span features used only by the classifier.
    """

    kind: int
    regex: int
    gazetteer: int
    context: int
    is_short: bool = False
    is_long: bool = False
    is_mostly_digits: bool = False
    is_assigned: bool = False


def find_candidates(text: str) -> Iterator[tuple[Span, Evidence]]:
    """Yield each candidate span and its evidence, in ``PII_TYPES`` order."""
    for type_index, pii_type in enumerate(PII_TYPES):
        if not any(char in text for char in pii_type.trigger):
            continue
        for start, end in pii_type.find(text):
            value = text[start:end]
            left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
            if not pii_type.base or pii_type.well_formed(value):
                yield (start, end), _build_evidence(type_index, value, left_context)


def _build_evidence(type_index: int, value: str, left_context: str) -> Evidence:
    pii_type = PII_TYPES[type_index]
    return Evidence(
        kind=type_index,
        regex=_regex_vote(pii_type, value),
        gazetteer=(
            -1
            if value.lower().startswith(_PLACEHOLDERS)
            else int(pii_type.listed(value))
        ),
        context=_context_vote(pii_type, value, left_context),
        is_short=len(value) < 10,
        is_long=len(value) >= 24,
        is_mostly_digits=2 * len(_NOT_DIGIT.sub("", value)) > len(value),
        is_assigned=left_context.rstrip(" \"'").endswith(("=", ":")),
    )


def _regex_vote(pii_type: PiiType, value: str) -> int:
    if not pii_type.well_formed(value) or _DATE_OR_REPEAT_PATTERN.fullmatch(value):
        return -1
    return 0 if pii_type.loose else 1


def _context_vote(pii_type: PiiType, value: str, left_context: str) -> int:
    """Vote by the nearest keyword. Without one, vote against loose matches not in the gazetteer."""
    for word in reversed(_WORD.findall(left_context.lower())[-_CONTEXT_WORDS:]):
        if word in pii_type.cues.split():
            return 1
        if word in _NON_PII_CUES:
            return -1
    return -1 if pii_type.loose and not pii_type.listed(value) else 0
