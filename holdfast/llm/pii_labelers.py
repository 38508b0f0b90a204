"""Candidate PII span extraction and labeling functions. Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Leftmost, non-overlapping matches of these patterns that pass validation are treated as PII without voting.
# Emails are matched from the @ and extended to the left. A lookbehind avoids rescanning long digit runs.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_STRICT_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Loose patterns only generate candidates. `_LOOSE_DIGIT_PATTERNS` is skipped for texts that contain no digits.
_CAPITALIZED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Street|St|Way"
_LOOSE_DIGIT_PATTERNS = [
    (
        "ip",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ),
    (
        "card",
        re.compile(r"\b(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"),
    ),
    (
        "phone",
        re.compile(r"(?:\([0-9]{2,4}\) ?|\b[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b"),
    ),
    ("phone", re.compile(r"\b0[0-9](?:[ ./-]?[0-9]){7,10}\b")),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    ),
    ("national_id", re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")),
    (
        "secret",
        re.compile(
            r"(?<![A-Za-z0-9_+-])(?=[A-Za-z_+-]*[0-9])(?=[0-9_+-]*[A-Za-z])[A-Za-z0-9_+-]{20,}"
        ),
    ),
    (
        "address",
        re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITALIZED}){{1,3}} (?:{_STREET_TYPES})\b"),
    ),
]
_OBFUSCATED_AT_PATTERN = re.compile(r"[\[(](?:at|AT)[\])]")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"(?i)(?<![\w.+-])[\w.+-]+ ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+"
)
_NAME_PATTERN = re.compile(rf"({_CAPITALIZED}) (?!\1\b)(?=({_CAPITALIZED})\b)")

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "national_id",
    "secret",
    "address",
    "name",
)

# Gazetteers.
GIVEN_NAMES = frozenset(
    """Ahmed Alice Amina Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Chen Claire Daniel David
    Elena Elizabeth Emily Emma Fatima Francisco François Hans Hiroshi Isabel Ivan James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Lukas Manuel Maria María Marie
    Mary Michael Michel Mohammed Monika Nathalie Olga Olivia Patricia Paul Peter Petra Pierre Priya Raj Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki""".split()
)
NOT_SURNAMES = frozenset(
    """Airport Avenue Bank Center Church City College Company County Foundation Hall Hospital Institute Island
    Lake License Museum Park Prize River Road School Square Station Street University""".split()
)
CARD_ISSUERS = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
IBAN_COUNTRIES = tuple(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
)
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Context keywords that indicate each PII kind, and negative keywords that indicate a non-sensitive number or code.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail mailto write",
    "ip": "address client host ip ipv4 ipv6 server",
    "card": "amex card carte credit debit kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono telephone téléphone",
    "iban": "account bank compte cuenta iban konto",
    "national_id": "security social ssn taxpayer",
    "secret": "apikey authorization bearer credential key passwd password secret token",
    "address": "address deliver lives living resides ship",
    "name": "dear dr frau herr madame miss monsieur mr mrs ms name prof señor señora signed",
}
NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "build checksum commit digest hash invoice isbn md5 order serial sha256 sku version".split()
)
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 40, 3


class Span(NamedTuple):
    """A candidate `value` at code point offsets [`start`, `end`), with the text immediately `before` and `after` it."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str

    @property
    def digits(self) -> str:
        """The value with all non-digit characters removed."""
        return re.sub("[^0-9]", "", self.value)

    @property
    def context(self) -> list[str]:
        """The last few words before the value, lowercased."""
        return re.findall(r"[^\W_]+", self.before.lower())[-_CONTEXT_WORDS:]


def find_candidate_spans(text: str) -> dict[Span, bool]:
    """Map each candidate PII span to whether it is certain, meaning a strict match that passed validation."""

    def make_span(kind: str, start: int, end: int) -> Span:
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        return Span(kind, start, end, text[start:end], before, text[end : end + 1])

    loose_matches = [
        ("name", match.start(), match.end(2)) for match in _NAME_PATTERN.finditer(text)
    ]
    strict_matches = [("email", *offsets) for offsets in _find_email_spans(text)]
    if _OBFUSCATED_AT_PATTERN.search(text):
        loose_matches += [
            ("email", *match.span())
            for match in _OBFUSCATED_EMAIL_PATTERN.finditer(text)
        ]
    if any(digit in text for digit in string.digits):
        loose_matches += [
            (kind, *match.span())
            for kind, pattern in _LOOSE_DIGIT_PATTERNS
            for match in pattern.finditer(text)
        ]
        strict_matches += [
            (kind, *match.span())
            for kind, pattern in _STRICT_PATTERNS.items()
            for match in pattern.finditer(text)
        ]
    certain_spans = [
        span for match in strict_matches if well_formed(span := make_span(*match)) > 0
    ]
    return dict.fromkeys(
        (make_span(*match) for match in loose_matches), False
    ) | dict.fromkeys(certain_spans, True)


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def well_formed(span: Span) -> int:
    """Pattern labeler: validate the ranges and check digits for the kind. Secrets only need enough distinct characters."""
    match span.kind:
        case "email" | "address":
            valid = True
        case "ip":
            valid = _is_ip(span.value)
        case "card":
            valid = 13 <= len(span.digits) <= 19 and _passes_luhn(span.digits)
        case "phone":
            valid = 9 <= len(span.digits) <= 15
        case "iban":
            iban = span.value.replace(" ", "")
            valid = (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            )
        case "national_id":
            valid = bool(
                re.fullmatch(
                    r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}", span.value
                )
            )
        case _:
            return -int(span.kind == "secret" and len(set(span.value)) < 8)
    return 1 if valid else -1


def telling_form(span: Span) -> int:
    """Pattern labeler: like `well_formed`, but never vote for a phone number or national ID with net negative evidence.

    Order numbers and placeholders share these digit formats. An independent format vote would always outweigh the
    labelers that detect them, driving their estimated reliability down to chance.
    """
    is_suspect = (
        span.kind in ("phone", "national_id")
        and placeholder(span) + explained_away(span) + announced(span) < 0
    )
    return min(well_formed(span), 0) if is_suspect else well_formed(span)


def placeholder(span: Span) -> int:
    """Pattern labeler: vote against obvious dummy values and fragments of longer numbers."""
    is_dummy = (
        re.search(r"(?i)(\w)(?:\W?\1){7}|01234567|example|dummy", span.value)
        and span.kind != "email"
    )
    return -1 if is_dummy or re.search(r"[0-9][.,-]\Z", span.before) else 0


def listed(span: Span) -> int:
    """Gazetteer labeler: vote on whether the value starts with a known given name, card issuer, country or key prefix."""
    match span.kind:
        case "name":
            return 1 if span.value.split()[0] in GIVEN_NAMES else -1
        case "card":
            return 1 if span.value.startswith(CARD_ISSUERS) else -1
        case "iban":
            return 1 if span.value.startswith(IBAN_COUNTRIES) else -1
    return int(span.kind == "secret" and span.value.startswith(KEY_PREFIXES))


def place_or_body(span: Span) -> int:
    """Gazetteer labeler: vote against names of locations and organizations."""
    return -int(span.kind == "name" and span.value.split()[1] in NOT_SURNAMES)


def announced(span: Span) -> int:
    """Context labeler: vote for a value preceded by a context keyword for its kind."""
    return int(not _CONTEXT_KEYWORD_SETS[span.kind].isdisjoint(span.context))


def explained_away(span: Span) -> int:
    """Context labeler: vote against a value preceded by a keyword for a non-sensitive number or code."""
    return -int(not NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(span.context))


def assigned(span: Span) -> int:
    """Context labeler: vote for a value assigned to a config key or form field whose name indicates its kind."""
    field = re.search(r"([^\W_]+)[\"']? ?[:=] ?[\"']?\Z", span.before.lower())
    return int(bool(field) and field[1] in _CONTEXT_KEYWORD_SETS[span.kind])


# Each labeler's prior reliability: its assumed accuracy before fitting on the corpus.
LABELERS: dict[Callable[[Span], int], float] = {
    telling_form: 0.95,
    placeholder: 0.97,
    listed: 0.8,
    place_or_body: 0.95,
    announced: 0.92,
    explained_away: 0.97,
    assigned: 0.8,
}

# Span features used by the final classifier in addition to the labeler votes.
TRAITS: dict[str, Callable[[Span], bool]] = {
    "long": lambda span: len(span.value) >= 24,
    "digits_only": lambda span: span.value.isdigit(),
    "mixed_case": lambda span: span.value
    not in (span.value.lower(), span.value.upper()),
    "quoted": lambda span: span.after in ("'", '"')
    and span.before.endswith(span.after),
    "opens_sentence": lambda span: span.before.rstrip(" ")[-1:] in ".?!\n",
}


def _is_ip(value: str) -> bool:
    if ":" not in value:
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
