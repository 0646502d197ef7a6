"""PII detection rules: the pattern, validator and context keywords for each kind of PII.

All patterns run in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]

_LETTER_VALUES = {
    ord(char): str(int(char, 36)) for char in string.digits + string.ascii_uppercase
}


@dataclass(frozen=True)
class PiiRule:
    """A detection rule for one kind of PII.

    ``propose`` yields non-overlapping candidate spans, and those whose text fails ``confirm`` are
    dropped. The rest start at ``score``, which is boosted by a nearby ``context`` keyword. Spans
    from a ``base`` rule are reported regardless of score.
    """

    kind: str
    propose: SpanFinder
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]
    base: bool = False


def make_regex_finder(pattern: str) -> SpanFinder:
    """Build a finder that yields the spans of a regex's leftmost non-overlapping matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn check digit used by payment cards (ISO/IEC 7812)."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 check digits of an IBAN (ISO 13616)."""
    compact = account.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return int((compact[4:] + compact[:4]).translate(_LETTER_VALUES)) % 97 == 1


_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IBAN_PREFIX = re.compile(r"\b[A-Z]{2}[0-9]{2}")
_IBAN_BODY = re.compile(
    r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, searching outwards from each @ to avoid rescanning long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN spans, using the checksum to trim trailing words from space-separated matches."""
    cursor = 0
    for prefix in _IBAN_PREFIX.finditer(text):
        if prefix.start() >= cursor and (body := _IBAN_BODY.match(text, prefix.end())):
            account = text[prefix.start() : body.end()]
            while account and not passes_mod_97(account):
                account = account.rpartition(" ")[0]
            if account:
                cursor = prefix.start() + len(account)
                yield prefix.start(), cursor


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
):
    def validate(found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return min_digits <= len(digits) <= max_digits and check(digits)

    return validate


_is_card_number = _make_digit_validator(16, 19, passes_luhn)


def _is_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return sum(map(bool, found.split(":"))) >= 3


def _is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", found))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _keyword_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Context keywords for each kind of PII, in English, German, French and Spanish.
_EMAIL_KEYWORDS = _keyword_set(
    "email mail mailto contact kontakt courriel correo contacto"
)
_IP_KEYWORDS = _keyword_set(
    "ip ipv4 ipv6 address host client server login adresse dirección"
)
_CARD_KEYWORDS = _keyword_set(
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_KEYWORDS = _keyword_set(
    "phone tel call mobile fax telefon handy téléphone portable teléfono móvil"
)
_BANK_KEYWORDS = _keyword_set(
    "iban account bank transfer konto compte virement cuenta transferencia"
)
_INSURANCE_KEYWORDS = _keyword_set("ssn social security insurance assurance taxpayer")

# Keywords indicating that the following number is a non-personal identifier.
NON_PII_KEYWORDS = _keyword_set(
    "version build isbn sku serial order invoice tracking model part"
)

# The base patterns greedily consume adjacent numbers and then fail validation. These two match only
# the phone or card number. Four digit groups within a longer sequence are ambiguous and skipped.
_EMBEDDED_PHONE_PATTERN = r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?!\.?[0-9])"
_EMBEDDED_CARD_PATTERN = (
    r"(?<![\w.-])(?:[0-9]{16,19}|[0-9]{4}(?:-[0-9]{4}){3}"
    r"|(?<!(?<![0-9-])[0-9]{4} )[0-9]{4}(?: [0-9]{4}){3}(?! [0-9]{4}(?![0-9-])))(?![\w-])"
)

RULES = (
    PiiRule("email", _find_emails, bool, 0.9, _EMAIL_KEYWORDS, base=True),
    PiiRule(
        "ip",
        make_regex_finder(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
        _is_ipv4,
        0.6,
        _IP_KEYWORDS,
        base=True,
    ),
    PiiRule(
        "card",
        make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
        0.7,
        _CARD_KEYWORDS,
        base=True,
    ),
    PiiRule(
        "phone",
        make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_validator(8, 15),
        0.6,
        _PHONE_KEYWORDS,
        base=True,
    ),
    PiiRule("iban", _find_ibans, passes_mod_97, 0.85, _BANK_KEYWORDS),
    PiiRule(
        "run_on_card",
        make_regex_finder(_EMBEDDED_CARD_PATTERN),
        _is_card_number,
        0.6,
        _CARD_KEYWORDS,
    ),
    PiiRule(
        "run_on_phone",
        make_regex_finder(_EMBEDDED_PHONE_PATTERN),
        bool,
        0.6,
        _PHONE_KEYWORDS,
    ),
    PiiRule(
        "ipv6",
        make_regex_finder(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        _IP_KEYWORDS,
    ),
    PiiRule(
        "local_phone",
        make_regex_finder(
            r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9](?:[ .-]?[0-9])++"
        ),
        _make_digit_validator(9, 12),
        0.3,
        _PHONE_KEYWORDS,
    ),
    # Shorter card numbers, and those directly followed by an expiry date or another number.
    PiiRule(
        "other_card",
        make_regex_finder(
            r"\b[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})\b"
        ),
        _make_digit_validator(13, 19, passes_luhn),
        0.4,
        _CARD_KEYWORDS,
    ),
    # Canadian Social Insurance Numbers (SIN) and US Social Security numbers (SSN).
    PiiRule(
        "sin",
        make_regex_finder(r"(?<![\w-])[0-9]{3}([ -])[0-9]{3}\1[0-9]{3}(?![\w-])"),
        _make_digit_validator(9, 9, passes_luhn),
        0.3,
        _INSURANCE_KEYWORDS,
    ),
    PiiRule(
        "ssn",
        make_regex_finder(r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        _INSURANCE_KEYWORDS,
    ),
)

# Every reported span contains one of these characters, so texts without any can be skipped.
PII_PREFILTER_PATTERN = re.compile("[0-9@:]")
