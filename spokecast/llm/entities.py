"""Detection, normalization and surrogate generation for each kind of PII entity.

An entity's *identity* is its normalized value, such as the digits of a phone number.
Surrogates are generated per identity and formatted to match each mention they replace.
"""

from __future__ import annotations

import hmac
import random
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from spokecast.llm import person_names

GIVEN_NAME, OTHER_NAME = "given_name", "name"
# After this many collisions, a surrogate may grow by one character.
_TRIES_PER_LENGTH = 4


def _randomize_characters(value: str, draw: random.Random) -> str:
    return "".join(
        person_names.random_similar_character(character, draw) for character in value
    )


def _generate_email(identity: str, draw: random.Random, extra: int) -> str:
    prefix, _, tld = identity.rpartition(".")
    return f"{_randomize_characters('0' * extra + prefix, draw)}.{tld}"


def _generate_name(identity: str, draw: random.Random, extra: int) -> str:
    return _randomize_characters(
        (identity * (extra + 1))[-len(identity) - extra :], draw
    )


def _generate_phone(identity: str, draw: random.Random, extra: int) -> str:
    first_digit = "0" if identity[0] == "0" else draw.choice("23456789")
    return first_digit + _randomize_characters(identity[1:] + "0" * extra, draw)


def _generate_ssn(identity: str, draw: random.Random, extra: int) -> str:
    area = draw.randint(1, 665)
    group = draw.randint(1, 99)
    serial = draw.randint(1, 9999)
    return f"{area:03}{group:02}{serial:04}{_randomize_characters('0' * extra, draw)}"


def _generate_ip_address(identity: str, draw: random.Random, extra: int) -> str:
    bounds_by_length = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
    bounds = [
        (0, 255) if extra else bounds_by_length[len(octet)]
        for octet in identity.split(".")
    ]
    return ".".join(str(draw.randint(*bound)) for bound in bounds)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _generate_card_number(identity: str, draw: random.Random, extra: int) -> str:
    payload = identity[:2] + _randomize_characters(identity[2:-1] + "0" * extra, draw)
    return f"{payload}{-luhn_remainder(payload + '0') % 10}"


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 when the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _generate_iban(identity: str, draw: random.Random, extra: int) -> str:
    country = identity[:2]
    bban = _randomize_characters(identity[4:] + "0" * extra, draw)
    return f"{country}{98 - iban_remainder(f'{country}00{bban}'):02}{bban}"


def _generate_secret(identity: str, draw: random.Random, extra: int) -> str:
    letters = (
        "abcdef" if set(identity) <= set(string.hexdigits) else string.ascii_lowercase
    )
    charsets = {
        c: charset
        for charset in (string.digits, letters, letters.upper())
        for c in charset
    }
    return "".join(draw.choice(charsets.get(c, c)) for c in identity + "0" * extra)


def _looks_like_secret(value: str) -> bool:
    return not value.isalpha() and any(map(str.isalnum, value))


def _normalize_alphanumeric(mention: str) -> str:
    return "".join(filter(str.isalnum, mention)).lower()


def _match_case(mention: str, surrogate: str) -> str:
    if mention.isupper():
        return surrogate.upper()
    char_pairs = zip(mention.ljust(len(surrogate)), surrogate, strict=False)
    return "".join(new.upper() if old.isupper() else new for old, new in char_pairs)


def _match_format(mention: str, surrogate: str) -> str:
    chars = iter(surrogate.upper())
    return "".join(
        [next(chars) if old.isalnum() else old for old in mention]
    ) + "".join(chars)


@dataclass(frozen=True)
class EntityKind:
    """Pseudonymization functions for one kind of entity.

    ``identify`` normalizes a mention, ``invent`` generates a surrogate, and ``render`` formats
    the surrogate to match the mention.
    """

    identify: Callable[[str], str]
    invent: Callable[[str, random.Random, int], str] | None
    render: Callable[[str, str], str]


ENTITY_KINDS = {
    "email": EntityKind(str.lower, _generate_email, _match_case),
    "secret": EntityKind(str, _generate_secret, lambda _, surrogate: surrogate),
    "iban": EntityKind(_normalize_alphanumeric, _generate_iban, _match_format),
    "card": EntityKind(_normalize_alphanumeric, _generate_card_number, _match_format),
    "ip_address": EntityKind(str, _generate_ip_address, _match_case),
    "social_security": EntityKind(
        _normalize_alphanumeric, _generate_ssn, _match_format
    ),
    "phone": EntityKind(_normalize_alphanumeric, _generate_phone, _match_format),
    GIVEN_NAME: EntityKind(str.lower, None, _match_case),
    OTHER_NAME: EntityKind(str.lower, _generate_name, _match_case),
}


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule for detecting mentions of one kind of entity.

    The last group matched by ``pattern`` is a mention if its identity passes ``check``.
    ``cue`` is a simple prefilter regex that Arrow evaluates quickly; a text that does not match
    it has no mentions for this rule.
    """

    kind: str
    cue: str
    pattern: str
    check: Callable[[str], bool] = bool


_NUMBER_START = r"(?<![\w+])(?<!\d[.-])"
_NUMBER_END = r"(?!\w|[.-]\d)"
_KEY_PREFIX = "(?:AKIA|ASIA|AIza|gh[opsur]_|sk_live_|xox[abp]-)"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""

# Earlier rules take precedence when mentions overlap.
DETECTION_RULES = (
    DetectionRule(
        "email",
        "@",
        r"(?<![\w.%+-])([\w.%+-]{1,256}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})\b",
    ),
    DetectionRule("secret", _KEY_PREFIX, rf"(?a)\b{_KEY_PREFIX}([\w-]{{16,}})"),
    DetectionRule(
        "secret",
        _SECRET_NAME,
        rf"(?a){_SECRET_NAME}([\w+/-]{{8,}})",
        _looks_like_secret,
    ),
    DetectionRule(
        "iban",
        r"[A-Z]{2}\d\d",
        r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        lambda iban: iban_remainder(iban) == 1,
    ),
    DetectionRule(
        "card",
        r"\d{4}[ -]?\d{4}",
        rf"(?a){_NUMBER_START}([2-6]\d{{12,18}}|\d{{4}}(?:[ -]?\d{{4}}){{3}}"
        rf"|3\d{{3}}[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_END}",
        lambda digits: luhn_remainder(digits) == 0,
    ),
    DetectionRule(
        "ip_address",
        r"\d\.\d+\.\d+\.\d",
        rf"(?a){_NUMBER_START}(\d{{1,3}}(?:\.\d{{1,3}}){{3}}){_NUMBER_END}",
        lambda address: max(map(int, address.split("."))) <= 255,
    ),
    DetectionRule(
        "social_security",
        r"\d-\d\d-\d",
        rf"(?a){_NUMBER_START}(\d{{3}}-\d\d-\d{{4}}){_NUMBER_END}",
    ),
    DetectionRule(
        "phone",
        r"\d{3}[ .-]\d{4}",
        rf"(?a){_NUMBER_START}(?:\+?1[ .-]?)?((?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})"
        rf"{_NUMBER_END}",
    ),
    DetectionRule(
        "phone",
        r"\+\d",
        rf"(?a){_NUMBER_START}\+(?:[17]|\d{{3}}(?=[ .-])|\d\d)[ .-]?"
        rf"(\(?\d(?:\)?[ .-]?\d){{6,11}}){_NUMBER_END}",
    ),
)
PREFILTER_PATTERNS = (
    *(rule.cue for rule in DETECTION_RULES),
    person_names.NAME_PREFILTER_PATTERN,
)


def find_mentions(
    text: str, prefilter_hits: Sequence[bool]
) -> list[tuple[int, int, str, str]]:
    """Return non-overlapping mentions as ``(start, end, kind, identity)`` tuples.

    ``prefilter_hits`` indicates which ``PREFILTER_PATTERNS`` match the text.
    """
    covered, mentions = bytearray(len(text)), []
    for start, end, kind in _find_candidate_mentions(text, prefilter_hits):
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            mentions.append(
                (start, end, kind, ENTITY_KINDS[kind].identify(text[start:end]))
            )
    return mentions


def _find_candidate_mentions(
    text: str, prefilter_hits: Sequence[bool]
) -> Iterator[tuple[int, int, str]]:
    for rule, passed_prefilter in zip(DETECTION_RULES, prefilter_hits, strict=False):
        for match in re.finditer(rule.pattern, text) if passed_prefilter else ():
            if rule.check(ENTITY_KINDS[rule.kind].identify(match[match.lastindex])):
                yield *match.span(match.lastindex), rule.kind
    for start, end, is_given_name in (
        person_names.find_name_parts(text) if prefilter_hits[-1] else ()
    ):
        yield start, end, GIVEN_NAME if is_given_name else OTHER_NAME


def propose_surrogate(key: bytes, kind: str, identity: str, attempt: int) -> str:
    """Derive a deterministic surrogate for ``identity`` from ``key`` after ``attempt`` collisions.

    Known given names are mapped by a keyed cyclic permutation of their peer group, so they
    cannot collide.
    """
    if kind == GIVEN_NAME:
        peers = person_names.get_peer_names(identity)
        cycle = sorted(
            peers, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        return cycle[cycle.index(identity) - 1]
    rng = random.Random(
        hmac.digest(key, f"{kind}\0{identity}\0{attempt}".encode(), "sha256")
    )
    return ENTITY_KINDS[kind].invent(identity, rng, attempt // _TRIES_PER_LENGTH)
