"""Detect personal names and generate pseudonyms of the same gender and script."""

from __future__ import annotations

import random
import unicodedata
from collections.abc import Iterator

import regex

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "alice anna carmen claire elena elizabeth emma fatima ingrid isabel jane "
    "jennifer julia laura linda lucia maria marie mary olivia patricia priya sarah sofia susan",
    (
        "Latin",
        "male",
    ): "ahmed antonio carlos daniel david george hans henry jacques james john "
    "joseph juan klaus luis michael miguel pablo paul peter pierre richard robert thomas william",
    (
        "Cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна",
    (
        "Cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай сергей",
    ("Greek", "female"): "αγγελική βασιλική ελένη κατερίνα μαρία σοφία",
    ("Greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος χρήστος",
}
# Honorifics that precede a name, and those that follow one in Chinese and Japanese.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
HAN_TITLES = "先生 女士 小姐 さん".split()
# Gendered name suffixes. These are preserved so that Ivanov and Ivanova map to the same family.
GENDERED_ENDINGS = (
    "ova ov eva ev ska ski sdóttir sson a o ова ов ева ев ина ин ская ский а я ος ης ας ου η α"
).split()
# Vowels and consonants per alphabet, used to keep generated names pronounceable.
LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnprstvwz",
    "аеиоуя",
    "бвгдзклмнпрстфхш",
    "αεηιου",
    "βγδθκλμνπρτφχ",
)

_PEERS = {
    name: names.split() for names in GIVEN_NAMES.values() for name in names.split()
}
_GIVEN = "|".join(form for name in _PEERS for form in (name.title(), name.upper()))
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_NAME_PART = r"\p{Lu}[\p{L}\p{M}]+"
_STEM = regex.compile(rf"(.{{2,}}?)(?:{'|'.join(GENDERED_ENDINGS)})?", regex.IGNORECASE)
_FULL_NAME = regex.compile(
    rf"\b(?:(?:{_TITLE} )+(?P<part>{_NAME_PART})(?:[ -](?P<part>{_NAME_PART})){{0,2}}"
    rf"|(?P<part>{_GIVEN})(?! (?P=part)\b)(?: \p{{Lu}}\.)?(?:[ -](?P<part>{_NAME_PART})){{1,2}})\b"
    rf"|(?<!\p{{Han}})(?P<part>\p{{Han}}{{1,4}}?)(?:{'|'.join(HAN_TITLES)})"
)

# Simpler prefilter pattern that matches every text containing a detectable name.
NAME_PREFILTER_PATTERN = rf"(?:{_TITLE}|{_GIVEN})[ -]\p{{Lu}}|{'|'.join(HAN_TITLES)}"


def find_name_parts(text: str) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, end, is_known_given_name)`` for each name part in the text.

    Names are detected by a title or a leading known given name. Other occurrences of their parts
    in the text are then matched too. Spans exclude gendered suffixes, except for known given names.
    """
    spans = {span for name in _FULL_NAME.finditer(text) for span in name.spans("part")}
    name_stems = {_stem(text[start:end]).lower() for start, end in spans}
    if name_stems:
        words = regex.finditer(rf"\b{_NAME_PART}\b", text)
        spans.update(
            word.span() for word in words if _stem(word[0]).lower() in name_stems
        )
    for start, end in spans:
        yield start, start + len(_stem(text[start:end])), text[
            start:end
        ].lower() in _PEERS


def _stem(part: str) -> str:
    match = None if part.lower() in _PEERS else _STEM.fullmatch(part)
    return match[1] if match else part


def get_peer_names(given_name: str) -> list[str]:
    """Return the known names of the same script and gender, including ``given_name`` itself."""
    return _PEERS[given_name]


def random_similar_character(character: str, rng: random.Random) -> str:
    """Return a random digit or letter of the same script and class; keep other characters as is."""
    if not character.isalnum():
        return character
    base_char = unicodedata.normalize("NFD", character)[0]
    for charset in ("0123456789", *LETTER_CLASSES):
        if base_char in charset:
            return rng.choice(charset)
    nearby_chars = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return rng.choice(
        [
            candidate
            for candidate in nearby_chars
            if _character_class(candidate) == _character_class(character)
        ]
    )


def _character_class(character: str) -> tuple[str, str, bool]:
    """Return the Unicode category, the script, and whether case conversion round-trips."""
    script = unicodedata.name(character, "").partition(" ")[0]
    return (
        unicodedata.category(character),
        script,
        character.upper().lower() == character,
    )
