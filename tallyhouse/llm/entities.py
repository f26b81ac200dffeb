"""Detect PII in text: contact details, account numbers, IP addresses, secrets and names.

Each mention has an identity, the normalized value of the entity it refers to. For example, ``+1 (202) 555-0143``
and ``202.555.0143`` have the same identity.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names in the Latin, Cyrillic, Greek, Devanagari and Arabic scripts.
GIVEN_NAMES = {
    "female_name": """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah
        Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Monika Nathalie Olivia
        Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Ελένη Μαρία Σοφία अनीता पूजा प्रिया सुनीता خديجة زينب عائشة فاطمة""".split(),
    "male_name": """Ahmed Alejandro Andreas Antonio Carlos Charles Christopher Daniel David Diego François George Hans
        Jacques James Javier John Jorge José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Nicolas Oliver Paul
        Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang Александр Алексей Андрей Владимир
        Дмитрий Иван Михаил Сергей Γεώργιος Δημήτριος Ιωάννης Νικόλαος अमित राजेश राहुल सुरेश
        أحمد خالد محمد يوسف""".split(),
}
# Honorifics, mapped to the entity type of the name that follows.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа श्रीमती".split(), "female_name"
    ),
    **dict.fromkeys("Mr Herr Monsieur Señor Sr Господин श्री".split(), "male_name"),
    **dict.fromkeys("Dr Prof".split(), "family_name"),
}
NAME_ENTITY_TYPES = ("female_name", "male_name", "family_name")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Only the named group is replaced. Surrounding context, such as a country code or a key's label, is preserved.
_PATTERNS = (
    r"(?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})",
    r"(?i:token|secret|passw(?:or)?d|(?:api|access)[_-]?key)[\"']?[ \t]*[:=][ \t]*[\"']?"
    r"(?P<secret>(?=[\w+/-]*[0-9])[\w+/-]{8,}+)",
    r"\b(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|sk[-_])(?P<secret>(?=[\w-]*[0-9A-Z])[\w-]{16,}+)",
    r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    r"(?<![\w.])(?P<ipv4>" + rf"{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])",
    r"(?<![\w:])(?P<ipv6>[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])",
    r"(?<![\w+]|[0-9][.,])(?P<card>\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    r"(?<![\w-])(?P<national_id>\d{3}-\d\d-\d{4})(?![\w-])",
    r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?P<phone>(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})(?!\w)",
    r"(?<![\w+])\+\d{1,3}[ .-](?P<phone>\(?\d(?:\)?[ .-]?\d){6,11})(?!\w)",
    r"(?<![\w+])\+\d{1,3}?(?P<phone>\d{10})(?!\w)",
)
_STRUCTURED_PII_REGEX = regex.compile("|".join(_PATTERNS))

_GIVEN_NAME_TYPES = {
    name: kind for kind, names in GIVEN_NAMES.items() for name in names
}
_NAME_WORD_PATTERN = (
    r"(?:\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+|\p{Lo}[\p{Lo}\p{M}]*+)"
)
_NAME_WORD_REGEX = regex.compile(rf"(?<![\p{{L}}\p{{M}}]){_NAME_WORD_PATTERN}")
_NAME_CONTINUATION_REGEX = regex.compile(
    rf"(?: (?:\p{{Lu}}\. )?({_NAME_WORD_PATTERN})){{0,2}}"
)

# Cheap prefilters in RE2 syntax. A text that doesn't match one has no mentions in that category.
_STRUCTURED_PREFILTER_PATTERN = r"\p{Nd}|@|:\w|AKIA|ASIA|gh._|xox.-|sk[-_]"
_PREFILTER_TO_LINE_END_REGEX = re.compile(
    "(?:{}).*".format(_STRUCTURED_PREFILTER_PATTERN.replace(r"\p{Nd}", r"\d"))
)
_NAME_PREFILTER_PATTERN = rf"(?:{'|'.join([*_GIVEN_NAME_TYPES, *TITLES])})(?:\PL|$)"


class Mention(NamedTuple):
    """A detected entity and its span in code points, end exclusive."""

    start: int
    end: int
    kind: str
    identity: str


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return each text's mentions in order. Overlaps are resolved by earliest start, then longest span."""
    candidates = [[] for _ in range(len(texts))]
    for prefilter, detector in (
        (_STRUCTURED_PREFILTER_PATTERN, _find_structured_mentions),
        (_NAME_PREFILTER_PATTERN, _find_name_mentions),
    ):
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            candidates[index] += detector(texts[index].as_py())
    return list(map(_remove_overlaps, candidates))


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _remove_overlaps(candidates: list[Mention]) -> list[Mention]:
    mentions = []
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    # No pattern spans lines, so only lines that match the prefilter are searched.
    for prefilter_match in _PREFILTER_TO_LINE_END_REGEX.finditer(text):
        for match in _STRUCTURED_PII_REGEX.finditer(
            text,
            text.rfind("\n", 0, prefilter_match.start()) + 1,
            prefilter_match.end(),
        ):
            kind, raw_value = next(
                (kind, raw_value)
                for kind, raw_value in match.groupdict().items()
                if raw_value
            )
            identity = _normalize_entity(kind, raw_value)
            if identity:
                yield Mention(*match.span(kind), kind, identity)


def _normalize_entity(kind: str, raw_value: str) -> str | None:
    if kind == "secret":
        return raw_value
    if kind == "email":
        return raw_value.lower()
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_value).compressed
        except ValueError:
            return None
    if kind == "iban":
        compact = raw_value.replace(" ", "")
        return compact if iban_remainder(compact) == 1 else None
    return "".join(
        str(int(character)) for character in raw_value if character.isdecimal()
    )


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names that start with a known given name or title, and yield every occurrence of their parts."""
    words = list(_NAME_WORD_REGEX.finditer(text))
    name_types = {}
    for word in words:
        if word[0] in _GIVEN_NAME_TYPES:
            # In caseless scripts, there is no way to tell whether the next word is a family name.
            following = _NAME_CONTINUATION_REGEX.match(text, word.end()).captures(1)
            parts = [word[0], *(part for part in following if part[0].isupper())]
        elif word[0] in TITLES:
            parts = _NAME_CONTINUATION_REGEX.match(
                text, word.end() + text.startswith(".", word.end())
            ).captures(1)
        else:
            continue
        for index, part in enumerate(parts):
            default_type = (
                TITLES.get(word[0]) if index == 0 and len(parts) > 1 else "family_name"
            )
            if len(part) > 1 and part not in TITLES:
                name_types.setdefault(
                    part.lower(), _GIVEN_NAME_TYPES.get(part, default_type)
                )
    for word in words:
        if word[0].lower() in name_types:
            yield Mention(*word.span(), name_types[word[0].lower()], word[0].lower())
