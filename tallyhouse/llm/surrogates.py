"""Generate a surrogate value for an entity and format it to match the original mention.

A candidate depends only on the secret, the entity and the attempt number. Later attempts sample from a larger
space, so an unused surrogate exists even for formats with few possible values.
"""

import hmac
import unicodedata
from functools import cache
from random import Random

from tallyhouse.llm.entities import GIVEN_NAMES, NAME_ENTITY_TYPES, iban_remainder

# Number of attempts at each length before a surrogate is allowed to grow longer.
ATTEMPTS_PER_LENGTH = 8

# Consonants and vowels used to generate names and email local parts, by script.
ALPHABETS_BY_SCRIPT = {
    "LATIN": ("bcdfghjklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("γδθκλμνπρστ", "αεηιο"),
}
# Gender-specific suffixes for generated given names.
GIVEN_NAME_SUFFIXES = {
    "female_name": {
        "LATIN": "na",
        "CYRILLIC": "на",
        "GREEK": "νη",
        "DEVANAGARI": "िता",
        "ARABIC": "ة",
    },
    "male_name": {
        "LATIN": "ro",
        "CYRILLIC": "мир",
        "GREEK": "νος",
        "DEVANAGARI": "ेश",
        "ARABIC": "د",
    },
}
# Gender-specific family name suffixes, which are preserved in the surrogate.
FAMILY_NAME_SUFFIXES = (
    "ова",
    "ева",
    "ина",
    "ская",
    "ов",
    "ев",
    "ин",
    "ский",
    "ου",
    "ος",
    "ης",
    "ová",
    "ska",
    "ski",
)


def generate_surrogate(
    secret: bytes, entity_type: str, identity: str, attempt: int
) -> str:
    """Return a surrogate identity with the same entity type, script and format."""
    rng = _create_keyed_rng(secret, entity_type, identity, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    padded = identity + "0" * extra_length
    if entity_type in NAME_ENTITY_TYPES:
        return _generate_name(rng, entity_type, identity, attempt)
    if entity_type == "email":
        # Seed the domain separately so addresses that share a domain also share its surrogate.
        local_part, _, domain = identity.rpartition("@")
        domain_prefix, _, tld = domain.rpartition(".")
        new_domain_prefix = _randomize_characters(
            _create_keyed_rng(secret, "domain", domain, 0), domain_prefix
        )
        return f"{_randomize_characters(rng, local_part + '0' * extra_length)}@{new_domain_prefix}.{tld}"
    if entity_type == "ipv4":
        octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
        octets = (
            rng.choice(
                range(256**extra_length) if extra_length else octet_ranges[len(old)]
            )
            for old in identity.split(".")
        )
        return ".".join(map(str, octets))
    if entity_type == "card":
        body = identity[0] + _randomize_characters(rng, padded[1:-1])
        return next(
            body + digit
            for digit in "0123456789"
            if _luhn_checksum(body + digit) == _luhn_checksum(identity)
        )
    if entity_type == "iban":
        country = identity[:2]
        account = _randomize_characters(rng, padded[4:])
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
    return _randomize_characters(
        rng, padded, hexadecimal=set(identity.lower()) <= set("0123456789abcdef:-")
    )


def format_surrogate(entity_type: str, surrogate: str, mention: str) -> str:
    """Format a surrogate to match the case, separators and digit script of the mention it replaces."""
    if entity_type in NAME_ENTITY_TYPES:
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if entity_type in ("secret", "ipv4"):
        return surrogate
    if entity_type in ("email", "ipv6"):
        cased = (
            new.upper() if old.isupper() else new
            for old, new in zip(mention.ljust(len(surrogate)), surrogate)
        )
        return surrogate.upper() if mention.isupper() else "".join(cased)
    characters = iter(surrogate)
    formatted = "".join(
        _match_digit_script(next(characters), old) if old.isalnum() else old
        for old in mention
    )
    return formatted + "".join(characters)


def _create_keyed_rng(
    secret: bytes, entity_type: str, identity: str, attempt: int
) -> Random:
    return Random(
        hmac.digest(secret, f"{entity_type}\n{identity}\n{attempt}".encode(), "sha256")
    )


def _generate_name(rng: Random, entity_type: str, identity: str, attempt: int) -> str:
    script = _get_script(identity[0])
    known_names = [
        name.lower()
        for name in GIVEN_NAMES.get(entity_type, ())
        if _get_script(name[0]) == script
    ]
    if known_names and attempt < ATTEMPTS_PER_LENGTH // 2:
        return rng.choice(known_names)
    if entity_type == "family_name":
        suffix = next(
            (suffix for suffix in FAMILY_NAME_SUFFIXES if identity.endswith(suffix)), ""
        )
    else:
        suffix = GIVEN_NAME_SUFFIXES[entity_type].get(script, "")
    consonants, vowels = (
        ALPHABETS_BY_SCRIPT.get(script) or (_get_matching_alphabet(identity[0]),) * 2
    )
    n_syllables = (
        max((len(identity) - len(suffix)) // 2, 2) + attempt // ATTEMPTS_PER_LENGTH
    )
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(n_syllables)
    )
    return (
        stem + (rng.choice(consonants) if entity_type == "family_name" else "") + suffix
    )


def _randomize_characters(rng: Random, original: str, hexadecimal: bool = False) -> str:
    """Replace each digit with a random digit and each letter with a random letter of the same script and case."""

    def randomize_character(old: str) -> str:
        if old.isdecimal():
            return _match_digit_script(rng.choice("0123456789"), old)
        if not old.isalpha():
            return old
        new = rng.choice(
            "abcdef" if hexadecimal else _get_matching_alphabet(old.lower()[0])
        )
        return new.upper() if old.isupper() else new

    return "".join(map(randomize_character, original))


def _match_digit_script(new: str, old: str) -> str:
    return (
        chr(ord(old) - int(old) + int(new))
        if old.isdecimal() and new.isdecimal()
        else new
    )


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


@cache
def _get_matching_alphabet(letter: str) -> str:
    if _get_script(letter) in ALPHABETS_BY_SCRIPT:
        consonants, vowels = ALPHABETS_BY_SCRIPT[_get_script(letter)]
        return (
            vowels if unicodedata.normalize("NFD", letter)[0] in vowels else consonants
        )
    block = map(chr, range(ord(letter) & ~127, (ord(letter) | 127) + 1))
    category = unicodedata.category(letter)
    script = _get_script(letter)
    return "".join(
        char
        for char in block
        if unicodedata.category(char) == category and _get_script(char) == script
    )


def _luhn_checksum(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )
