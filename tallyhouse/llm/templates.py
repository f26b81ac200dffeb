"""Normalize text to a template in which numbers, names and units are typed slots.

A token is a 64-bit integer: the high bits hash its case-folded value and the low two bits hold its type.
"""

import unicodedata
from array import array

import numpy as np
import regex
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.workers import MemoCache, get_or_build_model

LITERAL, NUMBER, NAME, UNIT = range(4)
TOKEN_TYPE_MASK = 0b11

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half""".split()
# Units of length, mass, volume, time and currency, split by whether the plural is formed by adding "s".
COUNTED_UNITS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram kilogram
    ton tonne ounce pound lb milliliter liter litre cup pint quart gallon second minute hour day week month year cent
    dollar euro rupee degree""".split()
OTHER_UNITS = "mm cm km inch inches foot feet ft mg kg oz ml mph kph percent usd eur gbp inr yen".split()
# Symbols and letters that count as units only when attached to a number, as in $5 or 5m.
ATTACHED_UNITS = "$ € £ ¥ ₹ % ° m g l s h".split()
# Common English sentence starters, which are not treated as names when capitalized.
SENTENCE_STARTERS = """a after all an and as at before but by calculate each every find for from given he her his how i if in it
    of on she so suppose that the then there they this to we what when where which who why with you""".split()

_TOKEN_TYPES = {
    **dict.fromkeys(SENTENCE_STARTERS, LITERAL),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **dict.fromkeys(
        [*COUNTED_UNITS, *(f"{unit}s" for unit in COUNTED_UNITS), *OTHER_UNITS], UNIT
    ),
}
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TOKEN_REGEX = regex.compile(
    rf"(?V1)\d+(?:[.,:/]\d+)*|[{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+|[\p{{Sc}}%°]"
)


def tokenize_text(text: bytes) -> np.ndarray:
    """Tokenize a text, discarding punctuation and whitespace."""
    return np.frombuffer(
        get_or_build_model(MemoCache, _tokenize_word).join(text.split()), np.uint64
    )


def to_template(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the template symbols, with each slot reduced to its type, and the corresponding tokens.

    Adjacent slots of the same type are collapsed into one, so "twenty five" matches "7".
    """
    token_types = tokens & TOKEN_TYPE_MASK
    is_literal = token_types == LITERAL
    keep_mask = np.ones(len(tokens), bool)
    keep_mask[1:] = is_literal[1:] | (token_types[1:] != token_types[:-1])
    return np.where(is_literal, tokens, token_types)[keep_mask], tokens[keep_mask]


def _tokenize_word(word: bytes) -> bytes:
    normalized = unicodedata.normalize("NFKC", word.decode(errors="replace"))
    if word.rstrip(b".,").isalpha():
        return array("Q", [_encode_token(normalized.rstrip(".,"), False)]).tobytes()
    tokens = _TOKEN_REGEX.findall(normalized)
    has_number = any(token[0].isdigit() for token in tokens)
    return array(
        "Q",
        (
            _encode_token(token, has_number)
            for token in tokens
            if has_number or token[0].isalpha()
        ),
    ).tobytes()


def _encode_token(token: str, attached_to_number: bool) -> int:
    value = token.casefold()
    if token[0].isdigit():
        token_type = NUMBER
    elif attached_to_number and value in ATTACHED_UNITS:
        token_type = UNIT
    else:
        token_type = _TOKEN_TYPES.get(
            value, NAME if token[0].isupper() and not token.isupper() else LITERAL
        )
    return xxh3_64_intdigest(value.encode()) & ~TOKEN_TYPE_MASK | token_type
