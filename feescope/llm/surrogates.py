"""Generate synthetic surrogates for entities and format them to match the original text."""

import hmac
import string
import unicodedata
from random import Random

from feescope.llm.entities import GROUPED_KINDS, iban_remainder, luhn_remainder
from feescope.llm.names import (
    ALPHABETS,
    GIVEN_NAME_ENDINGS,
    GIVEN_NAMES,
    SURNAME,
    SURNAME_ENDINGS,
    detect_script,
)

# After this many attempts, the given-name list is assumed to be exhausted and names are synthesized.
_NAME_LIST_ATTEMPTS = 6

# After this many collisions, a format is assumed to be exhausted and surrogates gradually get longer.
_SAME_LENGTH_ATTEMPTS = 32


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Deterministically generate a surrogate with the same kind, script, gender and format as ``value``."""
    rng = _seeded_rng(key, kind, value, attempt)
    extra_length = max(0, attempt - _SAME_LENGTH_ATTEMPTS) // 4
    name_class = (detect_script(value[0]), kind)
    if name_class in GIVEN_NAMES:
        if attempt < _NAME_LIST_ATTEMPTS:
            return rng.choice(GIVEN_NAMES[name_class]).lower()
        vowels, consonants = ALPHABETS[name_class[0]]
        stem = "".join(
            map(rng.choice, [consonants, *[vowels, consonants] * (1 + extra_length)])
        )
        return stem + rng.choice(GIVEN_NAME_ENDINGS[name_class])

    def randomize(part: str) -> str:
        pad_char = next((char for char in reversed(part) if char.isalnum()), "x")
        return _scramble(part + pad_char * extra_length, rng)

    match kind:
        case "email":
            local_part, domain = value.rsplit("@", 1)
            domain_name, tld = domain.rsplit(".", 1)
            return f"{randomize(local_part)}@{_scramble(domain_name, _seeded_rng(key, 'domain', domain, 0))}.{tld}"
        case "card":
            digits = value[0] + randomize(value[1:-1])
            return digits + str(-luhn_remainder(digits + "0") % 10)
        case "iban":
            country, account = value[:2], randomize(value[4:])
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
        case "phone":
            return ("0" if value[0] == "0" else rng.choice("23456789")) + randomize(
                value[1:]
            )
        case "ipv4":
            widths = (0 if extra_length else len(octet) for octet in value.split("."))
            octet_ranges = {0: (0, 255), 1: (1, 9), 2: (10, 99), 3: (128, 223)}
            return ".".join(str(rng.randint(*octet_ranges[width])) for width in widths)
        case "ipv6" | "mac" | "secret" if set(value) <= set(string.hexdigits + ":-"):
            digits = "0123456789ABCDEF" if value.isupper() else "0123456789abcdef"
            digits = string.digits if kind == "secret" and value.isdigit() else digits
            return "".join(
                c if c in ":-" else rng.choice(digits)
                for c in value + "0" * extra_length
            )
        case _:
            suffixes = SURNAME_ENDINGS if kind == SURNAME else ()
            suffix = next(
                (suffix for suffix in suffixes if value[2:].endswith(suffix)), ""
            )
            return randomize(value.removesuffix(suffix)) + suffix


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format the surrogate with the original's case and, for numbers, its grouping and digit script."""
    if kind in GROUPED_KINDS:
        new_chars = iter(surrogate)
        formatted = [
            _match_digit_script(char, next(new_chars)) if char.isalnum() else char
            for char in original
        ]
        surrogate = "".join([*formatted, *new_chars])
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if len(original) != len(surrogate):
        return surrogate.title() if original[0].isupper() else surrogate
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(original, surrogate)
    )


def _match_digit_script(old: str, new: str) -> str:
    return (
        chr(ord(old) - int(old) + int(new))
        if old.isdecimal() and new.isdecimal()
        else new
    )


def _seeded_rng(key: bytes, kind: str, value: str, attempt: int) -> Random:
    return Random(hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), "sha256"))


def _scramble(text: str, rng: Random) -> str:
    return "".join(rng.choice(_replacement_alphabet(char)) for char in text)


def _replacement_alphabet(char: str) -> str:
    """Return the characters that can replace ``char``.

    Digits map to digits, and letters to vowels or consonants of the same script and case.
    Any other character maps to itself.
    """
    if char.isdecimal():
        return "".join(_match_digit_script(char, digit) for digit in string.digits)
    if not char.isalpha():
        return char
    script = detect_script(char)
    if script in ALPHABETS:
        vowels, consonants = ALPHABETS[script]
        letters = (
            vowels
            if unicodedata.normalize("NFD", char.lower())[0] in vowels
            else consonants
        )
        return letters.upper() if char.isupper() else letters
    nearby_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    category = unicodedata.category(char)
    return "".join(
        c
        for c in nearby_chars
        if detect_script(c) == script and unicodedata.category(c) == category
    )
