"""Detect personally identifiable information (PII) and credentials in text."""

import ipaddress
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from feescope.llm.names import GIVEN_NAMES, SURNAME, TITLES

# Entity kinds normalized to letters and digits only, ignoring spacing and punctuation.
GROUPED_KINDS = ("phone", "card", "ssn", "iban", "mac")


@dataclass(frozen=True)
class Mention:
    """A detected entity span. ``value`` is normalized, so all formats of an entity share one value."""

    start: int
    end: int
    kind: str
    value: str


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``pattern`` runs only on texts matching ``cue``, a vectorized RE2 prefilter."""

    kind: str
    cue: str
    pattern: str
    confirm: Callable[[str], bool] = bool


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_host_address(text: str) -> bool:
    try:
        return str(ipaddress.ip_address(text)) not in ("0.0.0.0", "127.0.0.1")
    except ValueError:
        return False


_DIGIT_SEQUENCE_PATTERN = r"\pN[ .:()-]{0,2}\pN[ .:()-]{0,2}\pN[ .:()-]{0,2}\pN"
_HEX_GROUPS = r"[0-9A-Fa-f][:-][0-9A-Fa-f]{0,4}[:-]"
_ALONE = r"(?<!\w|\d[.,-])"
_ENDS = r"(?!\w|[.,-]\d)"

# Access key prefixes of well-known services, and common identifiers for credentials.
_KEY_PREFIXES = r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|[sr]k_test_|sk-|eyJ"
_CREDENTIAL_KEYWORDS = r"(?i:password|passwd|pwd|passwort|secret|token|(?:api|access|secret|private)[_-]?key)"

# \K excludes the preceding text from the match, so country codes and key prefixes are preserved.
RULES = (
    Rule(
        "secret",
        "PRIVATE KEY-",
        r"-BEGIN [A-Z ]*PRIVATE KEY-----\s*\K[\w+/=]++(?:\s++[\w+/=]++)*+",
    ),
    Rule(
        "secret",
        _KEY_PREFIXES,
        rf"\b(?:{_KEY_PREFIXES})\K[\w-]{{16,}}+(?:\.[\w-]{{16,}}+)*+",
    ),
    Rule(
        "secret",
        "[=:]",
        rf"""{_CREDENTIAL_KEYWORDS}["']? ?[=:] ?["']\K[^\s"']{{6,}}+(?=["'])""",
    ),
    Rule(
        "secret",
        "[=:]",
        rf"""{_CREDENTIAL_KEYWORDS}(?:=| ?[=:] ?(?=\S{{0,80}}\d))\K[^\s"'&,;<>()]{{5,}}\w""",
    ),
    Rule(
        "secret",
        "[0-9A-Fa-f]{16}",
        rf"{_CREDENTIAL_KEYWORDS}\W{{1,16}}+\K\p{{AHex}}{{16,}}+(?!\w)",
    ),
    Rule("secret", "Bearer ", r"\bBearer \K[\w.~+/-]{19,}\w"),
    Rule("secret", "@", r"://[^\s:/@]{1,64}:\K[^\s/@]{1,128}(?=@)"),
    Rule(
        "email",
        "@",
        r"(?<![\w%+-])\w[\w.%+-]{0,127}+@(?:[\w-]{1,63}\.){1,8}\pL{2,24}(?!\w)",
    ),
    Rule(
        "iban",
        _DIGIT_SEQUENCE_PATTERN,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        lambda value: iban_remainder(value) == 1,
    ),
    Rule(
        "card",
        _DIGIT_SEQUENCE_PATTERN,
        _ALONE
        + r"(?:[2-6]\d{12,18}|\d{16}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))"
        + _ENDS,
        lambda value: luhn_remainder(value) == 0,
    ),
    Rule("ssn", _DIGIT_SEQUENCE_PATTERN, _ALONE + r"\d{3}-\d\d-\d{4}" + _ENDS),
    Rule(
        "ipv4",
        _DIGIT_SEQUENCE_PATTERN,
        r"(?<!\w|\d\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.\d)",
        _is_host_address,
    ),
    Rule(
        "mac",
        _HEX_GROUPS,
        r"(?<![\w:-])\p{AHex}{2}([:-])(?:\p{AHex}{2}\1){4}\p{AHex}{2}(?!\w|\1\w)",
    ),
    Rule(
        "ipv6",
        _HEX_GROUPS,
        r"(?<![\w:])\p{AHex}{4}(?:::?\p{AHex}{1,4}){1,7}(?!\w|:\w)",
        _is_host_address,
    ),
    Rule(
        "phone",
        _DIGIT_SEQUENCE_PATTERN,
        _ALONE + r"(?:1[.-]?)?\K(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}" + _ENDS,
    ),
    Rule(
        "phone",
        _DIGIT_SEQUENCE_PATTERN,
        r"(?<![\w+])\+(?:1[ .-]?\K\(?\d(?:[ .()-]{0,2}\d){9})(?!\w)",
    ),
    Rule(
        "phone",
        _DIGIT_SEQUENCE_PATTERN,
        r"(?<![\w+])\+(?:7|(?!1)\d\d)[ .-]?\K\(?\d(?:[ .()-]{0,2}\d){6,11}(?!\w)",
    ),
    Rule(
        "phone",
        _DIGIT_SEQUENCE_PATTERN,
        _ALONE + r"0(?:\d([ .])\d\d(?:\1\d\d){3}|\d{2,4} \d{3,4} ?\d{4})" + _ENDS,
    ),
    Rule(
        "street",
        r"\d \p{Lu}",
        r"\b\d{1,5}(?: \p{Lu}\p{Ll}{1,30}){1,3}(?= (?:Street|Avenue|Road|Boulevard|Lane|Ave|Rd|Blvd)\b)",
    ),
)

_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?[\pL\pM]{1,30}(?:-\p{Lu}[\pL\pM]{1,30})?(?!\w)"


class EntityFinder:
    """Detects entities matching ``RULES``, and person names from a title or a known given name plus surname.

    ``extra_given_names`` maps additional given names to ``names.FEMALE`` or ``names.MALE``.
    """

    def __init__(self, extra_given_names: Mapping[str, str]):
        builtin_names = {
            name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names
        }
        self._given = builtin_names | dict(extra_given_names)
        title_pattern = "|".join(TITLES)
        given_name_pattern = "|".join(map(regex.escape, self._given))
        self._name_cue = rf"(?:{title_pattern})\.? \p{{Lu}}|{given_name_pattern}"
        self._word = regex.compile(
            rf"\b(?:{_NAME_WORD}|\p{{Lo}}[\pL\pM]{{1,30}}(?!\w))"
        )
        self._title_before = regex.compile(rf"(?<=\b({title_pattern})\.? )")
        self._rest_of_name = regex.compile(
            rf"(?: \p{{Lu}}\.| van| von)? ({_NAME_WORD})"
        )
        self._patterns = [regex.compile(rule.pattern) for rule in RULES]

    def find(self, texts: pa.Array) -> Iterator[list[Mention]]:
        """Yield each text's mentions in order, resolving overlaps by earliest start, then longest span."""
        prefilters = {self._name_cue, *(rule.cue for rule in RULES)}
        prefilter_masks = {
            cue: np.asarray(pc.match_substring_regex(texts, cue).fill_null(False))
            for cue in prefilters
        }
        for row, is_candidate in enumerate(
            np.any(list(prefilter_masks.values()), axis=0)
        ):
            if not is_candidate:
                yield []
                continue
            text = texts[row].as_py()
            mentions = (
                list(self._names(text)) if prefilter_masks[self._name_cue][row] else []
            )
            for rule, pattern in zip(RULES, self._patterns, strict=True):
                if prefilter_masks[rule.cue][row]:
                    candidates = (
                        _build_mention(match, rule.kind)
                        for match in pattern.finditer(text)
                    )
                    mentions += (
                        mention for mention in candidates if rule.confirm(mention.value)
                    )
            yield _drop_overlapping_mentions(mentions)

    def _names(self, text: str) -> Iterator[Mention]:
        """Find person names. A word identified as part of a name is tagged throughout the text."""
        words = list(self._word.finditer(text))
        kind_by_word = {}
        for word in words:
            given_name_kind = self._given.get(word[0])
            title = self._title_before.match(text, word.start())
            if word[0] in TITLES or not (given_name_kind or title):
                continue
            if surname_match := self._rest_of_name.match(text, word.end()):
                kind_by_word[word[0].lower()] = given_name_kind or TITLES[title[1]]
                kind_by_word.setdefault(surname_match[1].lower(), SURNAME)
            elif title:
                kind_by_word.setdefault(word[0].lower(), SURNAME)
            elif not word[0].istitle():
                # Caseless scripts have no capitalization to mark a surname, so accept the given name alone.
                kind_by_word[word[0].lower()] = given_name_kind
        return (
            _build_mention(word, kind_by_word[word[0].lower()])
            for word in words
            if word[0].lower() in kind_by_word
        )


def _build_mention(match: "regex.Match", kind: str) -> Mention:
    value = match[0] if kind == "secret" else match[0].lower()
    if kind in GROUPED_KINDS:
        value = "".join(
            str(int(c)) if c.isdecimal() else c for c in value if c.isalnum()
        )
    return Mention(*match.span(), kind, value)


def _drop_overlapping_mentions(mentions: list[Mention]) -> list[Mention]:
    non_overlapping = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping
