"""Detect personal data (PII) in text and generate surrogates of the same kind, gender, script and format."""

import hashlib
import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import regex

# Common given names by kind and script.
GIVEN_NAMES = {
    (
        "female_name",
        "LATIN",
    ): """alice amanda ana anna barbara camille carmen charlotte claire elena elizabeth emily
        emma fatima hannah helen isabel jane jennifer jessica julia karen laura linda lisa lucia margaret maria marie
        mary monika nancy olivia patricia petra priya rachel sarah sofia sophie susan ursula""".split(),
    (
        "male_name",
        "LATIN",
    ): """ahmed andrew antonio bob brian carlos charles daniel david edward françois george hans
        henry jacques james javier john josé joseph juan kevin klaus lukas luis marco matthew michael miguel mohammed
        paul pedro peter pierre richard robert stefan steven thomas william wolfgang""".split(),
    (
        "female_name",
        "CYRILLIC",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "male_name",
        "CYRILLIC",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("female_name", "GREEK"): "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    ("male_name", "GREEK"): "γιώργος δημήτρης ιωάννης κώστας νίκος παναγιώτης".split(),
}

# Vowels, consonants, and the female and male given-name suffixes, by script.
_LETTERS_BY_SCRIPT = {
    "LATIN": ("aeiou", "bdfghklmnprstvz", "a", "o"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрст", "а", "ий"),
    "GREEK": ("αειου", "βγδκλμνπρτφχ", "α", "ος"),
}

# Surname suffixes that indicate gender.
_SURNAME_SUFFIXES = (
    "ова",
    "ева",
    "ина",
    "ская",
    "ов",
    "ев",
    "ин",
    "ский",
    "ος",
    "ης",
    "ου",
    "ska",
    "ski",
)

_TITLES = {
    **dict.fromkeys(("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr"), "male_name"),
    **dict.fromkeys(
        ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"), "female_name"
    ),
    **dict.fromkeys(("Dr", "Prof"), "given_name"),
}

# Given names of unknown gender use the kind given_name instead.
GENDERED_KINDS = ("female_name", "male_name")

KIND_BY_NAME = {
    name.capitalize(): kind
    for (kind, _), names in GIVEN_NAMES.items()
    for name in names
}

_EMAIL_PATTERN = re.compile(r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,}")
_IPV6_PATTERN = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMERIC_ID_PATTERN = re.compile(
    rf"""(?<![\w+])(?<!\d\.)(?:
        (?P<ipv4>(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN})
      | (?P<iban>[A-Z]{{2}}\d\d(?:\ ?[A-Z0-9]{{4}}){{3,7}}(?:\ ?\d{{1,3}})?)
      | (?P<card>\d{{4}}(?:[ -]\d{{4}}){{3}} | \d{{4}}[ -]\d{{6}}[ -]\d{{5}} | \d{{15,16}})
      | (?P<national_id>\d{{3}}-\d\d-\d{{4}})
      | (?:\+?1[ .-]?)?(?P<phone>(?:\(\d{{3}}\)\ ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})
      | \+(?:[17]|\d{{2,3}}?)[ .-]?(?P<foreign_phone>\(?\d(?:[ .()-]{{0,2}}\d){{6,11}})
    )(?!\w|\.\d)""",
    re.VERBOSE | re.ASCII,
)
_CAPITALISED_WORD_PATTERN = regex.compile(
    r"\p{Lu}(?<!\w.)(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+(?!\w)"
)


class Mention(NamedTuple):
    """A text span that refers to an entity. All mentions of one entity have the same ``kind`` and ``entity``."""

    start: int
    end: int
    kind: str
    entity: str
    surface: str


def find_mentions(
    text: str, kind_by_name: Mapping[str, str] = KIND_BY_NAME
) -> list[Mention]:
    """Return the mentions in ``text`` in order, resolving overlaps by earliest start and then longest span."""
    mentions = []
    spans = [*_find_identifiers(text), *_find_names(text, kind_by_name)]
    for start, end, kind in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not mentions or start >= mentions[-1].end:
            mentions.append(
                Mention(
                    start,
                    end,
                    kind,
                    _normalize_entity(kind, text[start:end]),
                    text[start:end],
                )
            )
    return mentions


def _find_identifiers(text: str) -> Iterator[tuple[int, int, str]]:
    if "@" in text:
        yield from ((*match.span(), "email") for match in _EMAIL_PATTERN.finditer(text))
    if any(digit in text for digit in string.digits):
        for match in _NUMERIC_ID_PATTERN.finditer(text):
            yield *match.span(match.lastgroup), match.lastgroup.removeprefix("foreign_")
        if ":" in text:
            yield from (
                (*match.span(), "ipv6")
                for match in _IPV6_PATTERN.finditer(text)
                if _is_ipv6(match[0])
            )


def _is_ipv6(text: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(text)) >> 125 > 0
    except ValueError:
        return False


def _find_names(
    text: str, kind_by_name: Mapping[str, str]
) -> Iterator[tuple[int, int, str]]:
    """Detect people by a title or known given name followed by another name, then yield each occurrence of either name."""
    distinct_words = set(_CAPITALISED_WORD_PATTERN.findall(text))
    if distinct_words.isdisjoint(_TITLES) and kind_by_name.keys().isdisjoint(
        distinct_words
    ):
        return
    words = list(_CAPITALISED_WORD_PATTERN.finditer(text))

    def get_next_name(i: int, separators: tuple[str, ...] = (" ",)) -> str | None:
        is_adjacent = (
            i + 1 < len(words)
            and text[words[i].end() : words[i + 1].start()] in separators
        )
        return (
            words[i + 1][0]
            if is_adjacent and words[i + 1][0] not in (words[i][0], *_TITLES)
            else None
        )

    def record_name(name: str | None, kind: str) -> None:
        if name not in detected_kinds or (
            detected_kinds[name] == "given_name" and kind in GENDERED_KINDS
        ):
            detected_kinds[name] = kind

    detected_kinds: dict[str | None, str] = {}
    for i, word in enumerate(match[0] for match in words):
        if word in _TITLES and (name := get_next_name(i, (" ", ". "))):
            surname = get_next_name(i + 1)
            record_name(
                name,
                kind_by_name.get(name, _TITLES[word] if surname else "family_name"),
            )
            record_name(surname, "family_name")
        elif word in kind_by_name and (surname := get_next_name(i)):
            record_name(word, kind_by_name[word])
            record_name(surname, kind_by_name.get(surname, "family_name"))
    yield from (
        (*word.span(), detected_kinds[word[0]])
        for word in words
        if word[0] in detected_kinds
    )


def _normalize_entity(kind: str, surface: str) -> str:
    if kind in ("phone", "card", "national_id", "iban"):
        return "".join(filter(str.isalnum, surface))
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in surface.split("."))
    return str(ipaddress.IPv6Address(surface)) if kind == "ipv6" else surface.lower()


def in_format_of(kind: str, surface: str, surrogate: str) -> str:
    """Format a surrogate to match the separators or capitalisation of the original mention."""
    if kind in ("phone", "card", "national_id", "iban"):
        chars = iter(surrogate)
        return "".join(next(chars) if char.isalnum() else char for char in surface)
    if kind.endswith("_name"):
        return surrogate.title()
    return (
        surrogate.upper()
        if surface.isupper()
        else surrogate.capitalize() if surface[0].isupper() else surrogate
    )


class _KeyedRandom:
    """HMAC-seeded pseudorandom generator whose output can only be reproduced with the key."""

    def __init__(self, key: bytes, message: str):
        seed = hmac.digest(key, message.encode(), "sha256")
        self._bytes = iter(hashlib.shake_256(seed).digest(4 * len(message) + 256))

    def one_of(self, choices: Sequence):
        return choices[(next(self._bytes) << 8 | next(self._bytes)) % len(choices)]

    def like(self, text: str) -> str:
        """Replace digits with random digits and letters with ones of the same script and case. Known vowels map to vowels."""
        return "".join(map(self._like, text))

    def _like(self, char: str) -> str:
        if not char.isalpha():
            return self.one_of(string.digits) if char.isalnum() else char
        if _detect_script(char) not in _LETTERS_BY_SCRIPT:
            return self.one_of(_same_script_letters(char))
        vowels, consonants, *_ = _LETTERS_BY_SCRIPT[_detect_script(char)]
        letter = self.one_of(
            vowels
            if unicodedata.normalize("NFD", char.lower())[0] in vowels
            else consonants
        )
        return letter.upper() if char.isupper() else letter


def _detect_script(text: str) -> str:
    return unicodedata.name(text[0], "").partition(" ")[0]


def _same_script_letters(letter: str) -> Sequence[str]:
    """Return nearby Unicode letters of the same script and case, falling back to ASCII lowercase if there are too few."""
    char_class = (unicodedata.category(letter), _detect_script(letter))
    block_start = ord(letter) // 128 * 128
    block_chars = map(chr, range(block_start, block_start + 128))
    candidates = [
        char
        for char in block_chars
        if (unicodedata.category(char), _detect_script(char)) == char_class
    ]
    return candidates if len(candidates) >= 5 else string.ascii_lowercase


def propose(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """Generate a candidate surrogate for an entity. Later attempts sample a larger space to resolve collisions quickly."""
    rng = _KeyedRandom(key, f"{kind}:{attempt}:{entity}")
    if kind.endswith("_name"):
        return _generate_surrogate_name(rng, kind, entity, attempt)
    if kind == "email":
        prefix, _, tld = entity.rpartition(".")
        return f"{rng.like(entity[0] * (attempt // 4) + prefix)}.{tld}"
    if kind == "ipv4":
        ranges_by_length = (range(256), range(1, 10), range(10, 100), range(100, 224))
        return ".".join(
            str(rng.one_of(ranges_by_length[len(octet) * (attempt < 4)]))
            for octet in entity.split(".")
        )
    if kind == "ipv6":
        # Use 2001:db8::/32, the prefix reserved for documentation.
        return str(
            ipaddress.IPv6Address(
                b"\x20\x01\x0d\xb8" + bytes(rng.one_of(range(256)) for _ in range(12))
            )
        )
    if kind == "card":
        payload = entity[0] + rng.like(entity[1:-1])
        luhn_sum = sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(payload))
        )
        return f"{payload}{-luhn_sum % 10}"
    if kind == "iban":
        account = rng.like(entity[4:])
        remainder = (
            int("".join(str(int(char, 36)) for char in f"{account}{entity[:2]}00")) % 97
        )
        return f"{entity[:2]}{98 - remainder:02}{account}"
    return rng.like(entity)


def _generate_surrogate_name(
    rng: _KeyedRandom, kind: str, name: str, attempt: int
) -> str:
    script = _detect_script(name)
    if script not in _LETTERS_BY_SCRIPT:
        return rng.like(name[0] * (attempt // 4) + name)
    if (kind, script) in GIVEN_NAMES and attempt < 3:
        return rng.one_of(GIVEN_NAMES[kind, script])
    vowels, consonants, female_suffix, male_suffix = _LETTERS_BY_SCRIPT[script]
    surname_suffix = next(
        (suffix for suffix in _SURNAME_SUFFIXES if name.endswith(suffix)), ""
    )
    syllables = "".join(
        rng.one_of(consonants) + rng.one_of(vowels) for _ in range(2 + attempt // 4)
    )
    return (
        syllables
        + rng.one_of(consonants)
        + {"female_name": female_suffix, "male_name": male_suffix}.get(
            kind, surname_suffix
        )
    )
