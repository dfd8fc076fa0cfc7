"""Finding personal data in text: addresses, secrets, numbers and people's names."""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# What counts as personal data besides names, in order of precedence; the first group is what gets replaced.
PATTERNS = {
    "email": r"(?<![\w.%+-])[.%+-]*(\w[\w.%+-]*@[\w-]+(?:\.[\w-]+)+)",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)((?=[\w+/-]*\d)[\w+/-]{8,})",
    "card": r"(?<!\w)(\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4})(?!\w)",
    "ip": rf"(?<![\w.])((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)",
    "ssn": r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])",
    "phone": r"(?<![\w.])((?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4})(?!\w)",
}
# Words before a name, by the gender they tell; "u" leaves it open.
TITLES = {"m": ("Mr", "Sir", "Herr", "Señor", "Monsieur", "Господин", "Κύριος"),
          "f": ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа", "Κυρία"),
          "u": ("Dr", "Prof", "Professor", "Доктор", "My name is", "my name is", "Name:")}
# Names that are ordinary words too; at the start of a sentence these are taken for the word.
ORDINARY_WORDS = frozenset("""
    art baker bell bill bishop black brown bush carpenter church cook cross day dean drew faith field fisher fox frank
    gene grace grant gray green hall hill hope hunter joy king lane law long major mark marsh may miller moon page
    park penny pope price rich rose short smart stone summer taylor turner ward wells west white will wise wolf wood young""".split())
# After these a capitalised word is no untitled name: "the Brown bear".
ARTICLES = frozenset("the a an this that these those every no der die das ein eine le la les un une el los las una".split())

_COMPILED = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
_NEEDS = {"email": re.compile("@"), "secret": re.compile("(?i)token|secret|passw|api")}
_DIGITS = re.compile(r"\d[\d ().-]{5}")
_CAPITAL = "".join(c for c in map(chr, range(0x41, 0x530)) if c.isupper())
_NAME = rf"[{_CAPITAL}][\w'’-]*(?:[ \t][{_CAPITAL}][\w'’-]+){{0,3}}"
_TITLED = {gender: re.compile(rf"(?<!\w)(?:{'|'.join(titles)})\.?[ \t]+({_NAME})") for gender, titles in TITLES.items()}
_WORD = re.compile(r"\w+(?:['’-]\w+)*")
_SENTENCE_END = re.compile(r"[.?!:\n\"“„«]")

Entity = tuple[int, int, str]


class _Ranges:
    """Disjoint entities in order, to test new ones against."""

    def __init__(self, found: list[Entity]):
        self.found = sorted(found)
        self.starts = [start for start, _, _ in self.found]

    def free(self, start: int, end: int) -> bool:
        at = bisect.bisect_left(self.starts, end)
        return not at or self.found[at - 1][1] <= start


def _base(word: str) -> str:
    return re.sub("['’]s?$", "", word)


def _titled_names(text: str, taken: _Ranges) -> Iterator[tuple[int, str, str]]:
    """(start, word, part) of the given and family names after titles."""
    for gender, pattern in _TITLED.items():
        if not any(title in text for title in TITLES[gender]):
            continue
        for match in pattern.finditer(text):
            words = list(_WORD.finditer(text, *match.span(1)))
            for word in words:
                name = _base(word[0])
                known = gender if gender != "u" else "f" if name[-1].lower() in "aаяαη" else "m"
                if taken.free(*word.span()):
                    yield word.start(), name, "family" if word is words[-1] else f"given-{known}"


def _names(text: str, taken: _Ranges) -> list[Entity]:
    """Names after titles, and the other places where the text means the same people."""
    parts: dict[int, Entity] = {}
    kinds: dict[str, str] = {}
    for start, name, part in _titled_names(text, taken):
        part = kinds.setdefault(name, part)
        kinds.setdefault(name.upper(), part)
        parts.setdefault(start, (start, start + len(name), part))
    if not parts:
        return []
    words = list(_WORD.finditer(text))
    for i, match in enumerate(words):
        name, start = _base(match[0]), match.start()
        if name not in kinds or start in parts or not taken.free(*match.span()):
            continue
        before = words[i - 1] if i else None
        gap = text[before.end():start] if before else "\n"
        beside = (gap == " " and _base(before[0]) in kinds
                  or i + 1 < len(words) and text[match.end():words[i + 1].start()] == " " and _base(words[i + 1][0]) in kinds)
        ordinary = name.lower() in ORDINARY_WORDS and (_SENTENCE_END.search(gap) or name.isupper())
        if beside or not ordinary and not (before and before[0].lower() in ARTICLES):
            parts[start] = start, start + len(name), kinds[name]
    return list(parts.values())


def find_entities(text: str) -> list[Entity]:
    """(start, end, kind) of all entities, in order and without overlaps."""
    taken = _Ranges([])
    numbers = _DIGITS.search(text) is not None
    for kind, pattern in _COMPILED.items():
        if _NEEDS[kind].search(text) if kind in _NEEDS else numbers:
            new = [(*match.span(1), kind) for match in pattern.finditer(text) if taken.free(*match.span(1))]
            taken = _Ranges(taken.found + new) if new else taken
    return sorted(taken.found + _names(text, taken))


def canonical(kind: str, value: str) -> str:
    """The form in which mentions of one entity are equal, whatever their case and separators."""
    if kind in ("card", "phone", "ssn"):
        return "".join(str(int(c)) for c in re.sub(r"\D", "", value))
    if kind == "ip":
        return ".".join(str(int(octet)) for octet in value.split("."))
    return value if kind == "secret" else value.lower()
