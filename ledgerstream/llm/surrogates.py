"""Replacing personal data by made-up data of the same kind.

Every entity (mail address, phone, card or social security number, network
address, secret, person's name) gets a surrogate that depends on a key and on the
entity alone, so it is the same wherever the entity occurs. The surrogate keeps type
and format: digits stay digits, letters stay letters of their script and case,
card numbers keep their check sum, given names keep their gender.

Surrogates never collide. All strings of one format form a cycle in an order
that the key determines, and an entity's surrogate is the next string of the cycle that
passes the same checks. Different entities therefore get different
surrogates, and none keeps its own.
"""

from __future__ import annotations

import hmac
import re
import secrets
from collections.abc import Callable, Hashable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.staging import unused_name

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Letters beyond a to z that mailboxes, domains and secrets are written in.
OTHER_LETTERS = ["àáâãäåæçèéêëìíîïñòóôõöøùúûüý", "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюя"]
CHARACTERS = (LOWER, UPPER, DIGITS, *OTHER_LETTERS, *[letters.upper() for letters in OTHER_LETTERS])
#: Letters that stand for each other in names: vowels and consonants of each script.
NAME_LETTERS = ["aeiou", "bcdfghjklmnprstvwz", "äöü", "áéíóú", "аеиоу", "бвгдзклмнпрст"]

#: Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): "Alice Amelia Anna Barbara Charlotte Christine Elena Emily Emma Hannah Isabella Jennifer Julia Katharina Laura Linda Lucia Maria Mary Olivia Patricia Sarah Sofia Sophie Susan",
    ("latin", "male"): "Alexander Andreas Antonio Benjamin Carlos Charles Daniel David Felix George Henry James Jean John Joseph Lucas Martin Michael Paul Peter Richard Robert Stefan Thomas William",
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    ("cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей Юрий",
}
_GROUP = {name: names.split() for names in GIVEN_NAMES.values() for name in names.split()}

#: Endings of Slavic surnames, most of which tell the gender.
_ENDING = re.compile("(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский)$")
#: Telephone country codes of two digits; 1 and 7 are the only ones of one digit, all others have three.
TWO_DIGIT_COUNTRIES = ("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
                       "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98").split()

PATTERNS: dict[str, re.Pattern] = {
    "email": re.compile(r"(?<![\w.+%-])[\w.+%-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}(?![\w-])"),
    "secret": re.compile(r"(?i:(?<![^\W_])(?:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?|\bbearer )([^\s\"',;]{6,})"),
    "access_key": re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)(?=[A-Z0-9]{16}(?![A-Za-z0-9]))|(?:gh[pousr]_|github_pat_|xox[abprs]-|sk-)(?=[\w-]{20}))([\w-]+)"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "address6": re.compile(r"(?<![\w:.])(?=[^\W_:]*+:[\w:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"),
    "address": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
    "card": re.compile(r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w]|-\d)"),
    "social_security": re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d]|-\d)"),
    "phone": re.compile(r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{2,4}(?:[ .-]?\d{2,4}){1,4})|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|0\d{2,4}[ /-]\d{6,8})(?!\d)"),
}
_NAME = r"(?=[^\W\d_])[A-ZÀ-ÞА-Я][^\W\d_]{1,40}(?:[-'][A-ZÀ-ÞА-Я][^\W\d_]{1,40})?(?![^\W_])"
#: What tells a person's name: a listed given name with a surname, unless a place bears them, or before a verb of speech, a title before it, or the end of a letter.
_LISTED = "(?P<given>" + "|".join(sorted(_GROUP, key=len, reverse=True)) + ")"
PEOPLE = [
    re.compile(rf"(?<!Santa )(?<!San )(?<!Saint )(?<!St\. ){_LISTED} (?P<surname>{_NAME})"
               r"(?! (?:Bridge|Street|Avenue|Road|Square|Park|Station|Airport|University|College|School|Hospital|Church|Museum|Library|Center|Centre|Island|Hotel)\b)"),
    re.compile(rf"{_LISTED}(?P<surname>(?!))? (?:said|says|told|asked|wrote|writes|replied|answered|called|thinks|lives|works)\b"),
    re.compile(r"\b(?:(?:Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|M(?=\.)|Mme|Mlle|Monsieur|Madame|Señora?|Sra|(?<=[Ee]l )Sr|Господин|Госпожа)\.? )++"
               rf"(?:(?P<given>{_NAME}) )?(?P<surname>{_NAME})"),
    re.compile(r"(?i:\b(?:regards|sincerely|yours(?: truly| faithfully)?+|cheers|grüßen?|cordialement|saludos|atentamente|уважением))(?:, ?|,?[ \t]*\r?\n)\s{0,3}"
               rf"(?P<given>{_NAME})(?: (?P<surname>{_NAME}))?(?=[ \t]*(?:[\r\n,.(<\0]|$))"),
]
#: Two names in a row, which a mailbox of the same text may confirm.
PAIR = re.compile(rf"(?<!\w)(?P<given>{_NAME})(?= (?P<surname>{_NAME}))")
#: A kind is only looked for in texts that hold one of these.
SIGNS = {"email": ["@"], "secret": ["=", ":", "earer "], "access_key": ["AKIA", "ASIA", "gh", "xox", "sk-"], "address6": [":"]}
#: Kinds that hold digits.
WITH_DIGITS = {"account", "address", "address6", "card", "social_security", "phone"}
#: Longer strings get their surrogate piece by piece.
PIECE = 200


class Surrogates:
    """Keyed surrogates of single entities."""

    def __init__(self, key: str):
        self.key = key.encode()
        self.next = lru_cache(100_000)(self._next)

    def _shuffled(self, value: int, size: int, tweak: str, back: bool = False) -> int:
        """A keyed permutation of 0..size-1: Feistel rounds, walked until they fall inside."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in reversed(range(6)) if back else range(6):
                source = left if back else right
                digest = hmac.digest(self.key, f"{tweak}:{size}:{turn}:{source}".encode(), "sha256")
                mixed = int.from_bytes(digest * (half // 256 + 1)) & mask
                left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
            value = left << half | right
            if value < size:
                return value

    def _next(self, text: str, kind: str, alphabets: tuple[str, ...], checks: Callable[[str], Hashable]) -> str:
        """The next string after ``text`` in the key's cycle of its format that ``checks`` cannot tell from it.

        A character is replaced within the first alphabet that holds it; others stay.
        """
        sets = [next((a for a in alphabets if c in a), c) for c in text]
        size, number = 1, 0
        for c, letters in zip(text, sets, strict=True):
            size, number = size * len(letters), number * len(letters) + letters.index(c)
        if size == 1:
            return text
        tweak = kind + "\0".join(sets)
        place = self._shuffled(number, size, tweak)
        while True:
            place = (place + 1) % size
            rest, found = self._shuffled(place, size, tweak, back=True), []
            for letters in reversed(sets):
                rest, at = divmod(rest, len(letters))
                found.append(letters[at])
            if checks(other := "".join(reversed(found))) == checks(text):
                return other

    def characters(self, text: str, kind: str) -> str:
        """Letters for letters and digits for digits; hexadecimal strings stay so. Upper case stays where it is."""
        alphabets, checks = CHARACTERS, _anything
        if re.fullmatch(r"[0-9a-f]{8,}", text) and re.search("[a-f]", text):
            alphabets, checks = (DIGITS + "abcdef",), _is_hex
        return "".join(self.next(text[i:i + PIECE], kind, alphabets, checks) for i in range(0, len(text), PIECE))

    def digits(self, text: str, kind: str, keep: int, checks: Callable[[str], Hashable]) -> str:
        """New digits behind the first ``keep``, in the same layout and script; what is kept does not change the rest."""
        plain = _plain_digits(text)
        tail = iter(self.next(plain[keep:], kind, (DIGITS,), _check(checks, plain[:keep])))
        seen = 0
        out = []
        for c in text:
            if c.isdecimal():
                seen += 1
                c = chr(ord(c) - int(c) + int(next(tail))) if seen > keep else c
            out.append(c)
        return "".join(out)

    def email(self, text: str) -> str:
        local, domain = _lowered(text).split("@")
        name, _, top = domain.rpartition(".")
        new = f"{self.characters(local, 'mailbox')}@{self.characters(name, 'domain')}.{top}"
        return _with_case_of(text, new)

    def network_address(self, text: str) -> str:
        number = 0
        for part in text.split("."):
            number = number << 8 | int(part)
        place, kind = self._shuffled(number, 1 << 32, "address"), _network(number)
        while True:
            place = (place + 1) % (1 << 32)
            new = self._shuffled(place, 1 << 32, "address", back=True)
            if _network(new) == kind:
                return ".".join(str(new >> s & 255) for s in (24, 16, 8, 0))

    def account(self, number: str) -> str:
        """Another international account number of the same country and layout, with its right check digits."""
        body = self.characters(number[4:], "account")
        return number[:2] + _account_check(body, number[:2]) + body

    def given_name(self, name: str) -> str:
        """Another name of the same script and gender; letters for letters if the name is not listed."""
        if name not in _GROUP:
            return _with_case_of(name, self.next(_lowered(name), "given name", tuple(NAME_LETTERS), _is_listed))
        names = _GROUP[name]
        place = self._shuffled(names.index(name), len(names), names[0])
        return names[self._shuffled((place + 1) % len(names), len(names), names[0], back=True)]

    def surname(self, name: str) -> str:
        """Vowels for vowels and consonants for consonants; endings that mark the gender stay."""
        lowered = _lowered(name)
        stem = _ENDING.sub("", lowered)
        return _with_case_of(name, self.next(stem, "surname", tuple(NAME_LETTERS), _has_ending) + lowered[len(stem):])


def _anything(_: str) -> bool:
    return True


def _is_hex(text: str) -> bool:
    return re.search("[a-f]", text) is not None


def _is_listed(name: str) -> bool:
    return name.capitalize() in _GROUP


def _has_ending(name: str) -> bool:
    """Keeps a new stem from looking like another stem with an ending."""
    return _ENDING.search(name) is not None


def _plain_digits(text: str) -> str:
    """The digits of a text, of whatever script, as 0 to 9."""
    return "".join(str(int(c)) for c in text if c.isdecimal())


def _country_digits(phone: str) -> int:
    """How many digits of a number that begins with + are its country code; for others, whether a 0 leads."""
    if phone[0] != "+":
        return int(phone[0] == "0")
    plain = _plain_digits(phone)
    return 1 if plain[0] in "17" else 2 if plain[:2] in TWO_DIGIT_COUNTRIES else 3


def _account_check(body: str, country: str) -> str:
    """The two check digits of an international account number."""
    number = "".join(str(int(c, 36)) for c in body.replace(" ", "") + country + "00")
    return f"{98 - int(number) % 97:02}"


def _luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _area(digits: str) -> bool:
    return digits[0] in "01"


@lru_cache(100_000)
def _check(checks: Callable[[str], Hashable], head: str) -> Callable[[str], Hashable]:
    return checks if not head else lambda tail: checks(head + tail) if checks is _luhn else checks(tail)


def _network(number: int) -> str:
    first, second = number >> 24, number >> 16 & 255
    if first == 10 or (first, second) == (192, 168) or (first == 172 and 16 <= second < 32):
        return "private"
    return "special" if first in (0, 127) or first >= 224 else "public"


def _lowered(text: str) -> str:
    """Lower case, except for letters that upper case would not bring back."""
    return "".join(low if len(low := c.lower()) == 1 and low.upper() == c else c for c in text)


def _with_case_of(text: str, new: str) -> str:
    return "".join(n.upper() if c.isupper() else n for c, n in zip(text, new, strict=True))


def _spliced(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, at = [], 0
    for start, end, new in sorted(spans):
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]])


def _mailbox_owners(local: str) -> set[tuple[str, str]]:
    """(initial, surname) of the people whose mailbox this may be, as in kim.lo, lo.kim and klo."""
    parts = re.findall(r"[^\W\d_]+", local.lower())
    if len(parts) > 1:
        return {(parts[0][0], parts[-1]), (parts[-1][0], parts[0])}
    return {(parts[0][0], parts[0][1:])} if parts else set()


def _named_people(text: str, owners: set[tuple[str, str]]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all names of people whom the text names in a telling context, wherever they recur."""
    matches = [m for pattern in PEOPLE for m in pattern.finditer(text) if m.start() == 0 or not text[m.start() - 1].isalnum()]
    if owners:
        matches += [m for m in PAIR.finditer(text) if (m["given"][0].lower(), m["surname"].lower()) in owners]
    names: dict[int, tuple[int, str]] = {}
    for m in matches:
        if m["given"]:
            names.setdefault(m.start("given"), (m.end("given"), "given_name"))
        if m["surname"]:
            alone = not m["given"] and m["surname"] in _GROUP
            names.setdefault(m.start("surname"), (m.end("surname"), "given_name" if alone else "surname"))
    # A person who was named in full is often named by one name alone elsewhere.
    kinds = {text[start:end]: kind for start, (end, kind) in sorted(names.items(), key=lambda name: name[1][1])}
    if kinds:
        for m in re.finditer(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(kinds, key=len, reverse=True))) + r")(?!\w)", text):
            names.setdefault(m.start(), (m.end(), kinds[m[0]]))
    found, last = [], 0
    for start, (end, kind) in sorted(names.items()):
        if start >= last:
            found.append((start, end, kind))
            last = end
    return found


def replace_entities(text: str | None, surrogates: Surrogates) -> tuple[str | None, list[tuple[str, str, str]]]:
    """The text with surrogates, and (kind, entity, surrogate) of what was replaced."""
    found: list[tuple[str, str, str]] = []
    if not text:
        return text, found
    spans: list[tuple[int, int, str]] = []
    digits = re.search(r"\d", text) is not None
    # What is left to look at: entities that have their surrogate are blanked out.
    rest = text
    owners: set[tuple[str, str]] = set()

    def claim(start: int, end: int, kind: str, new: str) -> None:
        if new != text[start:end]:
            spans.append((start, end, new))
            found.append((kind, text[start:end], new))

    for kind, pattern in PATTERNS.items():
        if (kind in SIGNS and not any(s in text for s in SIGNS[kind])) or (kind in WITH_DIGITS and not digits):
            continue
        before = len(spans)
        for m in pattern.finditer(rest):
            if kind == "email":
                claim(*m.span(), kind, surrogates.email(m[0]))
                owners |= _mailbox_owners(m[0].split("@")[0])
            elif kind in ("secret", "access_key"):
                claim(*m.span(1), kind, surrogates.characters(m[1], kind))
            elif kind == "account":
                if _account_check(m[0][4:], m[0][:2]) == m[0][2:4]:
                    claim(*m.span(), kind, surrogates.account(m[0]))
            elif kind == "address6":
                claim(*m.span(), kind, surrogates.next(m[0], kind, (DIGITS + "abcdef", "ABCDEF"), _anything))
            elif kind == "address":
                claim(*m.span(), kind, surrogates.network_address(m[0]))
            elif kind == "card":
                claim(*m.span(), kind, surrogates.digits(m[0], kind, 1, _luhn))
            elif kind == "social_security":
                claim(*m.span(), kind, surrogates.digits(m[0], kind, 0, _anything))
            elif kind == "phone":
                claim(*m.span(), kind, surrogates.digits(m[0], kind, _country_digits(m[0]), _area))
        if len(spans) > before:
            rest = _spliced(rest, [(start, end, "\0" * (end - start)) for start, end, _ in spans[before:]])
    for start, end, kind in _named_people(rest, owners):
        name = text[start:end]
        claim(start, end, kind, surrogates.given_name(name) if kind == "given_name" else surrogates.surname(name))
    return _spliced(text, spans), found


_made: dict[str, Surrogates] = {}


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and an ``entities`` column of (kind, surrogate).

    ``key`` decides the surrogates; without it they do not lead back to the
    entities. Null and empty texts stay as they are. Every row is treated on
    its own, so repeated rows stay equal and other columns do not matter.
    """
    @F.pandas_udf("text string, entities array<struct<kind: string, surrogate: string>>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        surrogates = _made.setdefault(key, Surrogates(key))
        rows = [replace_entities(t, surrogates) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in rows], "entities": [[{"kind": k, "surrogate": s} for k, _, s in found] for _, found in rows]})

    others, new = [c for c in docs.columns if c != "entities"], unused_name(docs, "new")
    return docs.select(*others, replaced("text").alias(new)).select(
        *[F.col(f"{new}.text").alias("text") if c == "text" else c for c in others], f"{new}.entities")


def surrogate_key(spark) -> str:
    """The key in the session setting ``spark.ledgerstream.surrogateKey``, or a new secret one.

    Set it to get the same surrogates in every run. Without it surrogates
    agree within a run only, and nobody can lead them back.
    """
    return spark.conf.get("spark.ledgerstream.surrogateKey", None) or secrets.token_hex(32)


def documents_with_surrogates(spark, sf_dir: str, key: str | None = None) -> DataFrame:
    """doc_id, text and entities of all documents in the folder ``sf_dir``, personal data replaced."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key or surrogate_key(spark))
