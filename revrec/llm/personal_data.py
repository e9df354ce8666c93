"""Personal data in texts, also when its writer has disguised it.

Plain identifiers are found in the text as it stands. Where a text holds signs
of a disguise, a transducer rewrites look-alike letters, spelled digits and
"at"/"dot" spellings, the same detectors read the rewritten text, and the spans
found are mapped back to the characters they came from. They are added unless
they touch a plain identifier.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from revrec.llm.documents import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]  # start, end (exclusive) in code points, kind

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits begins, so no start inside one is tried.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Cyrillic and Greek letters that look like the Latin letter below them.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧανο",
                       "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXavo"))
# Full-width forms of the printable ASCII characters.
LOOK_ALIKES |= {chr(0xFEE0 + code): chr(code) for code in range(0x21, 0x7F)}

WORD_DIGIT = r"(?a:\b(?:" + "|".join(DIGIT_WORDS) + r")\b)"
ONE_DIGIT = rf"(?:{WORD_DIGIT}|\b[0-9]\b)"
# White space counts from where it begins and is never given back, so a long run is read once.
REWRITES = re.compile(
    rf"(?P<alike>[{re.escape(''.join(LOOK_ALIKES))}])"
    r"|(?P<at>(?:(?<!\s)\s++)?+[\[({<]\s*+at\s*+[\])}>]\s*+"
    r"|(?<!\s)\s++at\s++(?=[\w-]++(?:\s++dot\s|\s*+[\[({<]\s*+dot\s*+[\])}>])))"
    r"|(?P<dot>(?:(?<!\s)\s++)?+[\[({<]\s*+dot\s*+[\])}>]\s*+|(?<=\w)\s++dot\s++(?=\w))"
    rf"|(?P<plus>\bplus\s++(?=[0-9]|{WORD_DIGIT}))"
    rf"|(?P<digits>{ONE_DIGIT}(?:[\s-]++{ONE_DIGIT})*+)", re.IGNORECASE)
# Cheap signs that a text may hold a disguise.
SIGNS = re.compile(rf"[{re.escape(''.join(LOOK_ALIKES))}]|\bdot\b|[\[({{<]\s?at\s?[\])}}>]"
                   rf"|\bplus\s++[0-9]|{WORD_DIGIT}[\s().-]++(?:[0-9]|{WORD_DIGIT})|[0-9][\s().-]++{WORD_DIGIT}", re.IGNORECASE)
SPELLED = re.compile(WORD_DIGIT, re.IGNORECASE)
DIGITS = re.compile(ONE_DIGIT, re.IGNORECASE)


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, found from their @ in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free, "email"
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Plain identifiers, by start and then kind; kinds may overlap each other."""
    found = list(emails(text))
    if DIGIT.search(text):
        found += [(m.start(), m.end(), "ip") for m in IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                         for part in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
        found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text)
                  if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=by_start)


def by_start(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without disguises, and how its parts map back.

    A part is (start in the result, start and end in the source, copied as is).
    """
    made: list[str] = []
    parts: list[tuple[int, int, int, bool]] = []
    length = last = 0

    def put(piece: str, begin: int, end: int, copied: bool) -> None:
        nonlocal length
        if piece:
            parts.append((length, begin, end, copied))
            made.append(piece)
            length += len(piece)

    for match in REWRITES.finditer(text):
        if match.lastgroup == "digits" and not SPELLED.search(match[0]):
            continue
        put(text[last:match.start()], last, match.start(), True)
        last = match.end()
        if match.lastgroup == "digits":
            for word in DIGITS.finditer(text, match.start(), match.end()):
                put(DIGIT_WORDS.get(word[0].lower(), word[0]), word.start(), word.end(), False)
        else:
            piece = LOOK_ALIKES[match[0]] if match[0] in LOOK_ALIKES else {"at": "@", "dot": ".", "plus": "+"}[match.lastgroup]
            put(piece, match.start(), match.end(), False)
    put(text[last:], last, len(text), True)
    return "".join(made), parts


def disguised(text: str, plain: Sequence[Span]) -> list[Span]:
    """Identifiers that show only without disguises, as spans of the source."""
    if not SIGNS.search(text):
        return []
    shown, parts = rewrite(text)
    starts = [part[0] for part in parts]

    def source(place: int, end: bool) -> int:
        begun, begin, finish, copied = parts[bisect_right(starts, place) - 1]
        return begin + place - begun + end if copied else (finish if end else begin)

    begun = [span[0] for span in plain]
    reached = [0, *accumulate((span[1] for span in plain), max)]  # how far the first plain spans go
    spans = ((source(start, False), source(end - 1, True), kind) for start, end, kind in identifiers(shown))
    return [span for span in spans if reached[bisect_left(begun, span[1])] <= span[0]]


def written(spans: Sequence[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Identifiers in each whole text: doc_id, counts, base_sha256, spans, n_disguised.

    n_email, n_ip, n_card and n_phone count plain identifiers and base_sha256 is
    the digest of their ``kind:start:end`` list; ``spans`` lists these and the
    disguised ones. Null and empty texts have none; repeated rows give a row each.
    """
    def prepare():
        def find(texts: list[str]):
            plain = [identifiers(text) for text in texts]
            added = [disguised(text, spans) for text, spans in zip(texts, plain)]
            counts = [[sum(span[2] == kind for span in spans) for spans in plain] for kind in KINDS]
            return (*counts, [hashlib.sha256(written(spans).encode()).hexdigest() for spans in plain],
                    [written(sorted(spans + more, key=by_start)) for spans, more in zip(plain, added)],
                    [len(more) for more in added])
        return find

    return map_texts(docs, prepare, "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                                    "base_sha256 string, spans string, n_disguised bigint")


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets."""
    plain = identifiers(text)
    made, last = [], 0
    for start, end, kind in sorted(plain + disguised(text, plain), key=by_start):
        if start >= last:
            made += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*made, text[last:]])


def redact_personal_data(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns in ``keep`` with every identifier in ``text`` replaced; a null text becomes empty."""
    return map_texts(docs, lambda: lambda texts: [[redact(text) for text in texts]],
                     "text string", keep).select(*keep)
