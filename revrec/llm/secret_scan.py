"""Secrets in texts: fixed patterns, and formats learned from the secrets these find.

Credentials found by the fixed patterns are labelled by kind. From them a
probabilistic automaton per kind is inferred: a prefix tree of character
classes whose states are merged when their statistics are compatible (Hoeffding
bound). Every other string of eight or more credential characters is then scored
by these automata. Added are those at least as likely as nearly all labelled ones,
and likelier as a credential than as ordinary text, which the letter pairs of the
corpus describe: in character classes alone, long words look like credentials.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revrec.llm.documents import map_texts, stored, text_slices
from revrec.session import ship_package

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}+")
LETTER = re.compile("[A-Za-z]")

END = "$"  # symbol after a string's last character
CLASS_LOGS = {"9": math.log(10), "a": math.log(6), "z": math.log(20), "A": math.log(26)}  # of the characters in each


def fixed_secrets(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and credential of what the fixed patterns match, by start and kind."""
    found = [(m.start(), m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access", m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex", m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def symbols(value: str) -> str:
    """A credential as character classes: digit, hex letter, other letter, capital, itself."""
    return "".join("9" if c.isdigit() else "a" if c in "abcdef" else "z" if c.islower() else
                   "A" if c.isupper() else c for c in value) + END


class FormatAutomaton:
    """A probabilistic automaton inferred by merging compatible prefix-tree states."""

    def __init__(self, values: list[str], confidence: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        for value in values:
            state = 0
            for symbol in symbols(value):
                self.count[state][symbol] = self.count[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][symbol]
        self.infer()
        likelihoods = [self.likelihood(value) for value in values]
        self.least = float(np.quantile(likelihoods, 0.02)) if likelihoods else math.inf

    def infer(self) -> None:
        """Take states nearest the root first; merge each into a settled one or settle it."""
        settled = [0]
        waiting = [(0, symbol) for symbol in sorted(self.next[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self.next[parent][symbol]
            if state in settled:
                continue
            target = next((other for other in settled if self.compatible(other, state)), None)
            if target is None:
                settled.append(state)
                waiting += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = target
                self.fold(target, state)
                waiting += [(s, x) for s in settled for x in sorted(self.next[s])
                            if self.next[s][x] not in settled and (s, x) not in waiting]

    def compatible(self, one: int, other: int) -> bool:
        """Whether two states, and those reached from both alike, have close frequencies."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(symbol, 0) / n - self.count[b].get(symbol, 0) / m) > allowed:
                    return False
                if symbol in self.next[a] and symbol in self.next[b] and m > 1:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def fold(self, target: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton at ``target``."""
        pairs = [(target, state)]
        while pairs:
            a, b = pairs.pop()
            for symbol, n in self.count[b].items():
                self.count[a][symbol] = self.count[a].get(symbol, 0) + n
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def likelihood(self, value: str) -> float:
        """Mean log probability of a value's symbols; minus infinity if it can't occur."""
        state, total = 0, 0.0
        text = symbols(value)
        for symbol in text:
            n = self.count[state].get(symbol)
            if not n:
                return -math.inf
            total += math.log(n / sum(self.count[state].values()))
            state = self.next[state][symbol]
        return total / len(text)


def ordinary_log(value: str, pair_logs: np.ndarray) -> float:
    """Log probability of a string as ordinary text; unless its case is that of a word, each letter's is a free choice."""
    data = np.frombuffer(f" {value.lower()} ".encode(), np.uint8)
    free = 0 if value in (value.lower(), value.upper(), value.capitalize()) else len(LETTER.findall(value))
    return float(pair_logs[data[:-1], data[1:]].sum()) - free * math.log(2)


def format_of(value: str, formats: dict[str, FormatAutomaton], pair_logs: np.ndarray) -> str | None:
    """The kind of credential whose format a string has, if any."""
    scores = {kind: known.likelihood(value) for kind, known in formats.items()}
    kind = max(scores, key=lambda kind: scores[kind] - formats[kind].least, default=None)
    if kind is None or scores[kind] < formats[kind].least:
        return None
    text = symbols(value)
    credential_log = scores[kind] * len(text) - sum(CLASS_LOGS.get(symbol, 0.0) for symbol in text)
    return kind if credential_log > ordinary_log(value, pair_logs) else None


def survey(docs: DataFrame) -> DataFrame:
    """Labelled credentials by kind, and under an empty kind the pairs of bytes in all other text: kind, value, n."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, labelled = np.zeros(1 << 16, np.int64), set()

        def rows(entries: list[tuple[str, str, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(("kind", "value", "n"), entry)) for entry in entries], schema=pa.schema(
                [("kind", pa.string()), ("value", pa.string()), ("n", pa.int64())]))

        for batch in batches:
            for part in text_slices(batch):
                rest = [""]
                for text in part.column("text").to_pylist():
                    last = 0
                    for start, end, kind, value in fixed_secrets(text or ""):
                        labelled.add((kind, value))
                        rest.append(text[last:start])
                        last = max(last, end)
                    rest.append((text or "")[last:])
                data = np.frombuffer(" ".join([*rest, ""]).lower().encode(), np.uint8).astype(np.int64)
                pairs += np.bincount((data[:-1] << 8) | data[1:], minlength=1 << 16)
                if len(labelled) > 100_000:
                    yield rows([(*entry, 1) for entry in labelled])
                    labelled.clear()
        yield rows([(*entry, 1) for entry in labelled] + [("", str(pair), int(pairs[pair])) for pair in np.flatnonzero(pairs)])

    return stored(docs.select("text").mapInArrow(count, "kind string, value string, n bigint")
                  .groupBy("kind", "value").agg(F.sum("n").alias("n")), "secrets")


def learn_pairs(counted: DataFrame) -> np.ndarray:
    """Log probability of each byte after each other in ordinary text."""
    counts = np.full(1 << 16, 0.5)
    for row in counted.where("kind = ''").collect():
        counts[int(row["value"])] += row["n"]
    counts = counts.reshape(256, 256)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def learn_formats(found: DataFrame, most_per_kind: int) -> dict[str, FormatAutomaton]:
    """One automaton per kind from at most ``most_per_kind`` distinct labelled credentials."""
    labelled = found.where("kind != ''")
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    sample = labelled.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most_per_kind)
    values: dict[str, list[str]] = {}
    for row in sample.orderBy("kind", "place").collect():
        values.setdefault(row["kind"], []).append(row["value"])
    return {kind: FormatAutomaton(known) for kind, known in values.items()}


def find_secrets(docs: DataFrame, most_per_kind: int = 500) -> DataFrame:
    """Secrets in each whole text: doc_id, counts, base_sha256, spans and n_learned.

    n_assign, n_access and n_hex count matches of the fixed patterns and
    base_sha256 is the digest of their ``kind:start:end`` list; ``spans`` lists
    these and the n_learned strings whose format the automata know. Formats are
    learned from at most ``most_per_kind`` labelled credentials a kind. Null and
    empty texts have none; without any labelled credential nothing is added.
    """
    counted = survey(docs)
    formats, pair_logs = learn_formats(counted, most_per_kind), learn_pairs(counted)

    def prepare():
        known: dict[str, str | None] = {}

        def learned(text: str, found: list[tuple[int, int, str, str]]) -> Iterator[tuple[int, int, str]]:
            for m in CANDIDATE.finditer(text):
                value = m[0]
                if value not in known:
                    # A string without letters is a number.
                    known[value] = format_of(value, formats, pair_logs) if LETTER.search(value) else None
                if known[value] and not any(m.start() < end and start < m.end() for start, end, _, _ in found):
                    yield m.start(), m.end(), known[value]

        def find(texts: list[str]):
            if len(known) > 500_000:
                known.clear()
            found = [fixed_secrets(text) for text in texts]
            added = [list(learned(text, spans)) if formats else [] for text, spans in zip(texts, found)]
            written = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind, *_ in spans)
            by_start = lambda span: (span[0], KINDS.index(span[2]))
            return (*([sum(span[2] == kind for span in spans) for spans in found] for kind in KINDS),
                    [hashlib.sha256(written(spans).encode()).hexdigest() for spans in found],
                    [written(sorted(spans + more, key=by_start)) for spans, more in zip(found, added)],
                    [len(more) for more in added])
        return find

    return map_texts(docs, prepare, "n_assign bigint, n_access bigint, n_hex bigint, "
                                    "base_sha256 string, spans string, n_learned bigint")
