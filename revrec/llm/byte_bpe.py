"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each task.

A task splits its texts into words and gives every word it hasn't met yet to an
in-process DuckDB connection. There a word is a set of (position, token) rows;
each step of a recursive query joins neighbouring tokens to the merge table and
contracts the leftmost pair of lowest rank, until no pair is in the table. An
ordered aggregation turns a word's tokens back into bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from revrec.llm.documents import map_texts

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MOST_KEPT = 160 << 20  # bytes of memory for the words held by one worker process; then it starts afresh
WORD_OVERHEAD = 300  # bytes that a held word takes beyond three copies of its length
LONG_WORD = 256  # bytes from which a word is divided; fewer fit the keys of CONTRACT_SQL
STRIDE = LONG_WORD // 2  # bytes from the start of one stretch to that of the next
WORDS_AT_ONCE = 25_000
STRETCHES_AT_ONCE = 1_000

# One pair a word and step. `key` packs word and position, and the minimum of rank and key
# is a word's leftmost pair of lowest rank.
CONTRACT_SQL = """
WITH RECURSIVE parts AS (
  SELECT word << 8 | pos AS key, token, false AS done FROM symbols
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT key, token, before, merged
     FROM (SELECT key, token, lead(token) OVER w AS following, lead(key) OVER w AS after, lag(key) OVER w AS before
           FROM parts WHERE NOT done WINDOW w AS (ORDER BY key))
     LEFT JOIN merges ON token = first AND following = second AND after >> 8 = key >> 8),
   lowest AS (
     SELECT key >> 8 AS word, min(merged::BIGINT << 32 | key) & 4294967295 AS spot
     FROM pairs WHERE merged IS NOT NULL GROUP BY ALL)
   SELECT key, CASE WHEN key = spot THEN merged ELSE token END, spot IS NULL
   FROM pairs LEFT JOIN lowest ON key >> 8 = word
   WHERE spot IS NULL OR before IS DISTINCT FROM spot))
SELECT key >> 8 AS word, key & 255 AS pos, token FROM parts WHERE done
"""

# Joins the overlapping stretches of long words. A row of tokens is a word's encoding if any two
# neighbours are the encoding of their bytes, so wherever two stretches have a token in common, the
# first can end with it and the second go on after it.
JOIN_SQL = """
WITH placed AS (
  SELECT stretches.word, part, part * {stride} + pos AS pos, token
  FROM pieces JOIN stretches USING (stretch)),
cuts AS (
  SELECT one.word, one.part, min(one.pos) AS cut
  FROM placed one JOIN placed other ON other.word = one.word AND other.part = one.part + 1
    AND other.pos = one.pos AND other.token = one.token
  GROUP BY ALL),
complete AS (
  SELECT word FROM stretches LEFT JOIN cuts USING (word, part) GROUP BY word HAVING count(*) = count(cut) + 1)
SELECT placed.word, pos, token
FROM placed JOIN complete USING (word)
LEFT JOIN cuts AS ending ON ending.word = placed.word AND ending.part = placed.part
LEFT JOIN cuts AS begun ON begun.word = placed.word AND begun.part = placed.part - 1
WHERE pos > coalesce(begun.cut, -1) AND (ending.cut IS NULL OR pos <= ending.cut)
"""

# For words whose stretches have no token in common, as with one letter repeated: all equal pairs of lowest rank in one step, if their result
# takes part in no merge of lower rank. In a run of overlapping pairs every other one counts.
CONTRACT_LONG_SQL = """
WITH RECURSIVE parts AS (
  SELECT word, pos, token, false AS done FROM symbols
  UNION ALL
  SELECT word, pos, CASE WHEN taken THEN merged ELSE token END, best IS NULL
  FROM (
    SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS used
    FROM (
      SELECT *, hit AND (place - coalesce(max(CASE WHEN NOT hit THEN place END)
                 OVER (PARTITION BY word ORDER BY pos), 0)) % 2 = 1 AS taken
      FROM (
        SELECT *, coalesce(merged = best >> 32 AND (settled OR pos = best & 4294967295), false) AS hit
        FROM (
          SELECT *, min(merged::BIGINT << 32 | pos) OVER (PARTITION BY word) AS best
          FROM (SELECT *, lead(token) OVER w AS following, row_number() OVER w AS place
                FROM parts WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY pos))
          LEFT JOIN merges ON token = first AND following = second))))
  WHERE NOT used)
SELECT word, pos, token FROM parts WHERE done
"""

DECODE_SQL = """
SELECT word, list(token ORDER BY pos) AS ids, string_agg(hex(bytes), '' ORDER BY pos) AS decoded
FROM contracted JOIN vocabulary USING (token) GROUP BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class WordCoder:
    """Encodes distinct words through DuckDB and remembers them.

    ``words`` maps a word to its ids as little-endian 32-bit integers and to
    the bytes that these ids decode to.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words: dict[str, tuple[bytes, bytes]] = {}
        self.held = 0  # memory they take, about
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        merges = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        unsettled = {part for first, second, rank in merges for part in (first, second) if rank < part}
        first, second, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        overflow = os.path.join(tempfile.gettempdir(), f"words-{os.getpid()}")  # DuckDB removes it
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "150MB", "temp_directory": overflow})
        self.load("merges", pa.table({"first": first, "second": second, "merged": merged,
                                      "settled": [rank not in unsettled for _, _, rank in merges]}))
        self.load("vocabulary", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                          "bytes": pa.array(ranks.keys(), pa.binary())}))

    def load(self, name: str, rows: pa.Table) -> None:
        self.database.register("incoming", rows)
        self.database.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self.database.unregister("incoming")

    def learn(self, new: list[str]) -> None:
        """Encode and decode words not met before."""
        coded = [word.encode() for word in new]
        self.held += sum(3 * len(word) + WORD_OVERHEAD for word in coded)
        short = [i for i, word in enumerate(coded) if len(word) < LONG_WORD]
        for begin in range(0, len(short), WORDS_AT_ONCE):
            chosen = short[begin:begin + WORDS_AT_ONCE]
            self.contract([coded[i] for i in chosen], CONTRACT_SQL)
            self.decode([new[i] for i in chosen])
        long = [i for i, word in enumerate(coded) if len(word) >= LONG_WORD]
        if long:
            self.learn_long([new[i] for i in long], [coded[i] for i in long])

    def learn_long(self, words: list[str], coded: list[bytes]) -> None:
        """Encode long words by overlapping stretches, so that no step rewrites a whole word."""
        places = [(word, part) for word, data in enumerate(coded)
                  for part in range(-(-(len(data) - LONG_WORD + 1) // STRIDE) + 1)]
        owners, parts = np.array(places, dtype=np.int32).T
        self.load("stretches", pa.table({"stretch": np.arange(len(places), dtype=np.int32), "word": owners, "part": parts}))
        self.database.execute("CREATE OR REPLACE TEMP TABLE pieces (stretch INTEGER, pos INTEGER, token INTEGER)")
        for begin in range(0, len(places), STRETCHES_AT_ONCE):
            self.contract([coded[word][part * STRIDE:part * STRIDE + LONG_WORD - 1]
                           for word, part in places[begin:begin + STRETCHES_AT_ONCE]], CONTRACT_SQL)
            self.database.execute(f"INSERT INTO pieces SELECT word + {begin}, pos, token FROM contracted")
        self.database.execute(f"CREATE OR REPLACE TEMP TABLE contracted AS {JOIN_SQL.format(stride=STRIDE)}")
        self.decode(words)
        for word, data in zip(words, coded):
            if word not in self.words:
                self.contract([data], CONTRACT_LONG_SQL)
                self.decode([word])

    def contract(self, words: list[bytes], query: str) -> None:
        """Make table ``contracted`` (word, pos, token) from words, numbered as given."""
        ranks = np.array([self.ranks.get(word, -1) for word in words], dtype=np.int32)  # a word that is a token stays whole
        lengths = np.array([len(word) if rank < 0 else 1 for word, rank in zip(words, ranks)])
        data = np.frombuffer(b"".join([word if rank < 0 else b" " for word, rank in zip(words, ranks)]), np.uint8)
        starts = np.cumsum(lengths) - lengths
        tokens = self.byte_tokens[data]
        tokens[starts[ranks >= 0]] = ranks[ranks >= 0]
        places = np.arange(len(data)) - np.repeat(starts, lengths)
        numbers = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        self.load("symbols", pa.table({"word": numbers, "pos": places.astype(np.int32), "token": tokens}))
        self.database.execute(f"CREATE OR REPLACE TEMP TABLE contracted AS {query}")

    def decode(self, words: list[str]) -> None:
        """Remember the ids in table ``contracted`` and the bytes that they stand for."""
        rows = self.database.sql(DECODE_SQL).to_arrow_table().combine_chunks()
        ids = rows["ids"].combine_chunks()
        flat = ids.values.to_numpy().astype("<u4")
        ends = ids.offsets.to_numpy()
        for k, (word, decoded) in enumerate(zip(rows["word"].to_pylist(), rows["decoded"].to_pylist())):
            self.words[words[word]] = (flat[ends[k]:ends[k + 1]].tobytes(), bytes.fromhex(decoded))

    def encode(self, split_texts: list[list[str]]) -> list[tuple[bytes, bytes]]:
        """Ids (as bytes) and decoded bytes of texts given as their words."""
        if self.held > MOST_KEPT:
            self.words.clear()
            self.held = 0
        known = self.words
        new = list({word for words in split_texts for word in words if word not in known})
        if new:
            self.learn(new)
        result = []
        for words in split_texts:
            pairs = [known[word] for word in words]
            result.append((b"".join([ids for ids, _ in pairs]), b"".join([text for _, text in pairs])))
        return result


CODERS: dict[str, WordCoder] = {}  # one per worker process and vocabulary, kept between its tasks


def shared_coder(ranks_file: bytes) -> WordCoder:
    key = hashlib.sha256(ranks_file).hexdigest()
    if key not in CODERS:
        CODERS.clear()
        CODERS[key] = WordCoder({base64.b64decode(token): int(rank)
                                 for token, rank in map(bytes.split, ranks_file.splitlines())})
    return CODERS[key]


def code_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN,
               keep: tuple[str, ...] = ("doc_id",), digests_only: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    Adds n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers) and
    decoded_sha256 to the columns in ``keep``, and unless ``digests_only`` also
    token_ids (binary, the same integers) and decoded_text. Null and empty texts
    have no ids. ``ranks_path`` is read where the job is submitted.
    """
    with open(ranks_path, "rb") as file:
        ranks_file = file.read()

    def prepare():
        coder = shared_coder(ranks_file)
        split = regex.compile(pattern).findall

        def code(texts: list[str]):
            coded = coder.encode([split(text) for text in texts])
            digests = ([len(ids) // 4 for ids, _ in coded],
                       [hashlib.sha256(ids).hexdigest() for ids, _ in coded],
                       [hashlib.sha256(text).hexdigest() for _, text in coded])
            if digests_only:
                return digests
            return *digests, [ids for ids, _ in coded], [text.decode() for _, text in coded]

        return code

    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, prepare, columns if digests_only
                     else f"{columns}, token_ids binary, decoded_text string", keep)
