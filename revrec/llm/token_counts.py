"""Token counts of whole texts without producing their token ids.

A piece of the supported SentencePiece BPE vocabularies never continues across
the start of a run of spaces, so a text's count is the sum over its pre-tokens
(a run of spaces and what follows it). Each task counts the pieces of a
distinct pre-token once and joins these counts to every document's pre-token
frequencies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.llm.documents import map_texts

PRE_TOKEN = re.compile(" +[^ ]*")
SPACE_MARK = "▁"  # how the vocabulary writes a space
MOST_KEPT = 1_000_000  # pre-token counts held by one task; then it starts afresh


def pre_tokens(text: str) -> Counter:
    """Frequencies of a text's pre-tokens, each led by its spaces."""
    return Counter(PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " "))) if text else Counter()


def piece_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, remembering pre-tokens seen."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces: dict[str, int] = {" ": 1}

    def count(texts: list[str]) -> list[int]:
        if len(pieces) > MOST_KEPT:
            pieces.clear()
            pieces[" "] = 1
        frequencies = [pre_tokens(text) for text in texts]
        new = list({word for words in frequencies for word in words if word not in pieces})
        # The processor puts one space before what it encodes, so one is taken off here.
        for word, ids in zip(new, processor.encode([word[1:] for word in new], num_threads=1)):
            pieces[word] = len(ids)
        return [sum(n * pieces[word] for word, n in words.items()) for words in frequencies]

    return count


def crosses_spaces(model: bytes) -> bool:
    """Whether some piece holds a space after another character."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return any(SPACE_MARK in processor.id_to_piece(i).lstrip(SPACE_MARK)
               for i in range(processor.get_piece_size()))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) per row.

    Null and empty texts have 0 bytes and tokens; repeated rows are counted each.
    ``model_path`` is read where the job is submitted.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    if crosses_spaces(model):
        raise ValueError("pieces of this vocabulary cross spaces; counts can't be summed by pre-token")

    def prepare():
        count = piece_counter(model)
        return lambda texts: ([len(text.encode()) for text in texts], count(texts))

    counted = map_texts(docs, prepare, "n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
