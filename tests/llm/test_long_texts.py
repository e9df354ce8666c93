"""Very long texts, made up for the tests, finish in seconds and give the usual results."""

import os
import random
import time

import numpy as np
import pytest
import tiktoken

from revrec.llm import byte_bpe, personal_data

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SECONDS = 60  # far more than needed, far less than growth with the square would take


def find(text):
    plain = personal_data.identifiers(text)
    return plain, personal_data.disguised(text, plain)


@pytest.mark.parametrize("filler", [" " * 1_000_000, "( " * 300_000, "+1(" * 300_000, "a@" * 300_000, " at" + " " * 500_000],
                         ids=["spaces", "brackets", "plus signs", "at signs", "one at"])
def test_long_runs_do_not_hide_or_delay_a_disguised_address(filler):
    begun = time.perf_counter()
    plain, disguised = find(f"jo (at) ex dot org, {filler}, jo (at) ex dot org")
    assert [span[2] for span in disguised] == ["email", "email"] and not plain
    assert time.perf_counter() - begun < SECONDS


def test_many_addresses_beside_disguised_ones():
    begun = time.perf_counter()
    plain, disguised = find("jo@ex.org, al (at) ex dot org, " * 50_000)
    assert len(plain) == len(disguised) == 50_000
    assert time.perf_counter() - begun < SECONDS


@pytest.fixture(scope="module")
def coders():
    ranks = byte_bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.WordCoder(ranks), library


def same(coders, words):
    coder, library = coders
    want = [(np.array(library.encode_ordinary(word), "<u4").tobytes(), word.encode()) for word in words]
    return coder.encode([[word] for word in words]) == want


def test_long_words_are_joined_from_stretches(coders):
    draw = random.Random(4)
    letters = ["abcdefghijklmnopqrstuvwxyz", "ab", "éèà", "你好世界中国人", "=-", "x", "0123456789"]
    words = ["".join(draw.choices(draw.choice(letters), k=draw.choice([84, 127, 255, 256, 257, 383, 384, 900]))) for _ in range(150)]
    assert same(coders, words)


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "x"])
def test_a_word_of_200_000_letters(coders, letters):
    begun = time.perf_counter()
    assert same(coders, ["".join(random.Random(5).choices(letters, k=200_000))])
    assert time.perf_counter() - begun < SECONDS


def test_words_without_a_common_token_are_encoded_whole(coders, monkeypatch):
    monkeypatch.setattr(byte_bpe, "JOIN_SQL", "SELECT word, pos, token FROM pieces JOIN stretches USING (stretch) WHERE {stride} < 0")
    assert same(coders, ["xyz" * 150, "abcabd" * 70])
