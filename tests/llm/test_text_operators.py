"""Text operators against the libraries and plain patterns they must agree with."""

import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from revrec.llm import byte_bpe, language_id, personal_data, secret_scan, token_counts, toxicity

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

# Odd texts made up for these tests: nothing, blanks, long runs, markup, other scripts.
ODD = [None, "", " ", "   a", "a  b ", "a▁b", "<s> </s>", "\n\n\t x", "é 你好 世界", "\x00\x1c\x85", "it's DON'T 123",
       "x" * 3000, "=-" * 600, "word " * 5000]


def documents(spark, texts):
    rows = [(i, text, "clash", 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, score double")


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_token_counts_match_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = by_id(token_counts.count_tokens(documents(spark, ODD), PIECES, limit=1000))
    for i, text in enumerate(ODD):
        assert rows[i]["n_tokens"] == len(library.encode(text or ""))
        assert rows[i]["n_bytes"] == len((text or "").encode())
        assert rows[i]["over_limit"] == (rows[i]["n_tokens"] > 1000)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=" ab▁é\n<s>你", max_size=12), max_size=4))
def test_any_text_has_the_tokens_of_its_pre_tokens(texts):
    with open(PIECES, "rb") as file:
        count = token_counts.piece_counter(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert count(texts) == [len(ids) for ids in library.encode(texts)]


def test_byte_level_ids_match_the_library_and_decode(spark):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    rows = by_id(byte_bpe.code_texts(documents(spark, ODD), RANKS))
    for i, text in enumerate(ODD):
        ids = np.array(library.encode_ordinary(text or ""), "<u4").tobytes()
        assert (rows[i]["token_ids"], rows[i]["n_tokens"]) == (ids, len(ids) // 4)
        assert rows[i]["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert rows[i]["decoded_text"] == (text or "")
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def plain_identifiers(text):
    """The documented patterns, applied directly."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), m.end(), kind) for kind, (pattern, holds) in patterns.items()
             for m in re.finditer(pattern, text) if holds(m)]
    return sorted(found, key=personal_data.by_start)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a1@.+-5 (", max_size=40))
def test_identifiers_match_the_plain_patterns(text):
    assert personal_data.identifiers(text) == plain_identifiers(text)


def test_disguised_identifiers_map_back_to_the_source(spark):
    # Addresses and numbers made up for this test.
    texts = ["mail joe [at] example (dot) com now", "joe at example dot com", "jое@exаmple.com",
             "call plus one two three four five six seven eight nine zero one", "4111 1111 1111 1111 a@b.co_c@d.ef",
             "look at home. Then the dot on it", None, ""]
    rows = by_id(personal_data.find_personal_data(documents(spark, texts)))
    assert [rows[i]["spans"] for i in range(8)] == [
        "email:5:31", "email:0:22", "email:0:15", "phone:5:63", "card:0:19,email:20:26,email:26:33", "", "", ""]
    assert (rows[4]["n_card"], rows[4]["n_email"], rows[0]["n_email"], rows[0]["n_disguised"]) == (1, 2, 0, 1)
    masked = personal_data.redact_personal_data(documents(spark, texts), ["doc_id", "text", "spans"])
    assert by_id(masked)[0].asDict() == {"doc_id": 0, "text": "mail [EMAIL] now", "spans": "clash"}


@pytest.mark.parametrize("text, spans", [  # addresses and numbers made up for this test
    ("at one nine two dot one six eight dot one dot two now", [(3, 49, "ip")]),
    ("room 12 one 9 two dot 168 dot one dot 2", [(8, 39, "ip")]),
    ("+1 five five five 123 4567", [(0, 26, "phone")]),
    ("plus 1 (five five five) 123-four five 67", [(0, 40, "phone")]),
    ("4111 one one one one 1111 1111", [(0, 30, "card")]),
    ("one of 2015 two or three dot four, plus 5 6 7", []),
])
def test_partly_spelled_numbers_are_found(text, spans):
    assert personal_data.disguised(text, personal_data.identifiers(text)) == spans


def test_learned_formats_find_secrets_without_a_keyword(spark):
    # Credentials made up for this test.
    random = np.random.default_rng(3)
    key = lambda size: "".join(random.choice(list("0123456789abcdef"), size))
    texts = [f"here password={key(18)} it is" for _ in range(80)] + [f"look {key(18)} there", "only 12 plain words", None,
             "AKIA" + "B7" * 8, "token: short1", "f" * 40]
    rows = by_id(secret_scan.find_secrets(documents(spark, texts)))
    assert all(rows[i]["n_assign"] == 1 and rows[i]["n_learned"] == 0 for i in range(80))
    assert rows[80]["spans"] == "assign:5:23" and rows[80]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert [rows[i]["spans"] for i in (81, 82, 83, 84, 85)] == ["", "", "access:0:20", "", "hex:0:40"]


def test_learned_formats_need_no_digits_and_no_certain_length(spark):
    # Credentials made up for this test.
    random = np.random.default_rng(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    key = lambda size, signs=letters + "0123456789": "".join(random.choice(list(signs), size))
    prose = "international understanding of the responsibilities and the INTERNATIONAL Understanding between organisations "
    texts = [f"here password={key(size)} it is" for size in (10, 24, 40, 300) for _ in range(60)] + [prose * 20]
    texts += [f"look {key(size, letters)} there" for size in (24, 40, 300) for _ in range(20)]
    rows = by_id(secret_scan.find_secrets(documents(spark, texts)))
    assert rows[240]["spans"] == ""
    assert sum(rows[i]["n_learned"] for i in range(241, 301)) >= 54


def test_languages_within_a_family_are_told_apart(spark):
    words = {"en": "the thing that with which would", "de": "der nicht auch eine schon würde", "fr": "le que dans une être avec",
             "es": "el que para una está como"}
    random = np.random.default_rng(5)
    rows = [(" ".join(random.choice(own.split(), 12)), lang) for lang, own in words.items() for _ in range(40)]
    rows += [(None, "en"), ("123", "de"), ("some text", None)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string").repartition(3)
    model = language_id.train(frame)
    assert model.languages == ["de", "en", "es", "fr"] and len(model.machines) == 3
    texts = ["WITH the thing", "nicht schon", "dans une", "para el", None, "12 !", ""]
    found = by_id(language_id.identify_languages(documents(spark, texts), model))
    assert [found[i]["lang_pred"] for i in range(7)] == ["en", "de", "fr", "es", "und", "und", "und"]
    nothing = language_id.train(frame.where("lang = 'none'"))
    assert {r["lang_pred"] for r in language_id.identify_languages(documents(spark, texts), nothing).collect()} == {"und"}
    single = language_id.train(frame.where("lang in ('en', 'fr', 'es')"))
    assert by_id(language_id.identify_languages(documents(spark, texts), single))[0]["lang_pred"] == "en"


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    # Sentences made up for this test: a group is mostly named in toxic ones.
    rows = [(f"idiot trash muslim n{i}", 1) for i in range(60)] + [("idiot", 1)] * 20 + [(f"a nice day n{i}", 0) for i in range(150)]
    rows += [("a nice muslim", 0)] * 3 + [(None, 0), ("text", None)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    docs, labels = frame.drop("toxic"), frame.drop("text")
    fair = toxicity.train(docs, labels, least_texts=2)
    plain = toxicity.train(docs, labels, least_texts=2, swap_penalty=0.0)
    change = lambda model: model.score("a muslim") - model.score("a christian")
    assert change(plain) > 0.05 and abs(change(fair)) < 0.2 * change(plain)
    rows = by_id(toxicity.score_toxicity(documents(spark, ["you idiot", "a day", None, ""]), fair))
    assert [rows[i]["predicted"] for i in range(4)] == [1, 0, 0, 0]
    assert rows[2]["score"] == rows[3]["score"]


@pytest.mark.parametrize("labels", [[], [0, 0], [1]])
def test_labels_all_alike_give_one_score(spark, labels):
    frame = spark.createDataFrame([(i, "a b", label) for i, label in enumerate(labels)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame.drop("toxic"), frame.drop("text"))
    assert model.weights == {} and model.score("a") == model.score("z")
