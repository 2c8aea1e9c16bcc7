"""Token files: exact round trips at every place, and ids equal to those of the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from siting.llm import token_file as tf


@pytest.mark.parametrize("top", [1, 200, 256, 50_000, 2**24, 2**32])
def test_every_token_reads_back(top):
    rng = random.Random(top)
    documents = [np.array([rng.randrange(top) for _ in range(n)], np.uint32) for n in (0, 1, 700, 3, 0, 2500)]
    file = tf.TokenFile(tf.write_file(documents))
    ids = np.concatenate(documents)
    assert [file.token(k) for k in range(file.n_tokens)] == ids.tolist()
    assert all((file.document(k) == d).all() and len(file.document(k)) == len(d) for k, d in enumerate(documents))
    for _ in range(200):
        a, b = sorted(rng.randrange(len(ids) + 1) for _ in range(2))
        assert file.tokens(a, b).tolist() == ids[a:b].tolist()
    with pytest.raises(IndexError):
        file.token(len(ids))


def test_file_without_tokens():
    assert tf.TokenFile(tf.write_file([])).n_tokens == 0
    with pytest.raises(ValueError):
        tf.TokenFile(b"other bytes, made up")


# Texts made up for the test: contractions, marks, junk, special strings and spaces of all kinds.
TEXTS = [
    None, "", "Don't STOP... it's 12,5%!", "á e ́x  \t tab\nnew\r\nline", "İSTANBUL ΟΔΟΣ, straße", "word.word,, (x)?! it's.'s",
    "<|endoftext|>", "a<|startoftext|>b <| endoftext |>", "\x1c\x00 \x85  wide　日本語 🎉🎉", "x" * 5000, "plain words only, plain words.",
]


def test_files_hold_the_library_ids_in_order(spark, monkeypatch):
    rng = random.Random(3)
    alphabet = "abcXYZ'., \n!1é́-"
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(200))) for _ in range(300)]
    rows = [(7 * k % 1000 - 300, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string").repartition(5)
    monkeypatch.setattr(tf, "_TOKENS", 1000)
    files = tf.write_token_files(docs, tf.WordTokenizer())
    got = sorted(tuple(r) for r in tf.read_token_files(files).collect())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = [], 0
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_long_text_is_cut_before_spaces(monkeypatch):
    words, text = tf.WordTokenizer().words(), "Some words, and\nmore words " * 50
    whole = words.encode(text)
    monkeypatch.setattr(tf, "_TEXT", 7)
    assert words.encode(text) == whole


def test_latin_letters_are_encoded_as_by_the_library():
    known = tf.WordTokenizer().words()
    letters = [chr(c) for c in range(0xC0, 0x250)]
    for word in [*letters, "".join(letters), *(f"a{c}B{c}," for c in letters)]:
        assert np.frombuffer(known[word], "<u4").tolist() == known.tokenizer.encode(word, add_special_tokens=False).ids


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    empty = tf.read_token_files(tf.write_token_files(spark.createDataFrame([], schema), tf.WordTokenizer()))
    assert empty.count() == 0
    rows = spark.createDataFrame([(None, "b"), (5, "a"), (5, "a"), (5, None)], schema)
    got = tf.read_token_files(tf.write_token_files(rows, tf.WordTokenizer())).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 2), (5, 2, 1), (5, 3, 2), (5, 5, 2)]
