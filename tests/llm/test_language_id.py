"""Word languages against direct enumeration and on made-up languages."""

import random
from itertools import product

import numpy as np
import pytest

from transitlake.llm.language_id import (CHUNK_WORDS, UNDETERMINED, fit_field, identify_languages, messages, shares,
                                         training_texts)

SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "ñu"], "bb": ["sch", "ung", "ver", "eit", "ö"], "cc": ["eau", "oux", "çe", "ien", "lle"]}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_messages_match_all_label_sequences():
    rng = np.random.default_rng(3)
    scores, switch, begin = rng.normal(size=(8, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    upto, after = messages(scores, np.array([0, 5]), switch, begin)
    expected = np.zeros((8, 3))
    for start, end in ((0, 5), (5, 8)):
        found = np.zeros((end - start, 3))
        for labels in product(range(3), repeat=end - start):
            total = begin[labels[0]] + sum(scores[start + k, label] for k, label in enumerate(labels))
            total += sum(switch[a, b] for a, b in zip(labels, labels[1:], strict=False))
            found[range(end - start), labels] += np.exp(total)
        expected[start:end] = found / found.sum(1, keepdims=True)
    assert shares(upto * after) == pytest.approx(expected)


def test_chunks_do_not_change_the_messages():
    rng = np.random.default_rng(4)
    n, starts = 3 * CHUNK_WORDS + 17, np.array([0, 40, 2 * CHUNK_WORDS])
    scores, switch, begin = 3 * rng.normal(size=(n, 4)), rng.normal(size=(4, 4)), rng.normal(size=4)
    upto, after = messages(scores, starts, switch, begin)
    state = None
    for t in range(n):  # one word after the other
        moved = np.exp(begin) if t in starts else state @ np.exp(switch)
        state = moved * np.exp(scores[t])
        state /= state.sum()
        assert shares(upto)[t] == pytest.approx(state)
    later = np.ones(4)
    for t in range(n - 1, -1, -1):
        assert shares(after)[t] == pytest.approx(later / later.sum())
        later = np.ones(4) if t in starts else np.exp(switch) @ (later * np.exp(scores[t]))
        later /= later.sum()


@pytest.fixture(scope="module")
def field():
    rng = random.Random(5)
    texts = [(invented(rng, lang, 60), lang) for lang in SYLLABLES for _ in range(12)]
    return fit_field(*zip(*texts, strict=True))


def test_code_switched_texts(spark, field):
    rng = random.Random(6)
    pieces = [("aa", 30), ("cc", 20), ("bb", 400), ("aa", 15)]
    mixed = " \n".join(invented(rng, lang, words) for lang, words in pieces)
    texts = [mixed, invented(rng, "bb", 40_000), "12 - 7", "", None, "7 " + invented(rng, "cc", 9) + " 8 !", " \t"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _text string")
    found = {r.doc_id: r for r in identify_languages(df, field, ["doc_id", "_text"]).collect()}
    assert [found[i]._lang for i in range(7)] == ["bb", "bb", UNDETERMINED, UNDETERMINED, UNDETERMINED, "cc", UNDETERMINED]
    assert all(0 <= r._score <= 1 for r in found.values())
    parts = found[0]._parts
    assert [p.lang for p in parts] == [lang for lang, _ in pieces]
    assert [p.words for p in parts] == pytest.approx([words for _, words in pieces], abs=2)
    assert [tuple(p) for p in found[5]._parts] == [(0, 12, "cc")]
    assert found[2]._parts == []


def test_learning_from_a_table(spark):
    rng = random.Random(8)
    rows = [(i, invented(rng, lang, 50), lang) for i, lang in enumerate([*SYLLABLES] * 40)]
    rows += [(500, None, "aa"), (501, "no language", None), (None, "no id", "aa"), rows[0], (502, "", "aa")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    texts, languages = training_texts(df)
    assert "no language" not in texts and len(texts) < 100
    labelled = {r.doc_id: r._lang for r in identify_languages(df, fit_field(texts, languages), ["doc_id"]).collect()}
    assert all(labelled[i] == lang for i, text, lang in rows[:120])


@pytest.mark.parametrize("rows", [[], [(1, "one language only", "aa"), (2, "one more", "aa"), (3, "and more", "aa")]])
def test_few_languages(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(df, fit_field(*training_texts(df)), ["doc_id"]).collect()
    assert {r._lang for r in found} <= {"aa", UNDETERMINED} and len(found) == len(rows)
