"""Language model against plain counts.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from fjordlens.llm import language_model

DOCS = "doc_id long, text string, score string, word string"


def documents(spark, texts):
    """Documents with two columns whose names the model also uses."""
    return spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], DOCS)


def words(text):
    lower = {code: code + 32 for code in range(65, 91)}
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), None]


def sentences(count, seed):
    """Texts of two invented languages that share no word; each word hints at the next."""
    chance, texts = random.Random(seed), []
    for i in range(count):
        prefix, word, text = "ab"[i % 2], 0, []
        for _ in range(chance.randrange(5, 40)):
            word = (word * 3 + chance.randrange(4)) % 40
            text.append(f"{prefix}{word}")
        texts.append(" ".join(text))
    return texts


ODD = [None, "", " \t\n", "É é A a\x00b \x0b", "word " * 300_000, "x" * 1_200_000, "same text", "same text"]


@pytest.mark.parametrize("frequent", [4, 1 << 16])
def test_counts_and_base_scores_equal_a_plain_count(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    texts = sentences(60, 1) + ODD
    model = language_model.train(documents(spark, texts[::2]))
    counts = Counter(word for text in texts[::2] for word in words(text))
    total, room = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    assert (model.total, model.different) == (total, len(counts))
    found = {row.doc_id: row for row in model.score(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert (found[i].n_tokens, found[i].n_known) == (len(words(text)), sum(word in counts for word in words(text)))
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[word] + 0.1) / room) for word in words(text)))
        assert -math.inf < found[i][-1] <= 0


def test_history_makes_held_out_texts_likelier(spark):
    model = language_model.train(documents(spark, sentences(600, 2)))
    rows = model.score(documents(spark, sentences(50, 3))).collect()
    gain = sum(row[-1] - row.base_score for row in rows) / sum(row.n_tokens for row in rows)
    assert gain > 0.3  # at least the language, which is half of all words


@pytest.mark.parametrize("frequent", [3, 1 << 16])
def test_chances_of_all_next_words_add_up_to_one(spark, monkeypatch, frequent):
    """A text of one word is the word and then the end; a text without words is the end alone."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    training = ["a b c a", "b a", "c d e a", "f", "", ""]
    model = language_model.train(documents(spark, training), rounds=1)
    flat = language_model.LanguageModel(model.counts, model.total, model.different, model.once, model.vocabulary,
                                        model.weights * 0, model.prior)  # every word has the same chance after any history
    texts = ["", *"abcdef", "unknown"]
    scores = {row.doc_id: 10 ** row[-1] for row in flat.score(documents(spark, texts)).collect()}
    assert scores[0] + sum(scores[i] / scores[0] for i in range(1, len(texts))) == pytest.approx(1, abs=5e-3)


def test_long_texts_come_in_whole_words():
    text = " ".join(f"w{i}" for i in range(400_000))
    found = [word for part, _ in language_model.tokens(pa.array([text, "b"])) for word in part]
    single = [next(language_model.tokens(pa.array([f"w{i}"])))[0][0] for i in (0, 150_000, 399_999)]
    assert len(found) == 400_003 and [found[0], found[150_000], found[399_999]] == single and len(set(found)) == 400_002


def test_a_model_of_no_texts(spark):
    model = language_model.train(documents(spark, []))
    assert model.total == 0 and model.score(documents(spark, [])).count() == 0
    assert model.score(documents(spark, ["a"])).first().n_known == 0
