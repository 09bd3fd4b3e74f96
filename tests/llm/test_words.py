"""Filter audit and spelling variants against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from fjordlens.llm import filter_audit, spelling

DOCS = "doc_id long, text string, source string, part string, failed string"


def documents(spark, rows):
    """Documents with two columns whose names the operators also use."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS)


def slow_failures(rows):
    """The filters that each (id, text, source) fails, as letters."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
                  "E": any(other is not None and doc_id is not None and other < doc_id and (t or "") == text for other, t, _ in rows)}
        found.append({letter for letter, fails in failed.items() if fails})
    return found


def test_audit_equals_applying_the_filters_one_by_one(spark):
    chance = random.Random(4)
    vocabulary = [f"w{i}" for i in range(90)] + ["É", "Ab", "$", "x\x0by", "ABCDEFGH" * 3]
    rows = [(i, " ".join(chance.choices(vocabulary[:chance.choice((20, 95))], k=chance.choice((3, 49, 50, 51, 80)))), chance.choice(("a", "b"))) for i in range(40)]
    rows += [(100 + i, rows[i % 5][1], "c") for i in range(12)]
    rows += [(200, None, None), (201, "", ""), (202, " \t\n ", None), (5, rows[7][1], "a"), (5, rows[7][1], "a"), (None, rows[3][1], "a"), (203, "w " * 200_000, "b")]
    labels = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(0, 210, 2)] + [(2, 1, 1), (None, 1, 1), (999, 1, 1), (4, None, None)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    failures = slow_failures(rows)
    wanted, removed_by = {}, {}
    for part in {source or "" for *_, source in rows}:
        mine = [(doc_id, failed) for (doc_id, _, source), failed in zip(rows, failures) if (source or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                removed = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                wanted[part, "".join(order), step] = (
                    len(left), len(removed), sum(letter in failed for _, failed in mine) - len(removed), sum(failed == {letter} for _, failed in mine),
                    sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed))
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(removed)
    found = filter_audit.audit_documents(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == wanted and len(found) == len(wanted)
    assert all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in found)


def test_audit_of_no_documents(spark):
    assert filter_audit.audit_documents(documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def one_edit(a, b):
    """Whether a single inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)):] == b[start + 1:]


def slow_forms(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    found = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        found[word] = (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
    return found


def test_spelling_forms_equal_a_comparison_of_all_words(spark):
    chance, counts = random.Random(6), {}
    for _ in range(60):
        word = "".join(chance.choices("aabcdeéÿ", k=chance.randrange(7, 12)))
        counts[word] = chance.choice((2, 30, 400, 5000))
        for _ in range(12):
            i, letter = chance.randrange(len(word)), chance.choice("abcé")
            word = chance.choice((word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]))
            if len(word) >= 7:
                counts[word] = chance.choice((2, 2, 30, 400))
    counts |= {"ab": 9, "abc": 9, "bbc": 900, "abcde": 5, "abcdef": 5, "bcdefg": 5, "xbcdefg": 5, "abccdef": 50, "xbcdef": 7}  # short ones
    counts |= {"aaaaaaa": 2, "aaaaaaab": 20, "aaaaaabb": 200, "aaaaabbb": 2000, "aaaabbbb": 20_000}  # a chain of forms
    found = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == slow_forms(counts) and len(found) == len(counts)
    assert {r.word: r.root for r in found}["aaaaaaa"] == "aaaabbbb" and sum(r.n_near for r in found) > 500


def test_words_of_odd_texts(spark):
    rows = [(1, "Straßen-Überführung ABCDEFG abcdefg\x00short Ünknown", "a"), (2, None, None), (3, "", "a"), (None, "ABCDEFG " * 3, "b"), (4, "x" * 300_000, "a")]
    words = [r.word for r in spelling.document_words(documents(spark, rows)).collect()]
    assert sorted(w for w in words if len(w) < 99) == sorted(["straßen", "Überführung", "Ünknown"] + ["abcdefg"] * 5) and len(words) == 9
    found = spelling.spelling_variants(spelling.document_words(documents(spark, rows)))
    assert [tuple(r) for r in found.collect()] == [("abcdefg", None, "abcdefg", 5, 0, None)]
    assert spelling.spelling_variants(spelling.document_words(documents(spark, []))).count() == 0


@pytest.mark.parametrize("parts", [3, 6])
def test_near_letter_multisets_share_a_signature(parts):
    import pyarrow as pa
    pairs = [("letters", "leters"), ("letters", "lettres"), ("letters", "lettars"), ("aaaaaaa", "aaaaaaaa"), ("abcdefg", "abcdefgh")]
    for pair in pairs:
        one, other = spelling.letter_signatures(pa.array(pair), parts)
        assert (one == other).any()
