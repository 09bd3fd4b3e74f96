"""Operators on documents, against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fjordlens.llm import language_id, packing, quality, queries, sharding, simhash, source_mix
from fjordlens.llm.components import connected_components
from fjordlens.llm.text_bytes import STRETCH, stretches
from fjordlens.llm.tokens import Encoder, token_pieces

SCHEMA = "doc_id long, text string, lang string, source string, taken string, score string"


def documents(spark, rows):
    """Documents from (id, text, lang, source), with two columns whose names operators also use."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


ODD = [(1, None, "en", "a"), (2, "", None, None), (3, " \t\n", "en", "a"), (4, "word", "en", None),
       (5, "12 34", "fr", "b"), (6, "word", "en", "b"), (6, "word", "en", "b"), (7, "lang " * 300_000, "en", "a")]


def test_stretches_hold_every_window_once():
    texts = pa.array(["ab", None, "", "c" * (2 * STRETCH + 5), "d"])
    for overlap in (0, 2):
        windows = sum(max(0, len(data) - overlap) for data, _ in stretches(texts, overlap))
        assert windows >= sum(len(text or "") + 1 for text in texts.to_pylist()) - overlap * 5
    whole = b"".join(data.tobytes() for data, _ in stretches(texts))
    assert whole == b"".join((text or "").encode() + b"\0" for text in texts.to_pylist())


def test_components_match_union_find(spark):
    chance = random.Random(1)
    links = [(chance.randrange(200), chance.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    parent = list(range(400))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {x: root(x) for link in links if link[0] != link[1] for x in link}
    assert len(found) == len({x for link in links if link[0] != link[1] for x in link})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_simhash(text, words=4):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_of_long_and_short_texts():
    long_text = " ".join(f"W{i % 977}é\x0bx{i}" for i in range(160_000))
    for text in ("A b", "one Two three four", "one two three four five", long_text, "", None):
        assert simhash.simhash(text and text.encode(), 4) == slow_simhash(text)


def test_near_links_find_exactly_the_pairs_within_four_bits(spark):
    chance = random.Random(2)
    prints = set()
    for _ in range(150):
        base = chance.getrandbits(64)
        prints.add(base)
        for _ in range(6):
            prints.add(base ^ sum(1 << bit for bit in chance.sample(range(64), chance.randrange(1, 7))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert {(row.a, row.b) for row in found} == wanted and len(wanted) > 500


def test_near_duplicates_of_odd_rows(spark):
    rows = {(row.doc_id, row.fingerprint, row.component_id) for row in simhash.near_duplicates(documents(spark, ODD)).collect()}
    word = f"{xxhash.xxh64_intdigest(b'word', 42):016x}"
    assert {(1, "0" * 16, 1), (2, "0" * 16, 1), (3, "0" * 16, 1), (4, word, 4), (6, word, 4)} <= rows
    kept = simhash.keep_one_per_group(documents(spark, ODD))
    assert sorted(row.doc_id for row in kept.collect()) == [1, 4, 5, 7] and kept.columns == SCHEMA.replace(" string", "").replace(" long", "").split(", ")


def test_one_row_stays_of_copies_with_null_or_shared_ids(spark):
    rows = [(None, "one two three four five", "en", "a")] * 3 + [(8, "one two three four five", "en", "a")] * 2
    rows += [(9, "six seven eight nine ten", "en", "a"), (9, "one two three four five", "en", "a"), (None, "quite another text", "en", "a")]
    kept = simhash.keep_one_per_group(documents(spark, rows)).collect()
    assert {(row.doc_id, row.text) for row in kept} == {(8, rows[3][1]), (9, rows[5][1]), (None, rows[7][1])} and len(kept) == 3


def test_language_of_held_out_and_odd_texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = queries.languages(spark, sf_small).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98
    model = language_id.train(documents(spark, ODD))
    odd = documents(spark, ODD).select("doc_id", model.predict(F.col("text")).alias("p")).select("doc_id", "p.*").collect()
    assert {row.doc_id for row in odd if row.lang_pred == "und"} == {1, 2, 3, 5}
    assert all(0 <= row.score <= 1 for row in odd)


def test_language_without_training_rows_and_with_an_even_text(spark):
    nothing = language_id.train(documents(spark, []))
    assert nothing.predict_batch(pa.array(["text"])).to_pylist() == [{"lang_pred": "und", "score": 0.0, "ambiguous": False}]
    three = language_id.train(documents(spark, [(1, "aaa", "x", ""), (2, "bbb", "y", ""), (3, "ccc", "z", "")]))
    guesses = three.predict_batch(pa.array(["aaaa", "cccc", "qqqq"])).to_pylist()
    assert [guess["lang_pred"] for guess in guesses[:2]] == ["x", "z"]
    assert [guess["ambiguous"] for guess in guesses] == [False, False, True]


@pytest.mark.parametrize("count", [1, 2, 4, 9, 30])
def test_codewords_differ(count):
    codes = language_id.codewords(count)
    assert codes.shape[0] == count and len({tuple(code) for code in codes}) == count


def test_quality_of_held_out_and_odd_texts(spark, sf_small):
    scores = queries.quality_scores(spark, sf_small).join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id")
    right = scores.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    untrained = quality.train(documents(spark, ODD), spark.createDataFrame([], "doc_id long"))
    assert {row[0] for row in documents(spark, ODD).select(untrained.score(F.col("text"))).collect()} == {0.5}


def test_prior_is_recovered():
    random_numbers = np.random.default_rng(0)
    good = random_numbers.normal(2, 1, 20_000)
    mixed = np.concatenate([random_numbers.normal(2, 1, 14_000), random_numbers.normal(-2, 1, 6_000)])
    counts = [np.histogram(rows, 1000, (-8, 8))[0] for rows in (good, mixed)]
    assert abs(quality.estimate_prior(*counts) - 0.7) < 0.05


def test_quality_does_not_depend_on_files(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{sf_small}/labels.parquet").where("quality = 1")
    one, many = quality.train(docs.coalesce(1), good), quality.train(docs.repartition(20, "text"), good)
    assert one.prior == many.prior and np.allclose(one.weights, many.weights, rtol=1e-6, atol=1e-8)


def test_mix_reaches_targets(spark):
    chance = random.Random(3)
    rows = [(i, "w " * chance.randrange(0, 400), None, chance.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(1000, "w " * 50, None, "tiny"), *[(row[0] + 2000, *row[1:]) for row in ODD]]
    found = source_mix.mix_documents(documents(spark, rows), block_tokens=64).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for row in found:
        assert row.taken <= 3 * row.size
        key = (row.source_size, row.target)
        sizes[key], taken[key] = sizes.get(key, 0) + row.size, taken.get(key, 0) + row.taken
    for (source_size, target), size in sizes.items():
        assert size == source_size and target <= 3 * size + 1e-6
        assert abs(taken[source_size, target] - target) <= 2
    assert abs(sum(target for _, target in sizes) - sum(size for size in sizes.values())) < 1e-3
    assert source_mix.mix_documents(documents(spark, [])).count() == 0


def test_mix_spreads_sources_evenly(spark):
    targets = spark.createDataFrame([(1, 10, 60_000.0), (2, 10, 30_000.0), (3, 10, 10_000.0)], "source_no long, source_size long, target double")
    slots = source_mix.schedule(targets, 10, 4).orderBy("slot").collect()
    first = [row.source_no for row in slots[:1000]]
    assert [abs(first.count(number) - share) <= 4 for number, share in ((1, 600), (2, 300), (3, 100))] == [True] * 3
    for number, blocks in ((1, 6000), (2, 3000), (3, 1000)):
        assert sorted(row.block for row in slots if row.source_no == number) == list(range(blocks))


def test_mixed_documents_follow_the_schedule(spark):
    docs = documents(spark, [(i, "w " * 50, None, "abc"[i % 3]) for i in range(600)])
    # The sources weigh 1, 2 and 3, so of any 60 documents in a row they hold about 10, 20 and 30.
    order = [row.source for row in source_mix.repeat_documents(docs, block_tokens=50).select("source").collect()]
    for start in range(0, 600, 60):
        assert all(abs(order[start:start + 60].count(source) - share) <= 3 for source, share in (("a", 10), ("b", 20), ("c", 30)))
    begun = source_mix.mix_documents(docs, block_tokens=50).collect()
    assert sorted(slot for row in begun for slot in row.slots if slot is not None)[:590] == list(range(590))


def test_mix_takes_part_of_a_long_document(spark):
    text = " \n" + "".join(f"w{i}  " for i in range(1000))
    docs = documents(spark, [(1, text, None, "a"), (2, "x " * 300, None, "b")]).selectExpr("*", "length(text) as n_chars")
    # Of all 1,300 words, a gets one third and b two.
    found = source_mix.repeat_documents(docs, block_tokens=50).collect()
    assert sorted((row.source, len(row.text.split())) for row in found) == [("a", 433), ("b", 267), ("b", 300), ("b", 300)]
    assert all(text.startswith(row.text) and row.n_chars == len(row.text) for row in found if row.source == "a")
    assert docs.where("doc_id = 2").select(source_mix._first_words(F.col("text"), F.lit(300))).first()[0] == "x " * 300


def test_repeated_documents_keep_their_columns(spark):
    docs = documents(spark, [(i, "w " * 100, None, "a" if i < 90 else "b") for i in range(100)])
    mixed = source_mix.repeat_documents(docs, block_tokens=50)
    assert mixed.columns == docs.columns
    assert mixed.where("source = 'b'").count() == 30  # weight 2, but at most three times


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizers_library():
    exact = Tokenizer.from_file(tokenizer_file())
    encoder = Encoder(open(tokenizer_file(), encoding="utf-8").read())
    for text in ("", "Hello, wörld!\n\n  x", " " * 100_000 + "a", "<|endoftext|> 語 \x00\u200b", "don't 12 " * 150_000,
                 "word\n" * 500 + " " * 450, "a" * 5000):
        assert encoder.ids(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(spark):
    docs = documents(spark, [(i, "some words " * (i * 37 % 900), None, "") for i in range(200)] + [(900, None, None, None)])
    pieces = {(row.doc_id, row.piece): row for row in token_pieces(docs, tokenizer_file(), 256).collect()}
    packed = packing.pack_documents(docs, tokenizer_file(), 256).collect()
    assert len(packed) == len(pieces)
    sequences = {}
    for row in packed:
        piece = pieces[row.doc_id, row.piece]
        assert (row.start, row.length, row.ids_crc32) == (piece.start, piece.length, zlib.crc32(piece.ids))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(row.length for row in packed) // 256) * 1.05 + 1
    assert packing.pack_documents(documents(spark, []), tokenizer_file()).count() == 0


def test_packing_over_several_islands(spark):
    chance = random.Random(4)
    rows = [(i, chance.randrange(1, 101)) for i in range(3000)]
    packed = packing.pack(spark.createDataFrame(rows, "item long, length long"), 100, island_size=400).collect()
    assert sorted((row.item, row.length) for row in packed) == rows
    sums = {}
    for row in packed:
        sums[row.sequence_id] = sums.get(row.sequence_id, 0) + row.length
    assert max(sums.values()) <= 100 and len(sums) <= sum(length for _, length in rows) / 100 * 1.02 + 1


def test_evolution_improves_on_best_fit():
    lengths = [5, 4, 4, 3, 2, 2] * 5
    assert len(packing.best_fit([], lengths, 10)) > 10
    assert [sum(held) for held in packing.evolve(lengths, 10, [], generations=300)] == [10] * 10


def test_shards_fit_even_with_a_hot_key(spark):
    rows = [(i, "x" * (i % 90), "", "hot" if i % 3 == 0 else str(i)) for i in range(3000)]
    rows += [(5000, "y" * 5000, "", None), (5001, None, "", None)]
    found = sharding.shard_rows(documents(spark, rows), limit=2000, key_column="source").collect()
    assert sorted(row.doc_id for row in found) == sorted(row[0] for row in rows)
    held = {}
    for row in found:
        held.setdefault((row.shard, row.shard_bytes), []).append(row.bytes)
    assert len({shard for shard, _ in held}) == len(held)
    assert all(sum(sizes) == total and (total <= 2000 or len(sizes) == 1) for (_, total), sizes in held.items())
    codes = sorted(shard for shard, _ in held)
    assert not any(b.startswith(a) for a, b in zip(codes, codes[1:]))
    assert {row.shard for row in sharding.shard_rows(documents(spark, rows), limit=1 << 40).collect()} == {""}
    assert sharding.shard_rows(documents(spark, []), limit=10).count() == 0
