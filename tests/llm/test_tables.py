"""Operators on vectors, URLs and conversations, against brute force and exact round trips.

All URLs, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from fjordlens.llm import chat, embedding_links, top_k, url_templates


def brute_links(vectors, threshold):
    ids = [i for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in vectors if i in ids}
    near = {i: {j for j in ids if j != i and unit[i] @ unit[j] >= threshold} for i, _ in vectors if i in ids}
    result = {}
    for i, _ in vectors:
        reached, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        result[i] = (len(near.get(i, ())), min(reached), min(reached) == i)
    return result


@pytest.mark.parametrize("tile", [8192, 70])
def test_links_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_links, "TILE", tile)
    numbers = np.random.default_rng(5)
    centres = numbers.normal(size=(25, 8))
    vectors = [(i, (centres[i % 25] + numbers.normal(size=8) * 0.35).tolist()) for i in range(300)]
    vectors += [(400 + i, vectors[7][1]) for i in range(5)] + [(500, [x * 1e200 for x in vectors[9][1]])]
    vectors += [(600, None), (601, [0.0] * 8), (602, [1.0, None] + [0.0] * 6), (603, [float("nan")] * 8), (604, []),
                (605, [float("inf")] + [1.0] * 7)]
    found = embedding_links.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), 0.9).collect()
    scaled = [(i, [x / 1e200 for x in v] if i == 500 else v) for i, v in vectors]
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found} == brute_links(scaled, 0.9)


def test_quantisation_margin_holds():
    numbers = np.random.default_rng(6)
    unit = numbers.normal(size=(400, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    whole, factor, length, error = embedding_links.quantise(unit)
    rounded = whole * factor[:, None]
    assert (np.abs(unit @ unit.T - rounded @ rounded.T) <= error[:, None] * length + error + 1e-12).all()


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_links.near_vectors(nothing).count() == 0
    rows = nothing.selectExpr("vec_id as id", "embedding as vector")
    assert top_k.top_k(rows, rows).count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD", 150)
    numbers = np.random.default_rng(7)
    values = numbers.integers(-6, 7, size=(500, 5)).astype(float)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id long, vector array<double>")
    found = top_k.top_k(rows.where("id % 20 = 0"), rows, 5).collect()
    scores = values @ values.T
    wanted = {(q, rank + 1, int(i), int(scores[q, i])) for q in range(0, 500, 20)
              for rank, i in enumerate([i for i in np.lexsort((np.arange(500), -scores[q])) if i != q][:5])}
    assert {tuple(row) for row in found} == wanted


def test_top_k_of_few_and_large_vectors(spark):
    rows = spark.createDataFrame([(1, [2.0 ** 30, 1.0]), (2, [2.0 ** 30, 3.0]), (3, [2.0 ** 30, 5.0])], "id long, vector array<double>")
    found = [tuple(row) for row in top_k.top_k(rows.where("id = 1"), rows, 5).orderBy("rank").collect()]
    assert found == [(1, 1, 3, 2 ** 60 + 5), (1, 2, 2, 2 ** 60 + 3)]


def test_rules_and_odd_urls(spark):
    urls = ["http://WWW.Example.com/en/1?q", "https://m.example.com/en/2", "http://example.com/de/", "http://com/x",
            "http://notexample.com/en/", "x", None, "http://a.net/es/#top", "http://net", "ftp://a.org/x\ny", "a://b://c/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'z' as host", "1 as verdict")
    found = {row.page_id: row for row in url_templates.judge(
        pages, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"]).collect()}
    assert [found[i].rule for i in range(11)] == [
        "www.example.com/en/", "example.com/en/", "com/", "com/", "com/", None, None, "net/es/", None, None, None]
    assert [found[i].verdict for i in range(9)] == ["allow", "block", "allow", "allow", "allow", "allow", "allow", "block", "allow"]
    assert (found[0].host, found[0].path) == ("www.example.com", "/en/1")
    assert [(found[i].host, found[i].path) for i in (5, 6, 8, 9, 10)] == [("", ""), ("", ""), ("net", ""), ("a.org", "/x\ny"), ("b:", "//c/d")]
    assert url_templates.judge(pages.limit(0), ["com/"], []).count() == 0


def test_templates_learn_bad_branches(spark):
    urls = [("shop.org", f"/spam/{i}/buy", True if i % 2 else None) for i in range(100)]
    urls += [("shop.org", f"/casino/{i}/buy", True) for i in range(60)]
    urls += [("shop.org", f"/news/{i}/", False if i % 2 else None) for i in range(100)] + [("shop.org", "/help/x", None)] * 50
    found = {row.path: row for row in url_templates.path_templates(
        spark.createDataFrame(urls, "host string, path string, blocked boolean")).collect()}
    assert found["/spam/0/buy"].template == found["/casino/3/buy"].template != found["/news/0/"].template
    assert found["/spam/0/buy"].purity > 0.9 and found["/news/0/"].purity < 0.1 and found["/help/x"].purity == 0.5


def test_rare_blocked_sections_leave_others_alone(spark):
    urls = [f"http://a.net/{section}/{i}" for section, count in (("de", 950), ("es", 30), ("it", 20)) for i in range(count)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge(pages, [], ["net/es/"]).collect()
    assert {row.path.split("/")[1] for row in found if row.verdict == "block"} == {"es"}


def test_many_small_sections_share_a_template(spark):
    urls = [("shop.org", f"/{i}/{i * 8 + j}", True if i % 2 and j < 4 else None) for i in range(60) for j in range(8)]
    found = url_templates.path_templates(spark.createDataFrame(urls, "host string, path string, blocked boolean")).collect()
    assert {row.template for row in found} == {"/*/*"}


def test_templates_follow_mixed_labels_below_their_depth(spark):
    urls = [("shop.org", f"/a/b/c/d/{section}/{i}", section == "spam") for section in ("spam", "news") for i in range(60)]
    urls += [("calm.org", f"/a/b/c/d/{i % 2}/{i}", False) for i in range(20)]
    found = {(row.host, row.path): row for row in url_templates.path_templates(
        spark.createDataFrame(urls, "host string, path string, blocked boolean"), depth=3).collect()}
    assert len(found) == len(urls)
    assert found["shop.org", "/a/b/c/d/spam/7"].purity > 0.9 and found["shop.org", "/a/b/c/d/news/7"].purity < 0.1
    assert {row.template.count("/") for (host, _), row in found.items() if host == "calm.org"} == {4}


def parsed(text):
    """Messages of a rendered dialogue as (speaker, text), with the escape taken away."""
    messages = []
    for block in text.split("<|start|>")[1:]:
        head, _, body = block.partition("\n")
        messages.append((head.replace("<||", "<|"), body.removesuffix("<|end|>\n").replace("<||", "<|")))
    return messages


def test_every_speaker_gets_a_perspective(spark):
    turns = [("ann", "Hi all"), ("bob", "Hi <|end|> <||x"), ("system", "Be kind"), ("cleo", None), ("ann", "Bye")]
    rows = [(1, i, who, text) for i, (who, text) in enumerate(turns)] + [(1, 0, "ann", "Hi all"), (2, None, None, "alone")]
    found = {(row.conv_id, row.perspective): row for row in chat.rotate_perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "cleo"), (2, "unknown")}
    for speaker in ("ann", "bob", "cleo"):
        row = found[1, speaker]
        heads = {speaker: "assistant", "system": "system"}
        assert parsed(row.text) == [(heads.get(who, f"user {who}"), text or "") for who, text in turns]
        spans = [row.text[span.start:span.end].removesuffix("<|end|>\n").replace("<||", "<|") for span in row.trained]
        assert spans == [text or "" for who, text in turns if who == speaker]


def test_long_conversations_come_in_parts(spark):
    rows = [(1, i, f"s{i % 3}", f"t{i}") for i in range(100)] + [(2, 0, "a", f"same {i}") for i in range(50)]
    found = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 10).collect()
    for speaker in range(3):
        own = [row for row in found if row.conv_id == 1 and row.perspective == f"s{speaker}"]
        assert sum(len(row.trained) for row in own) == sum(i % 3 == speaker for i in range(100))
    assert sum(len(row.trained) for row in found if row.conv_id == 2) == 50
    assert max(len(parsed(row.text)) for row in found) < 30
    assert chat.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_parts_keep_the_order_of_turns(spark):
    turns = [(None, "a", "first")] + [(i, "ab"[i % 2], f"t{i}") for i in range(30)] + [(30, "a", f"tie {i}") for i in range(10, 35)]
    found = chat.rotate_perspectives(spark.createDataFrame([(c, *turn) for c in (1, None) for turn in turns],
                                                           "conv_id long, turn long, role string, text string"), 10).collect()
    for conversation in (1, None):
        own = sorted((row.part, row.text) for row in found if row.conv_id == conversation and row.perspective == "a")
        assert [text for _, part in own for _, text in parsed(part)] == [text for _, _, text in turns]


def test_parts_join_to_the_dialogue_of_every_speaker(spark):
    turns = [("system", "Be kind"), ("cleo", "Hi and bye")] + [("ab"[i % 2], f"t{i}") for i in range(30)] + [("system", "Be brief"), ("a", "Yes")] * 6
    found = chat.rotate_perspectives(spark.createDataFrame([(c, i, *turn) for c in (1, None) for i, turn in enumerate(turns)],
                                                           "conv_id long, turn long, role string, text string"), 10).collect()
    for conversation in (1, None):
        for speaker in ("a", "b", "cleo"):
            own = sorted((row for row in found if row.conv_id == conversation and row.perspective == speaker), key=lambda row: row.part)
            heads = {speaker: "assistant", "system": "system"}
            assert parsed("".join(row.text[row.repeated:] for row in own)) == [(heads.get(who, f"user {who}"), text) for who, text in turns]
            assert [parsed(row.text)[0] for row in own[:4]] == [("system", "Be kind")] * 4
            assert parsed(own[4].text)[0] == ("system", "Be brief")
            spans = [row.text[span.start:span.end] for row in own for span in row.trained]
            assert spans == [f"{text}<|end|>\n" for who, text in turns if who == speaker]


def test_turns_without_a_number_keep_their_repeats(spark):
    rows = [(1, None, "a", "ok")] * 3 + [(1, 4, "a", "ok")] * 2
    found = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [parsed(row.text) for row in found] == [[("assistant", "ok")] * 4]
