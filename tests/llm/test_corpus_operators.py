"""Corpus operators on small rows made up for the tests, odd rows included, against plain Python."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from segmentkit.llm import chat, decontaminate, dedup, mixing, privacy, quality, sharding, toxicity, urls, warc

SCHEMA = "doc_id long, text string, lang string, source string, shard string"
WORDS = [f"w{i}" for i in range(400)]


def made_up_text(seed: int, length: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up_text(1)
    rows = [(1, base), (2, base), (3, base.replace("w1 ", "W1  ") + " end"), (4, made_up_text(2)), (5, None), (6, ""),
            (7, " \n\t "), (8, "one"), (9, "One"), (10, made_up_text(3, 30_000)), (11, "é ü 漢字 " * 30), (11, "é ü 漢字 " * 30)]
    rows = [(i, t, None, ["a", "b", None][i % 3], "x") for i, t in rows]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    made = [(100 + i, made_up_text(i // 6).replace(f"w{i % 6}", "z"), None, None, None) for i in range(120)]
    every = docs.unionByName(spark.createDataFrame(made, SCHEMA))
    sets = {r.doc_id: shingles(r.text, 2) for r in every.collect()}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = dedup.near_duplicates(every, length=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: root(i) for i in sets}
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found) and len(found) == every.count()
    assert dedup.near_duplicates(empty).count() == 0


def test_personal_data_spans(spark, empty):
    made = "write a.b@mail.example.com or +1 (555) 555-0100, card 4111 1111 1111 1111, ip 10.0.0.1 iban GB82 WEST 1234 5698 7654 32"
    texts = spark.createDataFrame([(1, made), (2, None), (3, "1" * 50_000), (4, "a" * 50_000 + "@"), (5, "1.2.3.256")],
                                  "doc_id long, text string")
    found = {r.doc_id: {s.kind: s.text for s in r.found} for r in privacy.find_personal_data(texts).collect()}
    assert found.pop(1) == {"email": "a.b@mail.example.com", "phone": "+1 (555) 555-0100", "card": "4111 1111 1111 1111",
                            "ip": "10.0.0.1", "iban": "GB82 WEST 1234 5698 7654 32"}
    assert not any(found.values())
    assert "<card>" in privacy.masked(texts).filter("doc_id = 1").first().text
    assert privacy.find_personal_data(empty).count() == 0


def test_quality_measures_and_verdicts(docs, empty):
    for row in quality.measures(docs).join(docs, "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    kept = {r.doc_id: r.kept for r in quality.judge(quality.measures(docs)).collect()}
    assert kept[1] and kept[10] and not kept[5] and not kept[8] and not kept[11]
    assert quality.judge(quality.measures(empty)).count() == 0


def test_votes_of_rules_that_look_for_different_defects():
    votes = np.array([[1, 1, 1], [-1, 1, 1], [1, -1, 1], [1, 1, 0]])
    chance = quality.fit_votes(votes, np.array([900.0, 60.0, 30.0, 10.0]))
    assert chance[0] > 0.5 > max(chance[1], chance[2]) and chance[3] > 0.5


def test_leaks_with_and_without_edits(spark, docs, empty):
    item = made_up_text(50, 40)
    texts = spark.createDataFrame([
        (1, made_up_text(60) + "\n" + item.upper() + " " + made_up_text(61)), (2, made_up_text(62) + item.replace("w3", "w9", 1)),
        (3, made_up_text(63, 500)), (4, None), (5, item[:30])], "doc_id long, text string")
    asked = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(texts, asked).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontaminate.without_leaks(texts, asked).collect()} == {3, 4, 5}
    assert decontaminate.leaks(empty, asked).count() == 0 and decontaminate.leaks(docs, asked.limit(0)).count() == 0


def test_leaks_of_excerpts_and_exchanged_words(spark):
    item = made_up_text(51, 60).split()
    made = [" ".join(item[first:first + 13]) for first in range(1, 47)]
    made += [" ".join("other" if i % every == 3 else word for i, word in enumerate(item)) for every in (10, 7)]
    made += [" ".join(item[20:25])]
    texts = spark.createDataFrame([(i, f"{made_up_text(70 + i)} {text} {made_up_text(170 + i)}") for i, text in enumerate(made)],
                                  "doc_id long, text string")
    asked = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.leaks(texts, asked).collect()} == set(range(len(made) - 1))


def test_leaks_of_short_items(spark):
    made = ["He asked: what is  2+2? Four.", "what is 2+23?", "Somewhat is 2+2?", "what is 2-2?", "WHAT IS 2+2?", None, "shorts", "a (short) one"]
    texts = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, "What is 2+2?"), (2, "short"), (3, "?"), (4, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(texts, asked).collect()} == {(0, 1), (4, 1), (7, 2)}
    assert decontaminate.without_leaks(texts, asked, short_items=False).count() == len(made)


def test_toxicity_learns_marking_words(spark, empty):
    made = [(i, made_up_text(i, 60) + (" nastyword" if i % 5 == 0 else "")) for i in range(300)] + [(300, None), (301, "")]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity(texts, labels).collect()}
    assert all(found[i].predicted == int(i % 5 == 0) for i in range(300)) and found[300].predicted == found[301].predicted == 0
    assert toxicity.toxicity(empty, labels).count() == 0
    assert {r.score for r in toxicity.toxicity(texts, labels.limit(0)).collect()} == {0.0}


def test_toxicity_learns_words_of_a_rare_language(spark):
    # made-up words: 10 of 400 labelled toxic texts have only the rare one
    def made(i):
        text = made_up_text(i, 40) + (" rareslur " if i % 200 == 0 else " nastyword " if i % 5 == 0 else " ") + made_up_text(i + 5000, 20)
        return text.translate(str.maketrans("0123456789", "abcdefghij"))

    texts = spark.createDataFrame([(i, made(i)) for i in range(2400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(2000)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.toxicity(texts, labels).filter("doc_id >= 2000").collect()}
    assert found == {i: int(i % 5 == 0) for i in range(2000, 2400)}


def test_nearest_examples_equal_a_full_scan():
    rng = np.random.default_rng(5)
    rows = {}
    for _ in range(500):
        terms = tuple(sorted(rng.choice(30, rng.integers(1, 5), replace=False).tolist()))
        rows[terms, tuple(rng.integers(1, 4, len(terms)).tolist())] = (int(rng.integers(1, 4)), 1)
    idf = rng.random(30) + 0.5
    index = toxicity.Examples([(*key, *votes) for key, votes in rows.items()], idf)
    kept = sorted((*key, *votes) for key, votes in rows.items())
    vectors = np.zeros((len(kept), 30))
    for i, (terms, times, *_) in enumerate(kept):
        vectors[i, list(terms)] = toxicity.unit_weights(times, idf[list(terms)])
    for terms, times, *_ in kept[::25]:
        query = np.zeros(30)
        query[list(terms)] = toxicity.unit_weights(times, idf[list(terms)])
        near = vectors @ query
        order = np.argsort(-near, kind="stable")
        last = near[order[np.searchsorted(np.cumsum([kept[i][2] for i in order]), 25)]]
        assert set(index.nearest(terms, times, 25)[0].tolist()) == set(np.flatnonzero((near >= last - 1e-9) & (near > 0)).tolist())


def test_mix_meets_its_targets(spark, docs, empty):
    made = [(i, made_up_text(i, 5 + i % 40), None, "abcd"[min(i % 8, 3)], "x") for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(made, SCHEMA)).select("row.source", "size", "source_size", "target", "times").collect()
    taken, target = defaultdict(int), {}
    for row in mixed:
        taken[row.source] += row.times * row.size
        target[row.source] = row.target
        assert row.times <= 2 and row.target <= 2 * row.source_size
    assert all(abs(taken[s] - target[s]) <= 45 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(empty).count() == 0


def test_shards_are_even_and_gapless(spark, docs, empty):
    made = spark.createDataFrame([(i, made_up_text(i % 900, 20), None, None, "x") for i in range(1000)], SCHEMA)
    rows = sharding.shard(made, 8).collect()
    loads, slots, groups = defaultdict(int), defaultdict(list), defaultdict(set)
    for row in rows:
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
        groups[row.row.text].add(row.shard)
    assert max(loads.values()) <= 1.02 * min(loads.values()) and len(loads) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(g) == 1 for g in groups.values())
    placed = sharding.sharded_documents(docs)
    assert placed.count() == docs.count() and placed.columns == [*docs.columns[:-1], "shard", "slot"]
    assert sharding.sharded_documents(empty).count() == 0


def test_url_rules_and_templates(spark):
    made = ["https://A.Example.net/en/5?x", "http://b.example.com/de/1#t", "http://example.com", None, "no scheme", "http://badnet/x",
            "http://c.org/fr/2", "http://net/"] + [f"http://spam.com/de/{i}" for i in range(5)]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    found = {r.page_id: r for r in urls.judge(pages).collect()}
    assert [found[i].rule for i in range(8)] == ["example.net/en/", "example.com/de/", None, None, None, None, "org/fr/", "net/"]
    assert (found[0].host, found[0].path, found[3].host, found[4].path) == ("a.example.net", "/en/5", "", "")
    assert found[9].template == "/de/*" and urls.judge(pages.limit(0)).count() == 0


def test_urls_lean_on_their_own_host_first(spark):
    made = [f"http://spam{i % 9}.example.com/de/{i}" for i in range(90)] + [
        *(f"http://good.org/fr/{i}" for i in range(4)), "http://good.org/de/2", "http://new.info/de/3"]
    made += [f"http://many.info/user/{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvw'[i // 100]}/post/{i}" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    found = {r.page_id: r for r in urls.judge(pages).collect()}
    assert [(found[i].rule, found[i].verdict) for i in (94, 95)] == [(None, "allow"), (None, "block")]
    assert {found[i].template for i in range(96, 396)} == {"/user/*/post/*"} and len(found) == len(made)


def test_archives_read_back_from_any_ranges(spark, tmp_path):
    # made-up pages, one of them holding text like a record header
    made = [(i, f"http://x/{i}", "<p>same</p>" if i % 3 == 0 else f"WARC/1.1\r\n\r\n{made_up_text(i)} é") for i in range(60)]
    made += [(60, None, None), (61, "a\r\nb", "")]
    files = warc.write_archives(spark.createDataFrame(made, "page_id long, url string, html string").repartition(3), str(tmp_path / "out"))
    for size in (997, 1 << 20):
        rows = {r.page_id: r for r in warc.read_archives(files, range_bytes=size).collect()}
        assert len(rows) == 62 == warc.read_archives(files, range_bytes=size).count()
        for page_id, _, html in made:
            data = (html or "").encode()
            assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert rows[page_id].payload_bytes == len(data)
        assert rows[0].refers_to == 57 and rows[57].record_type == "response" and rows[60].refers_to == 61
        assert rows[1].payload == made[1][2]


def test_chats_read_back_as_written(spark):
    # made-up turns full of control strings
    made = [(1, 0, "user", "<|end|> \\ <\\| |> <||>"), (1, 1, "assistant", "a<|next|>b\\\\"), (1, 2, "assistant", "again"),
            (1, 3, "user", None), (2, 5, None, ""), (2, 4, "assistant", "<|user|>")]
    turns = spark.createDataFrame(made, "conv_id long, turn int, role string, text string")
    output = chat.formatted(turns)
    found = {r.conv_id: r for r in chat.read_back(output).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r, t or "") for _, _, r, t in made[:4]]
    assert [(t.role, t.text) for t in found[2].turns] == [("assistant", "<|user|>"), ("", "")]
    assert found[1].learned == ["a<|next|>b\\\\", "again"] and found[1].formatted.count("<|assistant|>") == 1
    assert chat.formatted(turns.limit(0)).count() == 0
