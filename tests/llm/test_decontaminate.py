"""Search for evaluation items: spread edits against a plain edit-distance search, shared prompts and text ids."""

import numpy as np
import pytest

from segmentkit.llm import decontaminate as D

WORDS = ["".join(np.random.default_rng(i).choice(list("abcdefghijklmnopqrstuvwxyz"), 3 + i % 6)) for i in range(300)]


def made_up_text(seed: int, length: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length))


def edited(text: str, every: int, seed: int) -> str:
    """One made-up edit in each ``every`` characters: an exchange, a loss or an addition."""
    rng = np.random.default_rng(seed)
    out = list(text)
    for place in range(every // 2, len(out), every):
        out[place] = ["#", "", out[place] + "#"][rng.integers(3)]
    return "".join(out)


def fewest_edits(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_spread_edits_match_a_plain_search(spark):
    items = [made_up_text(i, 16) for i in range(4)]
    texts = [f"{made_up_text(100 + n, 4)} {edited(items[n % 4], every, n)} {made_up_text(200 + n, 4)}"
             for n, every in enumerate([4, 5, 8, 11, 11, 12, 13, 14, 16, 20, 30, 60])]
    found = {(r.doc_id, r.item_id) for r in D.leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    sure = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            edits = [(fewest_edits(item[start:start + length], text), length)
                     for start, length in D.cut(np.frombuffer(item.encode(), np.uint8))]
            if any(e <= length // D.SPREAD for e, length in edits):
                sure.add((t, i))
            elif all(e > length * D.EDIT_SHARE for e, length in edits):
                assert (t, i) not in found
    assert sure <= found and len(sure) >= 8


@pytest.fixture(scope="module")
def prompted(spark):
    prompt = "read the question below with care and then choose the one best answer from the list that follows it:"
    rows = [(f"q{i}", f"{prompt} {made_up_text(1000 + i, 14)}") for i in range(3000)]
    rows += [("short", f"{prompt} why is it so?"), ("none", None)]
    return prompt, dict(rows), spark.createDataFrame(rows, "item_id string, text string")


def test_a_shared_prompt_is_no_item(spark, prompted):
    prompt, items, asked = prompted
    made = {"prompt": f"{prompt} " * 20, "whole": f"so {items['q7']} end", "own": items["q8"].removeprefix(prompt),
            "short": items["short"].upper(), "other": f"{prompt} why is it not so?", "none": None}
    docs = spark.createDataFrame(list(made.items()), "doc_id string, text string")
    assert {(r.doc_id, r.item_id) for r in D.leaks(docs, asked).collect()} == {("whole", "q7"), ("own", "q8"), ("short", "short")}
    assert {r.doc_id for r in D.without_leaks(docs, asked).collect()} == {"prompt", "other", "none"}


def test_parts_of_an_item_around_a_prompt():
    words = [f"word{i}" for i in range(30)]
    text = " ".join(words)
    data = np.frombuffer(text.encode(), np.uint8)

    def parts(prompts):
        return [(text[start:end], free) for start, end, free in D.own_parts(data, prompts)]

    assert parts([]) == [(text, True)]
    assert parts([10]) == [(" ".join(words[:10]), True), (" ".join(words[18:]), True)]
    assert parts([0, 5]) == [(" ".join(words[13:]), True)]
    assert parts([21]) == [(" ".join(words[:21]), True), (" ".join(words[24:]), False)]  # word29 and words around it
    assert parts(list(range(23))) == [(text, False)]
