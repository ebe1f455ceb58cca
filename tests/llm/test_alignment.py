"""Aligned tokens against a plain version that walks over all pairs of overlapping tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from segmentkit.llm import alignment


@pytest.fixture(scope="module")
def paths():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of the tokenizers")
    return alignment.token_paths()


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    words = ["the", "running", "Übergröße", "漢字", "1234", "don't", "x=y;", "\n\n", "  ", "𝔘nicode", "<s>", "<|endoftext|>", "naïve"]
    made = [(i, " ".join(rng.choice(words, 40))) for i in range(40)]
    odd = [None, "", " ", "▁ not given back", "a", "é", "\x00", "\r\n\t", "ab" * 20_000, " lead", "same words", "same words"]
    return made + [(100 + i, t) for i, t in enumerate(odd)]


def plain(texts, paths):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    spans = {}
    for i, text in texts:
        whole = (" " + text).encode() if text else b""
        a, b = [], []
        if text:
            code = first.encode(" " + text, add_special_tokens=False)
            # characters of the vocabulary stand for one byte each
            at = 0
            for ident, token in zip(code.ids, code.tokens, strict=True):
                a.append((ident, at, at + len(token)))
                at += len(token)
            at, joined = 0, b""
            for ident in second.encode(text):
                piece = second.id_to_piece(ident)
                piece = bytes([int(piece[3:-1], 16)]) if second.is_byte(ident) else piece.replace("▁", " ").encode()
                b.append((ident, at, at + len(piece)))
                at += len(piece)
                joined += piece
            if joined != whole:
                a, b = [], []
        spans[i] = a, b
    documents = Counter()
    links = defaultdict(list)
    for i, (a, b) in spans.items():
        start = 0
        for x, low, high in a:
            while start < len(b) and b[start][2] <= low:
                start += 1
            for y, left, _ in b[start:]:
                if left >= high:
                    break
                links[i].append((x, y))
        documents.update(set(links[i]))
    top = Counter()
    for (x, _), n in documents.items():
        top[x] = max(top[x], n)
    out = set()
    for i, (a, b) in spans.items():
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, low = [], 0
        for high in shared:
            groups.append("|".join(",".join(str(x) for x, s, _ in side if low <= s < high) for side in (a, b)))
            low = high
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.add((i, len(a), len(b), len(shared), len(links[i]), sum(documents[p] == top[p[0]] for p in links[i]),
                 sum(documents[p] for p in links[i]), digest))
    return out


def test_alignment_matches_a_plain_version(spark, texts, paths):
    short = [(i, t if t is None or len(t) < 10_000 else t[:2_000]) for i, t in texts]
    docs = spark.createDataFrame([(i, t, "z") for i, t in short], "doc_id long, text string, n_a string").repartition(3)
    found = alignment.align_tokens(docs, *paths).collect()
    assert {tuple(r) for r in found} == plain(short, paths)


def test_groups_spell_the_text(spark, texts, paths):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    first, second = alignment.byte_tokens(paths[0]), alignment.piece_tokens(paths[1])
    given = dict(texts)
    for row in alignment.aligned_groups(docs, *paths).collect():
        spelled = [[tokens.spelled(np.array(ids, int)) for ids in (g[k] for g in row.groups)]
                   for k, tokens in enumerate((first, second))]
        assert spelled[0] == spelled[1]
        text = given[row.doc_id]
        assert b"".join(spelled[0]).decode() == (" " + text if text and "▁" not in text else "")


def test_odd_tables(spark, paths):
    docs = spark.createDataFrame([(None, "some text"), (1, "some text"), (1, "some text")], "doc_id long, text string")
    found = alignment.align_tokens(docs, *paths).collect()
    assert len(found) == 3 and {r.count_sum for r in found} == {3 * found[0].n_links}
    assert alignment.align_tokens(docs.limit(0), *paths).count() == 0
