"""Operators over words and tokens, against plain Python on rows made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quakelens.llm import collocations, count_filters, spelling_variants, token_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _text(words: int, seed: int, vocabulary: int = 40) -> str:
    r = random.Random(0)
    known = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 6))) for _ in range(vocabulary)]
    r = random.Random(seed)
    return "".join(r.choice(known) + r.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "-"]) for _ in range(words))


# ------------------------------------------------------------------ tokens

TEXTS = [None, "", " ", "two words", "a<|endoftext|>b <|endoftext|>", "it's  spaced \n\n out", "日本語のテキスト" * 50, "x" * 5000,
         "<s> odd </s>", " lead and trail ", "a b " * 60_000, _text(3000, 1), _text(40_000, 2) + "Ends here"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    folder = os.environ["TOKENIZER_DIR"]
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=os.path.join(folder, name))
        expected = [len(processor.encode(t or "")) for t in TEXTS]
    else:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        expected = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in TEXTS]
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(tuple(r) for r in token_counts.count_tokens(docs, os.path.join(folder, name), limit=5).collect())
    assert got == sorted((i, len((t or "").encode()), expected[i], expected[i] > 5) for i, t, _ in rows)
    assert token_counts.count_tokens(docs.limit(0), os.path.join(folder, name)).collect() == []


def test_stretches_are_cut_between_words_only():
    text = _text(20_000, 3)
    parts = list(token_counts.stretches(text, 100))
    assert "".join(parts) == text and len(parts) > 100
    assert all(re.match(" [a-z]", p) for p in parts[1:])
    assert list(token_counts.stretches("é " * 500, 100)) == ["é " * 500]


def test_runs_of_blanks_too_long_for_the_fast_encoder(spark):
    docs = spark.createDataFrame([(1, " " * 1_500_000)], "doc_id long, text string")
    row = token_counts.count_tokens(docs, token_counts.default_vocabulary()).first()
    assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (1_500_000, 1_500_000, True)


# ------------------------------------------------------------------ phrases

def _collocations(rows, min_count: int, most: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for phrase, a in often.items():
            if any(len(q) > len(phrase) and phrase in (q[:2], q[1:]) and 100 * often[q] >= 50 * a for q in often):
                continue
            score, k = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            result.append((lang, rank, phrase, -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("lot,round_bits", [(1 << 21, 11), (400, 2)])
def test_collocations_equal_brute_force(spark, monkeypatch, lot, round_bits):
    monkeypatch.setattr(collocations, "LOT_WORDS", lot)
    monkeypatch.setattr(collocations, "ROUND_BITS", round_bits)
    rows = [("en" if i % 3 else "de" if i % 2 else None, _text(60, i % 17)) for i in range(90)]
    rows += [("en", None), ("en", ""), ("fr", "One. Two? three\x0bfour \xa0five"), ("en", "Big\tCat " * 500), ("und", "big cat, " * 12)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, w1 int").repartition(4)
    got = sorted(tuple(r) for r in collocations.collocations(docs, min_count=3, most=25).collect())
    assert got == _collocations(rows, 3, 25) and len(got) > 40


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).collect() == []


@pytest.mark.parametrize("bits,slice_bits", [(40, 0), (48, 5), (64, 3)])
def test_count_filters_lose_nothing(bits, slice_bits):
    r = np.random.default_rng(5)
    top = np.uint64(2**bits - 1)
    keys = [r.integers(0, 2**64, 3000, dtype=np.uint64) & top for _ in range(3)]
    keys[0][:900], keys[1][:600], keys[2][:300] = keys[0][0], keys[1][0], keys[2][0]  # one key 300 times over
    spread = count_filters.spread(keys, bits)
    spread[0][1000:1400] = spread[0][1000]  # different keys with the same mixed id
    tallied, counts = count_filters.tally(spread)
    expected = Counter(zip(*(column.tolist() for column in spread)))
    assert dict(zip(zip(*(c.tolist() for c in tallied)), counts.tolist())) == expected and max(counts) == 300
    back = Counter()
    for name, data in count_filters.filters(tallied, counts, bits, slice_bits):
        part, part_counts = count_filters.read_filter(data, name, 3, bits, slice_bits)
        back.update(dict(zip(zip(*(c.tolist() for c in part)), part_counts.tolist())))
    assert back == expected
    assert all((a == b).all() for a, b in zip(count_filters.spread(count_filters.spread(keys, bits), bits), keys))


# ------------------------------------------------------------------ spelling

def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


@pytest.mark.parametrize("most", [4000, 3])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(spelling_variants.near_words, "__defaults__", (most,))
    r = random.Random(4)
    words = {"".join(r.choice("aabé") for _ in range(r.randint(5, 9))) for _ in range(700)}
    words |= {"ab" * 40, "ab" * 40 + "a", "ab" * 20 + "b" + "ab" * 20, "aaaaa", "aaaaaa", "baaaaa", "aaaaab", "four", "日本語日本", "日本語本日本"}
    counts = {w: r.choice([1, 2, 3, 3, 4, 5, 8, 13, 30]) for w in sorted(words)}
    rows = [(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 0)] * 5
    kept = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in kept if _one_edit(v, w)] for w in kept}
    forms = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 2 * kept[w]:
            forms[w] = best

    def root(w: str) -> str:
        return root(forms[w]) if w in forms else w

    got = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(3)).collect()
    assert sorted(tuple(x) for x in got) == sorted(
        ((w, forms.get(w), root(w), n, len(near[w]), kept.get(forms.get(w))) for w, n in kept.items()), key=lambda x: x[0])
    assert len(forms) > 100 and any(forms[w] in forms for w in forms)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "It's École, naïve_ONE 日本x"), (2, None), (3, "12")], "doc_id long, text string")
    assert [tuple(r) for r in spelling_variants.document_words(docs).collect()] == [
        (1, w) for w in ("it", "s", "École", "naïve", "one", "x")]
    none = spelling_variants.document_words(docs.where("doc_id > 1"))
    assert spelling_variants.spelling_variants(none).collect() == []
