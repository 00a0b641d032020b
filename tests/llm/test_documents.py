"""Operators over whole documents, against brute force on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quakelens.llm import (
    content_chunks,
    license_templates,
    near_duplicates,
    packing,
    quality_net,
    repeated_strings,
    soft_mixing,
    weighted_fingerprints,
)
from quakelens.llm.components import connected_components
from quakelens.llm.word_shingles import shingle_set

SCHEMA = "doc_id long, text string, lang string, n_spans long"  # the last clashes with a result's column


def _prose(words: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop é") for _ in range(r.randint(2, 9))).strip() or "x" for _ in range(words))


def _texts() -> list[str | None]:
    long = _prose(9000, 1)
    passage = _prose(60, 2)
    words = _prose(300, 3).split()
    texts = [None, "", " \n\t ", "one", "one", "ONE", "two words", long, long, f"{_prose(40, 4)} {passage} {_prose(30, 5)}",
             f"{_prose(20, 6)} {passage} {_prose(50, 7)}", "ab" * 700, "ab" * 650, "é" * 120, "x" + "é" * 130, passage + passage]
    for share in (0, 5, 10, 14, 16, 20, 30, 60):  # copies with more and more words changed
        r = random.Random(share)
        texts.append(" ".join(f"new{r.random()}" if r.randrange(300) < share / 3 else w for w in words))
    return texts + [" ".join(words)] * 5


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {(i * 37) % 101: t for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df) -> dict:
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def _components(nodes, links) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return label


def test_components_follow_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (139, 250), (5, 6)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in _components({n for link in links for n in link}, links).items() if n != 3}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {i: set(shingle_set(t).tolist()) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = _components(sets, links)
    got = _rows(near_duplicates.near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert len(set(label.values())) < len(label) - 10


def test_shingles_fold_case_and_ascii_space_only():
    assert shingle_set("A b\x0bC\td e").tolist() == shingle_set("a B c d  E\n").tolist()
    assert len(shingle_set("a b")) == 1 and len(shingle_set("a b c d e f")) == 2
    assert shingle_set("É b").tolist() != shingle_set("é b").tolist()
    assert len(shingle_set("a\xa0b c\x1cd e f g")) == 1  # neither of the two odd characters parts words


def _repeats(texts: dict) -> dict:
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        covered = np.zeros(len(data) + 2, dtype=np.int8)
        for p in range(len(data) - 99):
            piece = data[p : p + 100]
            if piece in seen:
                covered[p + 1 : p + 101] = 1
            seen.add(piece)
        kept = bytes(b for b, c in zip(data, covered[1:]) if not c)
        result[i] = (len(data), len(data) - len(kept), int((np.diff(covered) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("frequent,most", [(1.0, 2000), (1.0, 1), (0.0, 1)])
def test_repeated_strings_equal_brute_force(docs, texts, monkeypatch, frequent, most):
    """The last two cases send anchors with several surroundings, and all anchors, through the digests."""
    monkeypatch.setattr(repeated_strings, "MOST_SEGMENTS", most)
    if not frequent:
        monkeypatch.setattr(repeated_strings, "frequent_anchors", lambda d, n: np.unique(np.concatenate(
            [repeated_strings.anchors(np.frombuffer((t or "").encode(), np.uint8))[0] for t in texts.values()])))
    got = _rows(repeated_strings.describe_repeats(docs))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for i, r in got.items()} == _repeats(texts)


def test_removal_keeps_characters_and_columns_whole(docs, texts):
    got = _rows(repeated_strings.remove_repeats(docs))
    assert set(next(iter(got.values())).asDict()) == set(docs.columns)
    for i, (size, removed, _, _) in _repeats(texts).items():
        if texts[i] is None:
            assert got[i]["text"] is None
        else:
            assert 0 <= len(got[i]["text"].encode()) - (size - removed) <= 6  # halves of characters stay


def test_content_chunks_find_passages_and_spare_the_rest(docs, texts):
    got = _rows(content_chunks.repeated_passages(docs))
    place = {t: i for i, t in texts.items() if t}
    assert {i: r["n_bytes"] for i, r in got.items()} == {i: len((t or "").encode()) for i, t in texts.items()}
    one, two = (next(i for t, i in place.items() if t.startswith(_prose(n, s))) for n, s in ((40, 4), (20, 6)))
    later, earlier = max(one, two), min(one, two)
    assert got[later]["n_removed"] > 100 and got[later]["copied_from"]
    assert got[earlier]["copied_from"] == [] or min(got[earlier]["copied_from"]) < earlier
    alone = next(i for t, i in place.items() if t == "two words")
    assert (got[alone]["n_removed"], got[alone]["spans"]) == (0, [])
    for i, row in got.items():
        assert row["n_removed"] == sum(s["end"] - s["start"] for s in row["spans"]) and row["n_spans"] == len(row["spans"])


def test_short_texts_repeat_only_as_a_whole(spark):
    short = _prose(9, 12)[:70]
    texts = {1: f"{short} {_prose(40, 13)}", 2: short, 3: short, 4: short[:40], 5: "one", 6: "one", 7: "one two", 8: "", 9: ""}
    got = _rows(content_chunks.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: (r["n_removed"], r["copied_from"]) for i, r in got.items() if r["n_spans"]} == {
        3: (len(short.encode()), [2]), 6: (3, [5])}


def test_chunks_resist_insertions():
    def cut(text: bytes) -> set[bytes]:
        edges = [*content_chunks.chunk_starts(np.frombuffer(text, np.uint8)).tolist(), len(text)]
        return {text[a:b] for a, b in zip(edges, edges[1:])}

    data = _prose(2000, 9).encode()
    assert max(map(len, cut(b"a" * 9000))) == content_chunks.LONGEST
    assert len(cut(data) - cut(data[:500] + b"inserted" + data[500:])) <= 3


def test_fingerprints_estimate_weighted_similarity(docs, texts):
    got = _rows(weighted_fingerprints.compare_with_edits(docs))
    order = sorted(texts, reverse=True)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, after = texts[i] or "", texts[following] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = Counter(text.lower().split()), Counter(edited.lower().split())
        likeness = sum((a & b).values()) / sum((a | b).values()) if a or b else 1
        assert abs(got[i]["near_edited"] - likeness) < 0.2
    same = {texts[i]: r["fingerprint"] for i, r in got.items() if texts[i]}
    assert all(r["fingerprint"] == same[texts[i]] for i, r in got.items() if texts[i])


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_vocabulary().replace(".tiktoken", ".json"))
    rows = packing.packed_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == set(texts)
    for i, pieces in by_doc.items():
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        pieces.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces))) and all(r["length"] == 1024 for r in pieces[1:])
        at = 0
        for r in pieces:
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(np.array(ids[at : at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 1024
    assert len(by_sequence) <= sum(r["length"] for r in rows) / 1024 + 2


def test_special_tokens_and_closing_of_the_fullest():
    import os

    from tokenizers import Tokenizer

    text = "a<|endoftext|> b c\r\n  it's 123"
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing._encoding(packing.default_vocabulary()).encode(text, allowed_special="all") == full.encode(text, add_special_tokens=False).ids
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3, 1)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0), (2, 8)]


def test_quality_is_learned_and_held_out_rows_are_not_used(spark):
    rows = [(i, _prose(60, i) if i % 2 else " ".join(f"{w} {w}!!" for w in _prose(30, i).upper().split())) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if zlib.crc32(str(i).encode()) % 5 else 1 - i % 2) for i in range(300)] + [(5, None)],
                                   "doc_id long, quality int")
    net = quality_net.fit_on_labels(docs, labels)
    got = {r["doc_id"]: r["quality_score"] for r in quality_net.with_quality(docs, net).collect()}
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(300)) and 0 <= got[1000] == got[1001] <= 1
    assert quality_net.fit([], []).score("any") == pytest.approx(0.5, abs=0.01)


def test_long_texts_score_as_one(monkeypatch):
    net = quality_net.fit(["good words here"] * 4 + ["BAD!! BAD!!"] * 4, [1] * 4 + [0] * 4, epochs=2)
    text = _prose(5000, 4) + " BAD!! BAD!!"
    whole = net.score(text)
    monkeypatch.setattr(quality_net, "SLICE_BLOCKS", 7)
    assert net.score(text) == pytest.approx(whole, abs=1e-5)


def test_license_phrases_and_templates(spark):
    mit = dict((x[0], x[2]) for x in license_templates.TEMPLATES if x[1])["mit"]
    plain = mit.replace("<<beginOptional>>", "").replace("<<endOptional>>", "").replace("<<var;name=holders;words=1-8>>", "X Org")
    texts = {1: None, 2: "", 3: "CC-BY cc by; General Public  License", 4: f"before {plain} after", 5: plain.replace("free of charge", "free"),
             6: "Licensed under the Apache License, Version 2.0.", 7: "all rights reserved", 8: "ALL RIGHTS RESERVED. " * 2}
    got = _rows(license_templates.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for i, r in got.items() if i in (1, 2, 3, 7, 8)} == {
        1: (0, None, None, ""), 2: (0, None, None, ""), 3: (3, 0, 4, "cc-by,gpl"), 7: (0, None, None, ""), 8: (2, 0, 3, "reserved")}
    assert (got[4]["labels"], got[4]["score"], got[4]["matches"][0]["first_word"]) == ("mit", 1.0, 1)
    assert (got[5]["labels"], got[6]["labels"]) == ("", "apache-2.0")


def test_mixing_reaches_its_targets(spark):
    rows = [(i, _prose(50, i) + (" zap zap zap" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "zap" if i % 4 == 0 else "plain") for i in range(200)] + [(3, None)], "doc_id long, domain string")
    for shares, most in (({"plain": 0.9, "zap": 0.1}, 4.0), ({"plain": 0.5, "zap": 0.5}, 4.0), ({"plain": 0.95, "zap": 0.05}, 1.0)):
        mixed = soft_mixing.mixing_rates(docs, labelled, shares, most).cache()
        totals = mixed.select(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("posteriors")[d]).alias(d) for d in shares)).first()
        assert mixed.count() == 401 and mixed.where(f"rate < 0 or rate > {most}").count() == 0
        assert totals["zap"] / sum(totals) == pytest.approx(shares["zap"], abs=0.01 if most > 1 else 0.03)


@pytest.mark.parametrize("toxic", [0, 2, 100])
def test_mixing_stage_leaves_out_only_excess_toxic_text(spark, tmp_path, toxic):
    rows = [(i, _prose(50, i) + " zap zap zap" * 5 * (i < toxic)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(i, int(i < toxic)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).collect()}
    assert kept >= set(range(toxic, 400))
    assert len(kept) == 400 if toxic < 8 else len(kept) < 330


def test_mixing_stage_keeps_all_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(i, _prose(20, i)) for i in range(50)], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).count() == 50


def test_empty_tables_give_empty_results(nothing, spark):
    labels = spark.createDataFrame([], "doc_id long, domain string")
    for result in (near_duplicates.near_duplicate_groups(nothing), repeated_strings.describe_repeats(nothing),
                   content_chunks.repeated_passages(nothing), weighted_fingerprints.compare_with_edits(nothing),
                   packing.packed_documents(nothing), license_templates.scan_licenses(nothing),
                   soft_mixing.mixing_rates(nothing, labels, {"a": 1.0, "b": 1.0})):
        assert result.collect() == []


def test_a_document_delivered_twice_repeats_nothing(spark, tmp_path):
    """Long texts made up for the test: one delivered twice, one that copies it, two under one id."""
    text = _prose(100, 1)
    rows = [(1, text), (1, text), (2, "New words. " + text), (2, "New words. " + text), (3, _prose(90, 3)), (3, _prose(90, 4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = sorted((r["doc_id"], r["n_removed"], r["n_spans"]) for r in repeated_strings.describe_repeats(docs).collect())
    assert removed == [(1, 0, 0)] * 2 + [(2, len(text.encode()), 1)] * 2 + [(3, 0, 0)] * 2
    for r in content_chunks.repeated_passages(docs.where("doc_id < 3")).collect():
        assert r["n_removed"] <= r["n_bytes"] and r["n_spans"] == r["doc_id"] - 1
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    kept = corpus_pipeline.cut_repeated_text(spark, kept, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_very_many_phrases_in_one_text():
    words = b" all rights reserved" * 100_000
    assert license_templates.phrase_places(words + b" ")[-1] == (3 * 99_999, "reserved")


def test_rows_without_id_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, None), (1, "one two"), (1, "one two")], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 4
    assert repeated_strings.remove_repeats(docs).count() == 4
    assert packing.packed_documents(docs).count() == 4
    assert weighted_fingerprints.compare_with_edits(docs).count() == 4
    assert content_chunks.repeated_passages(docs).count() == 4
    assert license_templates.scan_licenses(docs).count() == 4
