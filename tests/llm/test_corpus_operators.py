"""Training-data operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tokenizers

from casekit.llm import near as near_module
from casekit.llm.exact import drop_copies, exact_copies, where_listed
from casekit.llm.licences import licence_notices
from casekit.llm.mixing import mix_sources
from casekit.llm.near import near_duplicates
from casekit.llm.nearest import nearest_vectors
from casekit.llm.packing import best_fit, improve, pack, packed_sequences, token_pieces
from casekit.llm.personal import personal_spans
from casekit.llm.quality import resample_quality
from casekit.llm.repeats import remove_repeats
from casekit.llm.suffixes import suffix_array
from casekit.llm.tokens import count_tokens

SCHEMA = "doc_id long, text string, source string, lang string, n long, kept boolean"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with copies, near copies, shared passages, an empty, a null and a very long one."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.randint(20, 200)) for _ in range(40)]
    passage = sentence(rng, 90)
    near = [" ".join(w if k != i + 3 else "changed" for k, w in enumerate(plain[0].split())) for i in range(8)]
    shared = [f"{sentence(rng, 30)} {passage} {sentence(rng, 9)}" for _ in range(6)]
    return [*plain, plain[1], plain[1].upper(), plain[2], *near, *shared, "", None, "  ", "word", "x" * 3000,
            sentence(rng, 20_000), "Der Große Bär", "der große bär"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "b", "a", "c"][i % 4], "en", 0, True) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, texts, keep, best):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(i)
    found = by_id(exact_copies(docs, keep=keep))
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert found[i]["keep_id"] == best(ids) and found[i]["group_size"] == len(ids)
            assert found[i]["kept"] == (i == best(ids))
            assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_copies_keeps_one_of_repeated_rows_and_null_ids(spark, docs):
    odd = spark.createDataFrame([(None, "a", None, None, None, None), (None, "b", None, None, None, None),
                                 (7, "c", None, None, None, None), (7, "c", None, None, None, None)], SCHEMA)
    assert sorted(r["text"] for r in drop_copies(odd).collect()) == ["a", "b", "c"]
    assert drop_copies(odd).columns == odd.columns
    assert exact_copies(docs.limit(0)).isEmpty()


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j, two in enumerate(sets[:i]):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    label[i] = label[j] = min(label[i], label[j])
    found = by_id(near_duplicates(docs, width=4))
    assert [found[i]["component_id"] for i in range(len(texts))] == label
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_texts_of_one_template_are_not_listed_in_pairs(spark):
    """Made-up texts that each differ from a template in five places; the last two differ from each other in one."""
    rng = random.Random(8)
    template = sentence(rng, 150).split()

    def changed(words: list[str], places: list[int]) -> list[str]:
        return [sentence(rng, 3).replace(" ", "") if i in places else w for i, w in enumerate(words)]

    texts = [changed(template, [k + rng.randrange(20) for k in range(10, 140, 26)]) for _ in range(400)]
    texts.append(changed(texts[-1], [75]))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    nodes = near_module.sketch(docs, 4, 80).selectExpr("doc_id node", "doc_id component", "n_shingles size", "parity", "firsts")
    rows = near_module.prefix_rows(nodes).toPandas().sort_values(["shingle", "component"], ignore_index=True)
    listed = {(a, b) for pairs in near_module.pairs_apart(rows, 80) for a, b in zip(pairs["a"], pairs["b"])}
    assert (399, 400) in listed and len(listed) < 10


def test_near_duplicates_write_sketches_once(spark, monkeypatch):
    """Sketches are the largest of the tables that the search writes."""
    written, write = [], near_module.materialize

    def noted(df, purpose):
        written.extend(column for column in df.columns if column in ("signature", "marks", "parity", "firsts"))
        return write(df, purpose)

    monkeypatch.setattr(near_module, "materialize", noted)
    rng = random.Random(2)
    texts = [sentence(rng, 40) for _ in range(5)]
    rows = [(7, texts[0]), (3, texts[0] + " more"), (3, texts[0] + " more"), (None, texts[1]), *enumerate(texts[2:], 10)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [
        (0, 0), (3, 3), (3, 3), (7, 3), (10, 10), (11, 11), (12, 12)]
    assert sorted(written) == ["firsts", "marks", "parity", "signature"]


def test_near_duplicates_among_many_texts_of_one_template(spark):
    rng = random.Random(8)
    template, rows = sentence(rng, 200).split(), []
    for i in range(400):
        own, start = list(template), 10 + i % 3 * 60
        own[start:start + 22] = sentence(rng, 22).split()
        twin = list(own)
        twin[start + 30:start + 42] = sentence(rng, 12).split()
        rows += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(twin))]
    sets = [{tuple(words[k:k + 4]) for k in range(len(words) - 3)} for words in (t.split() for _, t in rows)]
    label = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if 100 * len(one & two) >= 80 * len(one | two):
                label[i] = j
    assert label == [i - i % 2 for i in range(800)]
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4))
    assert [found[i]["component_id"] for i in range(len(rows))] == label


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é a@b.example, 10.0.0.256 10.0.0.1; card 4111 1111 1111 1111 or 4111111111111112, +1 (201) 555-0100"
    found = by_id(personal_spans(spark.createDataFrame([(1, text), (2, None), (3, "7" * 50_000)], "doc_id long, text string")))
    assert [text[s["start"]:s["end"]] for s in found[1]["base"]] == [
        "a@b.example", "10.0.0.1", "4111 1111 1111 1111", "+1 (201) 555-0100"]
    assert found[2]["base"] == found[3]["base"] == []


def test_licence_notices(spark):
    rows = [(1, "Some text.\nReleased under the MIT license\nmore"), (2, "under the moon"), (3, None), (4, "")]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["unit"], r["number"], r["licence"]) for r in found] == [(1, "line", 1, "MIT")]


def test_licence_notices_within_longer_passages(spark):
    header = """# Copyright 2020 Some Body
#
# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
# documentation files (the "Software"), to deal in the Software without restriction, including without
# limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
# Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies or substantial portions of
# the Software. It is provided as is, without warranty of any kind, express or implied."""
    rows = [(1, "This is a small tool for maps. Released under the MIT License. Please report what goes wrong."), (2, header)]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["unit"], r["number"], r["licence"]) for r in found) == [
        (1, "within", 0, "MIT"), (2, "within", 0, "MIT")]


def test_licences_of_one_family_are_told_apart(spark):
    names = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
             "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
    rows = [(i, f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
                f"Public License as published by the Free Software Foundation; either version {version} of the License, or "
                "(at your option) any later version.") for i, (name, version) in enumerate(names.values())]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["licence"] for r in sorted(found)] == [*names]


def test_packed_sequences_hold_all_tokens(docs, texts):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    pieces = pack(token_pieces(docs, path, with_ids=True))
    rows = sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], dtype="<u4") for r in packed_sequences(pieces).collect()}
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in rows)
    assert max(map(len, sequences.values())) <= 1024
    library = tokenizers.Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [x for r in rows if r["doc_id"] == i for x in sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]


def test_local_search_empties_a_bin():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    bins, gaps = best_fit(lengths, 10)
    assert (gaps < 10).sum() == 3
    improve(lengths, bins, gaps, 10)
    assert (gaps < 10).sum() == 2 and (np.bincount(bins, lengths, len(gaps)) + gaps == 10).all()


def test_mix_meets_targets(docs):
    rows = mix_sources(docs).collect()
    for source, weight in (("a", 1), ("b", 2), ("c", 3), (None, 1)):
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert own[0]["target"] <= 3 * own[0]["source_size"]
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))


def test_token_counts_equal_the_library(docs, texts):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(count_tokens(docs, path))
    assert [found[i]["n_tokens"] for i in range(len(texts))] == [len(library.encode(t or "")) for t in texts]


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16))
    vectors[:800] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 3000, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len({*np.lexsort((np.arange(3000), -scores))[:10].tolist()} & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 1500 and hits >= 0.9 * len(found)


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(500):
        symbols = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(0, 25))]
        assert suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeats_are_removed_to_the_byte(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in data:
        for k in range(len(text) - 399):
            seen[text[k:k + 400]] = seen.get(text[k:k + 400], 0) + 1
    found = by_id(remove_repeats(docs))
    for i, text in enumerate(data):
        covered = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                covered[k:k + 400] = True
        assert bytes(found[i]["kept"]) == np.frombuffer(text, dtype=np.uint8)[~covered].tobytes()
        assert found[i]["n_removed"] == covered.sum()


def test_quality_on_held_out_labels(spark):
    rng = random.Random(2)
    good = [sentence(rng, 60) for _ in range(300)]
    bad = [" ".join(f"{w}%%%" for w in sentence(rng, 60).split()) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "s", "en", 0, True) for i, t in enumerate([*good, *bad, None, ""])], SCHEMA)
    labels = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long")
    found = by_id(resample_quality(docs, labels))
    assert all(found[i]["accepted"] == (not 300 <= i < 360) for i in found)


def test_quality_draws_as_many_as_asked_and_others_with_another_seed(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.choice([60, 400])), "en") for i in range(300)]
    rows += [(300 + i, " ".join(f"{w}%%%" for w in sentence(rng, 60).split()), "en") for i in range(60)]
    docs = spark.createDataFrame([*rows, (360, "", "en"), (361, "word", "de")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long")
    drawn = [{i for i, r in by_id(resample_quality(docs, labels, draws=100, unjudged=-50.0, seed=seed)).items() if r["accepted"]}
             for seed in (1, 1, 2)]
    assert drawn[0] == drawn[1] and 20 < len(drawn[0] - drawn[2]) < 100
    assert all(len(ids) == 100 and max(ids) < 300 for ids in drawn)
    assert all(r["accepted"] for r in resample_quality(docs, labels, draws=1000).collect())


def test_quality_models_are_apart_for_every_language(spark):
    rng = random.Random(3)
    other = str.maketrans("abcdefgh", "stuvwxyz")
    rows = [(i, sentence(rng, 60), "en") for i in range(300)]
    rows += [(300 + i, sentence(rng, 60).translate(other), ["ur", "ms", None][i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i,) for i in [*range(0, 300, 2), *range(300, 330)]], "doc_id long")
    found = by_id(resample_quality(docs, labels))
    assert min(r["log_weight"] for r in found.values()) > -10


def test_bitmap_finds_all_listed_values_and_few_others(spark):
    numbers = spark.range(40_000).selectExpr("md5(string(id)) AS value", "id")
    listed = numbers.where("id % 5 = 0").select("value")
    found = where_listed(numbers, "value", listed)
    assert found.where("id % 5 = 0").count() == 8_000 and found.count() < 8_100 and found.columns == numbers.columns
    assert where_listed(numbers, "value", listed, listed=False).count() == 40_000 - found.count()
    assert where_listed(numbers, "value", listed.limit(0)).isEmpty()


def test_search_ends_once_a_round_links_few_pairs(spark, monkeypatch):
    """One link in 21 pairs is worth no further round, as the exact join finds what is left."""
    turns = []

    def proposed(forest, percent, turn=0):
        turns.append(turn)
        pairs = [(k, k + 1) for k in range(1, 25)] + [(0, 25)] if turn == 0 else [(0, 1)] + [(k, k + 2) for k in range(2, 22)]
        return spark.createDataFrame(pairs, "a long, b long")

    monkeypatch.setattr(near_module, "candidates", proposed)
    # made-up texts, of which only the first two are alike
    rng = random.Random(3)
    plain = [sentence(rng, 60) for _ in range(25)]
    texts = list(enumerate([plain[0] + " more", *plain]))
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {0: 0, 1: 0} | {k: k for k in range(2, 26)}
    assert turns == [0, 1]
