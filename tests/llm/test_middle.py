"""Fill-in-the-middle examples against plain string slicing."""

from __future__ import annotations

import hashlib

import pytest

from casekit.llm.middle import fill_in_middle, restored_texts

# Made-up texts: odd characters, sentinels, an empty, a null and a very long one.
TEXTS = ["", None, "a", "ß", "plain words", "with <P> inside", "ends in <", "<S", "日本語のテキスト" * 9, "é 🙂 x",
         "long é " * 200_000, "plain words", "line\nbreak\r\n\x00", *(f"text {i} ä" * i for i in range(150))]


def sliced(key: str, text: str) -> tuple:
    draws = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return text, "plain", len(text), None, None
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if h4 % 100 < 20:
        return f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", len(text), a, b - a
    return f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", len(text), a, b - a


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns bear names that the result has too.
    return spark.createDataFrame([(i, t, "x", None, 2**60 + i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, form string, key string, n long").repartition(3)


def test_examples_equal_slices_and_restore(docs):
    found = fill_in_middle(docs)
    rows = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    want = {i: sliced(str(i), t or "") for i, t in enumerate(TEXTS)}
    assert rows == want
    assert {form for _, form, *_ in want.values()} == {"plain", "psm", "spm"}
    assert {r["doc_id"]: r["text"] for r in restored_texts(found).collect()} == {
        i: t or "" for i, t in enumerate(TEXTS)}


def test_digests_describe_example_and_original(docs):
    for r in restored_texts(fill_in_middle(docs), digests_only=True).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert r["output_sha256"] == hashlib.sha256(sliced(str(r["doc_id"]), text)[0].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows_other_ids_and_sentinels(spark, docs):
    assert restored_texts(fill_in_middle(docs.limit(0))).isEmpty()
    named = spark.createDataFrame([("a", "xy"), ("a", "xy"), (None, "z")], "name string, body string")
    rows = [tuple(r)[:2] for r in fill_in_middle(named, id_col="name", text_col="body", percent=100).collect()]
    assert sorted(rows, key=str) == sorted([("a", sliced_with("a", "xy"))] * 2 + [(None, sliced_with("null", "z"))], key=str)
    with pytest.raises(ValueError):
        fill_in_middle(docs, sentinels=("<P>", "<S>", "P<"))


def sliced_with(key: str, text: str) -> str:
    draws = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    a, b = sorted(int(draws[i:i + 8], 16) % (len(text) + 1) for i in (0, 8))
    parts = {"P": text[:a], "S": text[b:], "M": text[a:b]}
    return "".join(f"<{c}>{parts[c]}" for c in ("SPM" if int(draws[24:32], 16) % 100 < 20 else "PSM"))
