"""Operators that compare documents, against brute force over small tables."""

import itertools
import random

import pytest

from prlens.llm import blocks
from prlens.llm.near_dedup import near_duplicates
from prlens.llm.sharding import balanced_shards, difference_sizes
from prlens.llm.substring_dedup import COVER, PERIOD, WINDOW, without_repeated_passages
from prlens.llm.suffix_dedup import PASSAGE, repeated_passages
from prlens.llm.surrogates import with_surrogates
from tests.llm.test_texts import ODD, texts_of


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def with_passages(n, length):
    """Made-up documents that borrow passages of the ones before them."""
    rng, texts = random.Random(7), texts_of(n)
    for i in range(1, n, 2):
        words, other = texts[i].split(), texts[rng.randrange(i)].split()
        at, start = rng.randrange(len(words)), rng.randrange(max(1, len(other) - length))
        texts[i] = " ".join(words[:at] + other[start:start + length] + words[at:])
    return texts


def test_repeated_windows_are_removed_as_by_brute_force(spark, docs):
    texts = with_passages(60, 17) + ODD + ["w " * 30, "w " * 30]
    got = {r.doc_id: r for r in without_repeated_passages(docs(*texts)).collect()}
    assert len(got) == len(texts)
    seen = {}
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").replace("\x0b", " ").split(" ")
        words = [w for w in words if w]
        windows = [tuple(words[p:p + WINDOW]) for p in range(len(words) - WINDOW + 1)]
        gone = {p + j for p, w in enumerate(windows) if seen.get(w, i) < i for j in range(WINDOW)}
        for w in windows:
            seen.setdefault(w, i)
        row = got[i + 1]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.text == (" ".join(w for j, w in enumerate(words) if j not in gone) if gone else text)
        assert row.lang == "en"


def test_long_passages_are_found_and_nothing_else(spark, docs):
    texts = with_passages(50, PASSAGE + 10) + [None, ""]
    covered = {}
    for r in repeated_passages(docs(*texts)).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start_word, r.start_word + r.n_words))
    owners = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        for p in range(len(words) - PASSAGE + 1):
            owners.setdefault(tuple(words[p:p + PASSAGE]), set()).add(i + 1)
    expected = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        for p in range(len(words) - PASSAGE + 1):
            if len(owners[tuple(words[p:p + PASSAGE])]) > 1:
                expected.setdefault(i + 1, set()).update(range(p, p + PASSAGE))
    assert expected and covered.keys() == expected.keys()
    assert covered == expected


def test_passages_of_very_common_phrases_are_found(spark, docs, monkeypatch):
    # made-up form letters: all have each two phrases in a row, and two letters each share five in a row
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 200)
    rng = random.Random(6)
    phrases = [" ".join(f"p{i}w{j}" for j in range(16)) for i in range(7)]
    rows = list(itertools.permutations(phrases, 2))
    texts = [" ".join(f"{a} {b} x{i}y{j}" for j, (a, b) in enumerate(rows)) for i in range(70)]
    for i in range(0, 20, 2):
        passage = " ".join(rng.sample(phrases, 5))
        texts[i] += " " + passage
        texts[i + 1] += " " + passage
    assert {r.doc_id for r in repeated_passages(docs(*texts)).collect()} == set(range(1, 21))


@pytest.mark.parametrize("before, footer", [(19, 34), (15, 38), (10, 42)])
def test_passages_that_end_in_a_common_footer_are_found(spark, docs, before, footer):
    # made-up letters with one footer, of which 60 also share the words before it, in pairs
    end = " ".join(f"f{i}" for i in range(footer))
    texts = [" ".join(f"d{i}w{j}" for j in range(60)) + " " + (
        " ".join(f"p{i // 2}x{j}" for j in range(before)) + " " if i < 60 else "") + end for i in range(600)]
    got = sorted(repeated_passages(docs(*texts)).collect())
    assert [(r.doc_id, r.start_word, r.n_words, r.other, r.is_copy) for r in got] == [
        (i + 1, 60, before + footer, (i ^ 1) + 1, i % 2 == 1) for i in range(60)]


def test_near_copies_share_a_class(spark, docs):
    texts = texts_of(40)
    rng = random.Random(2)
    copies = []
    for i in range(20):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "edited"
        copies.append(" ".join(words))
    got = {r.doc_id: r for r in near_duplicates(docs(*texts, *copies, texts[30], None, "", " ")).collect()}
    assert len(got) == 64
    assert all(got[41 + i].class_id == i + 1 for i in range(20)) and got[61].class_id == 31
    assert got[62].class_id == got[63].class_id == 62 and got[64].class_id == 64
    assert all(got[i].class_size == 1 for i in range(21, 31))


def test_near_copies_among_texts_of_stock_paragraphs_share_a_class(spark, docs):
    # made-up documents of stock paragraphs, and copies that lack some words
    rng = random.Random(8)
    stock = [[f"s{i}w{j}" for j in range(rng.randint(18, 30))] for i in range(14)]
    chosen = list(itertools.combinations(range(14), 4))
    rng.shuffle(chosen)
    texts = [[word for i in choice for word in stock[i]] for choice in chosen[:600]]
    copies = [words[:-8] for words in texts[300:]]
    got = {r.doc_id: r.class_id for r in near_duplicates(docs(*map(" ".join, texts + copies))).collect()}
    assert all(got[601 + i] == got[301 + i] for i in range(300))


def test_only_copies_of_similar_length_share_a_class(spark, docs):
    # made-up documents of many lengths with one opening, and copies cut to 85 or 75 hundredths
    opening = [f"o{i}" for i in range(20)]
    texts = [opening + [f"t{n}w{i}" for i in range(n)] for n in range(40, 640, 10)]
    cut = [words[:len(words) * (75 if i % 2 else 85) // 100] for i, words in enumerate(texts)]
    got = {r.doc_id: r.class_id for r in near_duplicates(docs(*map(" ".join, texts + cut))).collect()}
    assert got == {i + 1: i + 1 - 60 * (i >= 60 and i % 2 == 0) for i in range(120)}


def test_differencing_balances_indivisible_sizes():
    rng = random.Random(4)
    sizes = sorted((rng.randint(1, 10_000) for _ in range(2000)), reverse=True)
    import numpy as np

    totals = np.bincount(difference_sizes(np.array(sizes), 7), sizes, 7)
    assert totals.sum() == sum(sizes) and totals.max() - totals.min() <= 10


def test_shards_keep_equal_texts_together_and_number_rows(spark, docs):
    texts = texts_of(200) + texts_of(50) + [None, ""]
    rows = balanced_shards(docs(*texts), 5).collect()
    assert len(rows) == len(texts)
    shard_of, slots, size = {}, {}, {}
    for r in rows:
        assert shard_of.setdefault(texts[r.doc_id - 1] or "", r.shard) == r.shard
        assert r["size"] == len((texts[r.doc_id - 1] or "").encode()) + 16
        slots.setdefault(r.shard, set()).add(r.slot)
        size[r.shard] = size.get(r.shard, 0) + r["size"]
    assert all(s == set(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 500


def test_surrogates_keep_format_identity_and_rows(spark, docs):
    # made-up personal data
    texts = ["Ask Anna Stone, a.b@c.org or A.B@C.ORG, +1 (017) 555-7713.", "a.b@c.org and 10.1.2.3", "a.b@c.org and 10.1.2.3",
             'token = "64be24439e3e49cf46b2d7c90f3602a3d0b907ff" 4785380592391139', "no data, 12 words", None, ""]
    table = docs(*texts)
    got = {r.doc_id: r for r in with_surrogates(table.union(table.filter("doc_id = 2")), "secret").collect()}
    for old in ("Stone", "a.b@c", "A.B@C", "555-7713", "10.1.2.3", "64be2443", "4785380592391139"):
        assert not any(old in (r.text or "") for r in got.values())
    mail = got[2].text.split(" ")[0]
    assert mail.endswith("@example.org") and mail in got[1].text and mail.upper() in got[1].text
    assert got[2].text == got[3].text
    assert [got[i].text for i in (5, 6, 7)] == texts[4:]
    assert [got[i].n_entities for i in range(1, 8)] == [4, 2, 2, 2, 0, 0, 0]


def test_many_persons_stay_distinct(spark, docs):
    # made-up persons: more than the first names that stand for them
    surnames = [a + b for a in ("Bra", "Cle", "Dro", "Fli", "Gru") for b in ("mm", "nt", "rk", "ss", "ld", "pp")]
    texts = [f"{first} {last}" for first in ("Anna", "Mary", "Emma") for last in surnames]
    got = with_surrogates(docs(*texts), "secret").select("text").collect()
    assert len({r.text for r in got}) == len(texts) and not {r.text for r in got} & set(texts)


def test_passages_are_found_however_the_order_is_cut(spark, docs):
    # made-up letters: stock paragraphs of 30 words in pairs, so that many share either half of a passage
    rng = random.Random(12)
    stock = [" ".join(f"s{i}w{j}" for j in range(30)) for i in range(9)]
    texts = [f"{' '.join(f'd{i}w{j}' for j in range(9))} {' '.join(rng.sample(stock, 3))} end{i}" for i in range(250)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    whole = sorted(map(tuple, repeated_passages(docs(*texts)).select("doc_id", "start_word", "n_words").collect()))
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
        cut = sorted(map(tuple, repeated_passages(docs(*texts)).select("doc_id", "start_word", "n_words").collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert whole == cut and len({row[0] for row in whole}) > 200


def test_windows_of_very_common_passages_are_settled_without_a_join(spark, docs):
    # made-up letters: one passage in all of them, and another in every third
    often, seldom = (" ".join(f"{name}{j}" for j in range(PASSAGE + 9)) for name in "os")
    texts = [f"d{i} {often} e{i} {seldom if i % 3 == 0 else ''}" for i in range(120)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
        found = repeated_passages(docs(*texts))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    size = PASSAGE + 9
    assert sorted((r.doc_id, r.start_word, r.n_words, r.is_copy) for r in found.collect()) == sorted(
        [(i + 1, 1, size, i > 0) for i in range(120)] + [(i + 1, size + 2, size, i > 0) for i in range(0, 120, 3)])
