"""Operators that work on each document by itself, against plain Python."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from prlens.llm import packing, piece_scan, quality, toxicity
from prlens.llm.fingerprints import PERMUTATIONS, likeness, similar_texts, with_fingerprint
from prlens.llm.wordspans import Words, byte_slices

# made-up texts with odd white space, scripts, repeats and one very long word
ODD = [None, "", " \n\t", "one", "  two  words ", "ß é 漢字 x  y", "a b\n" * 40, "x" * 5000, "It's 12,345!!\r\n\x0bend ▁ "]


def texts_of(n, seed=5):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(20, 200))) for _ in range(n)]


def test_words_match_the_pattern_in_any_slicing():
    batch = pa.record_batch({"text": pa.array(ODD + texts_of(30))})
    got = []
    for part in byte_slices(batch, "text", 300):
        words = Words(part.column("text"))
        spans = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
        got += [spans[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    assert got == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in batch.column("text").to_pylist()]


def test_quality_counts_match_plain_python():
    for text in ODD + texts_of(5) + ["a b c d e f g h i\n" * 3 + "#*$ x"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(repeated)]
        assert [int(x[0]) for x in quality._measure(pa.array([text], pa.string()))[:5]] == expected


def test_quality_rejects_outliers_and_keeps_the_bulk(spark, docs):
    plain = texts_of(400)
    symbols = ["### ".join(text.split()) for text in texts_of(5, 9)]  # made-up junk
    got = {r.doc_id: r for r in quality.quality_verdicts(docs(*plain, *symbols, None, "short")).collect()}
    assert len(got) == 407
    assert all(got[i + 1].kept for i in range(400))
    assert not any(got[i].kept for i in range(401, 408)) and got[407].base_failed


def test_empty_tables_give_empty_results(spark, docs):
    none = docs("x").limit(0)
    assert quality.quality_verdicts(none).isEmpty()
    assert packing.pack_documents(none, os.environ["TOKENIZER_DIR"]).isEmpty()


def test_packed_pieces_are_the_documents_tokens(spark, docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # made-up texts with the tokenizer's added token
    marked = ["<|endoftext|>", "one  <|endoftext|>two!<|endoftext|> <|endoftext|>\n\nthree<|endof", "text|> <|endoftext|"]
    # two long words of a regular build, of which simple sums modulo a power of two are equal
    regular = ["".join("ab"[bin(i).count("1") % 2 ^ flip] for i in range(1024)) for flip in (0, 1)]
    texts = ODD + texts_of(60) + [" ".join(texts_of(60, 2))] + marked + regular
    rows = packing.pack_documents(docs(*texts).coalesce(2), folder).collect()
    pieces, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = pieces.setdefault(r.doc_id, [])
        assert r.start == len(ids)
        ids.extend(np.frombuffer(r.tokens, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert pieces[i + 1] == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    for parts in sequences.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        assert size & (size - 1) == 0 and size <= packing.SEQUENCE  # full or a power of two: no padding


def unigram_model():
    """The public vocabulary read as a unigram model, so that the library looks for the best sum of scores."""
    import sentencepiece

    raw = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    at = raw.rindex(b"\x18\x02 \x80\xfa\x01")  # the field that holds the model's type
    return sentencepiece.SentencePieceProcessor(model_proto=raw[:at + 1] + b"\x01" + raw[at + 2:])


def test_pieces_have_the_best_score_across_chunks():
    pieces, encode = piece_scan.scanner(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model, rng = unigram_model(), random.Random(1)
    for length in (1, 63, 64, 65, 129, 700):
        text = "".join(rng.choice("theanionresitgußé") for _ in range(length))
        ids, offsets = encode(pa.array([" " + text]))
        best = sum(model.get_score(i) for i in model.encode(text))
        assert sum(model.get_score(int(i)) for i in ids) == pytest.approx(best, abs=1)
        assert pieces.decode(ids, offsets) == [text]


def test_pieces_decode_to_the_text(spark, docs):
    rows = piece_scan.encode_texts(docs(*ODD[:-1], *texts_of(5)), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(r.exact or r.doc_id == 1 for r in rows.collect())


def test_fingerprints_find_similar_texts(spark, docs):
    texts = texts_of(40)
    edited = texts[0].split()
    edited[5] = "changed"
    table = docs(*texts, " ".join(edited), texts[3], None, "")
    prints = with_fingerprint(table.select("doc_id", "text"))
    values = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert values[4] == values[42] != values[5] and values[43] == values[44]
    found = {(r.doc_id, r.other) for r in similar_texts(prints.select("doc_id", "fingerprint", F.md5("text").alias("digest")), table).collect()}
    assert (42, 4) in found and found <= {(42, 4), (41, 1)}


def test_likeness_is_the_share_of_equal_values_and_needs_no_python(spark):
    values = np.random.default_rng(8).integers(0, 3, (20, 2, PERMUTATIONS)).astype("<u2") * 257
    pairs = [(a.tobytes(), b.tobytes()) for a, b in values]
    blank = [(None, None), (None, bytes(2 * PERMUTATIONS)), (pairs[0][0], None)]
    rows = spark.createDataFrame(pairs + blank, "a binary, b binary").withColumn("near", likeness("a", "b"))
    shares = [*(values[:, 0] == values[:, 1]).mean(axis=1), 1, 1, (values[0, 0] == 0).mean()]
    assert [r.near for r in rows.collect()] == shares
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()


def test_similar_texts_are_found_behind_a_common_template(spark, docs):
    # made-up letters with a common template, and short ones that are little more than it
    rng = random.Random(3)

    def own(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(n))

    template = own(100)
    table = docs(*(f"{template} {own(40)}" for _ in range(400)), *(f"{template} {own(2)}" for _ in range(10)))
    prints = with_fingerprint(table.select("doc_id", "text")).select("doc_id", "fingerprint", F.md5("text").alias("digest"))
    found = similar_texts(prints, table).collect()
    assert {r.doc_id for r in found} == set(range(402, 411)) and all(400 < r.other < r.doc_id for r in found)


def test_toxic_texts_score_higher_when_held_out(spark, docs):
    plain = texts_of(300)
    # made-up insults in every third text
    texts = [text + " you grobbling snarf" if i % 3 == 0 else text for i, text in enumerate(plain)]
    table = docs(*texts, None)
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(table, labels, F.col("doc_id") <= 200)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, model).collect()}
    high = [scores[i + 1] for i in range(200, 300) if i % 3 == 0]
    low = [scores[i + 1] for i in range(200, 300) if i % 3]
    assert min(high) > max(low) and 0 <= scores[301] <= 1


def test_no_toxic_examples_score_the_prior(spark, docs):
    from pyspark.sql import functions as F

    table = docs("a b", None)
    model = toxicity.train_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert {round(r.score, 3) for r in toxicity.toxicity_scores(table, model).collect()} == {0.0}
