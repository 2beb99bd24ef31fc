"""Tokenizers, record files, classifiers, licence notices and vector search."""

import io
import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm.compression_quality import fit_quality, score_quality
from reelrank.llm.license_notices import NOTICES, find_notices
from reelrank.llm.pieces import PieceCodec, PrefixSegmenter, encode_documents
from reelrank.llm.token_records import read_index, read_record, write_records
from reelrank.llm.toxic_passages import fit_toxicity, maximal_segments, score_toxicity
from reelrank.llm.vector_search import nearest_vectors, scan_cells, to_cells

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_equal_the_library():
    texts = ["", " ", "  a  b\n\tc", "The unbelievable thing, thingless.", "naïve 梦 😀 cafés", "def f(x):\n        return  x  "]
    codec, library = PieceCodec(PIECES), SentencePieceProcessor(model_file=PIECES)
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)
    assert [codec.decode(x) for x in ids] == texts


def test_unigram_segments_have_the_best_score():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -2.2, "aba": -4.1, "bb": -3.9}
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)]

    def best(word):
        return max((scores[word[:i]] + best(word[i:]) for i in range(1, len(word) + 1) if word[:i] in scores), default=0.0)
    for word, pieces in PrefixSegmenter(scores, merges=False).segment(words):
        assert "".join(pieces) == word
        assert sum(scores[p] for p in pieces) == pytest.approx(best(word))


def test_records_round_trip(spark, odd_documents, tmp_path):
    write_records(odd_documents, str(tmp_path / "records"), BYTES)
    index = sorted(read_index(spark, str(tmp_path / "records")).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(BYTES)
    texts = sorted(((r["doc_id"], r["text"] or "") for r in odd_documents.collect()), key=lambda r: (r[0] is not None, r[0]))
    assert [r["doc_id"] for r in index] == [i for i, _ in texts]
    start = 0
    for row, (_, text) in zip(index, texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    last = index[-1]
    with open(last["path"].removeprefix("file:"), "rb") as file:
        assert read_record(file, last["offset"])[0] == last["doc_id"]
        damaged = bytearray(file.read(0) or open(file.name, "rb").read())
    damaged[last["offset"] + 30] ^= 1
    with pytest.raises(ValueError):
        read_record(io.BytesIO(bytes(damaged)), last["offset"])


def test_record_files_are_read_in_the_order_of_their_numbers(spark, tmp_path):
    (tmp_path / "records").mkdir()
    for i, number in enumerate(("99998", "99999", "100000")):
        write_records(spark.createDataFrame([(i, "one two three")], "doc_id long, text string"), str(tmp_path / number), BYTES)
        content = b"".join(path.read_bytes() for path in (tmp_path / number).glob("part-*"))
        (tmp_path / "records" / f"part-{number}-x.txt").write_bytes(content)
    index = read_index(spark, str(tmp_path / "records")).orderBy("doc_id").collect()
    assert [r["start"] for r in index] == [i * index[0]["n_tokens"] for i in range(3)]


def test_segments_are_maximal():
    rng = random.Random(4)
    for _ in range(500):
        hits = [(i, 0.2 + 2 * rng.random()) for i in range(14) if rng.random() < 0.5]
        values = [dict(hits).get(i, -0.75) for i in range(14)]

        def split(low, high):
            """The best segment of a range, between those left and right of it."""
            score, a, b = max(((sum(values[a:b + 1]), a, b) for a in range(low, high) for b in range(a, high)), default=(0, 0, 0))
            return [*split(low, a), (score, a, b), *split(b + 1, high)] if score > 0 else []
        found, expected = maximal_segments(hits, gap=0.75), split(0, 14)
        assert [s[1:] for s in found] == [s[1:] for s in expected]
        assert [s[0] for s in found] == pytest.approx([s[0] for s in expected])


def test_long_texts_are_scanned_in_linear_time():
    rng = random.Random(5)
    for hits in ([(3 * i, rng.random()) for i in range(100_000)], [(i * i, 1.0) for i in range(100_000)]):
        start = time.process_time()
        maximal_segments(hits, gap=0.3)
        assert time.process_time() - start < 1


def test_toxic_documents_are_found_among_many_labels(spark):
    # Made-up texts of common and rare words; with many labels, chance alone tells many of these apart.
    rng, rows, labels = np.random.default_rng(6), [], []
    for i in range(8000):
        words = [f"w{int(x)}" for x in np.minimum(rng.zipf(1.3, 60), 50_000)]
        if i % 10 == 0:
            words[7] = f"vile{i % 5}"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 10 == 0)))
    docs = spark.createDataFrame([*rows, (8001, "vile0 " * 10_000)], "doc_id long, text string")
    found = score_toxicity(docs, fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))).toPandas()
    assert found["score"].between(0, 1).all() and found.set_index("doc_id").loc[8001, "predicted"] == 1
    tested = found[found["held_out"] & (found["doc_id"] < 8000)]
    toxic = tested["doc_id"] % 10 == 0
    assert tested[toxic]["predicted"].mean() >= 0.85 and tested[~toxic]["predicted"].mean() <= 0.02


@pytest.mark.parametrize("fit, score, label", [(fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")])
def test_classifiers_without_labels(spark, odd_documents, fit, score, label):
    found = score(odd_documents, fit(odd_documents, spark.createDataFrame([], f"doc_id long, {label} int"))).collect()
    assert len(found) == 10 and all(0 <= r["score"] <= 1 for r in found)


@pytest.mark.parametrize("fit, score, label", [(fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")])
def test_classifiers_on_held_out_documents(spark, odd_documents, fit, score, label):
    # Made-up texts: label 1 has a marked word (toxic), label 0 is symbol junk (quality).
    rng, rows, labels = random.Random(2), [], []
    for i in range(600):
        words, positive = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(80)], i % 4 == 0
        if label == "toxic" and positive:
            words[10:13] = ["vilething"] * 3
        if label == "quality" and not positive:
            words = [w + rng.choice(["***", "&&&", "%%%"]) for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(positive)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit(docs, spark.createDataFrame(labels, f"doc_id long, {label} int"))
    found = [r for r in score(docs, model).collect() if r["held_out"]]
    assert len(found) > 100
    assert sum(r["predicted"] == dict(labels)[r["doc_id"]] for r in found) >= 0.95 * len(found)
    odd = score(odd_documents, model).collect()
    assert len(odd) == 10 and all(0 <= r["score"] <= 1 for r in odd)
    assert score(docs.where("false"), model).count() == 0


def test_notices_are_found_where_stated(spark, odd_documents):
    filler = " ".join(f"filler{i}" for i in range(30))
    rows = [(i, f"{' '.join(filler.split()[:i])} Released under the MIT License. {filler}") for i in range(9)]
    rows += [(20, f"{filler} Licensed under the Apache license,\nversion 2.0! {filler}"), (21, f"the licence under which {filler}")]
    found = {(r["doc_id"], r["license"]) for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(i, "MIT") for i in range(9)} | {(20, "Apache-2.0")}
    assert find_notices(odd_documents).count() == 0


def test_neighbouring_licenses_are_told_apart(spark):
    filler = " ".join(f"filler{i}" for i in range(30))
    work = "This work is licensed under"
    stated = [(f"{work} the GNU General Public License, version 2", {"GPL-2.0"}),
              (f"{work} the GNU General Public License, version 3", {"GPL-3.0"}),
              (f"{work} the GNU Lesser General Public License, version 3", {"LGPL-3.0"}),
              ("Licensed under the Apache License, Version 1.1", set()),
              (f"{work} a Creative Commons Attribution 4.0 International License", {"CC-BY-4.0"}),
              (f"{work} a Creative Commons Attribution-NonCommercial 4.0 International License", {"CC-BY-NC-4.0"}),
              (f"{work} a Creative Commons Attribution-ShareAlike 4.0 International License", {"CC-BY-SA-4.0"}),
              ("Licensed under CC BY 4.0", {"CC-BY-4.0"}), ("Licensed under CC BY-NC-SA 4.0", {"CC-BY-NC-SA-4.0"}),
              ("Released under the ISC License", {"ISC"}),
              ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"MPL-2.0"})]
    docs = spark.createDataFrame([(i, f"{filler} {text} {filler}") for i, (text, _) in enumerate(stated)], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in find_notices(docs).collect()}
    assert found == {(i, name) for i, (_, names) in enumerate(stated) for name in names}


def test_two_licenses_do_not_make_a_third(spark):
    """Every pair of known notices, side by side and apart, states just these two."""
    filler = " ".join(f"filler{i}" for i in range(30))
    listed = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows, stated = [], {}
    for i, ((a, first), (b, second)) in enumerate(itertools.permutations(listed, 2)):
        rows.append((i, f"{first}. {filler if i % 2 else ''} {second}. {filler}"))
        stated[i] = {a, b}
    found = {}
    for row in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(row["doc_id"], set()).add(row["license"])
    assert {i: names ^ found.get(i, set()) for i, names in stated.items() if names != found.get(i)} == {}


def test_search_is_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [(int(i), rng.normal(0, 0.2, 6).round(1).tolist()) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 340)]
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    cells = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for i, v in vectors}
    expected = [(q, rank + 1, i, s) for q in sorted(cells) if q % 20 == 0
                for rank, (s, i) in enumerate(sorted(((int(cells[q] @ v), i) for i, v in cells.items() if i != q),
                                                     key=lambda x: (-x[0], x[1]))[:5])]
    assert [tuple(r) for r in found] == expected
    assert nearest_vectors(table.where("false"), table).count() == 0


def test_a_small_block_returns_all():
    cells, lowest, step = to_cells(np.array([[3], [4]]))
    query, vector, upper = scan_cells(cells, lowest, step, np.array([[3]]), np.array([[True, False]]), k=20)
    assert query.tolist() == [0] and vector.tolist() == [1] and upper[0] >= 12


def test_cells_never_rule_out_one_of_the_best():
    rng = np.random.default_rng(4)
    vectors, queries, k = rng.integers(-900, 900, (400, 8)), rng.integers(-900, 900, (30, 8)), 7
    query, vector, upper = scan_cells(*to_cells(vectors), queries, np.zeros((30, 400), bool), k)
    scores, found = queries @ vectors.T, set(zip(query.tolist(), vector.tolist()))
    assert (upper >= scores[query, vector]).all() and len(found) < scores.size / 4
    assert {(q, int(v)) for q in range(30) for v in np.argsort(-scores[q])[:k]} <= found
