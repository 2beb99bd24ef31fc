"""Quality rules, near-duplicates, surrogates and the mix."""

import random

import numpy as np
import pytest

from reelrank.llm.given_names import GIVEN_NAMES
from reelrank.llm.mixing import BIN_QUALITIES, mix, mixed_documents
from reelrank.llm.near_duplicates import connected_components, near_duplicates, without_near_duplicates, parity_bitmap
from reelrank.llm.quality_rules import cleaned_documents, judge
from reelrank.llm.surrogates import replace_personal_data

SCHEMA = "doc_id long, text string, source string"


def _text(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_boilerplate_goes_and_copies_stay(spark):
    menu = "Home | About | Contact us today"
    rows = [(i, f"{menu}\n{_text(i)}", "a") for i in range(12)]
    rows += [(100 + i, f"{_text(99)}\n{_text(98)}", "a") for i in range(30)]
    rows += [(200, "\n".join([menu] * 1 + ["too short"]), "a")]
    kept = {r["doc_id"]: r["text"] for r in cleaned_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(kept) == {r[0] for r in rows} - {200}
    assert all(kept[i] == _text(i) for i in range(12))
    assert kept[100] == rows[12][1]


def test_a_document_of_shared_lines_is_rejected(spark):
    lines = [_text(i, 20) for i in range(5)]
    rows = [(i, "\n".join([*lines, f"only here {_text(50 + i, 3)}"]), "a") for i in range(3)]
    rows += [(10 * j + i + 100, f"{line}\n{_text(1000 + 10 * j + i)}", "a") for j, line in enumerate(lines) for i in range(10)]
    judged = {r["doc"]["doc_id"]: r["kept"] for r in judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [judged[i] for i in range(3)] == [False] * 3
    assert all(kept for i, kept in judged.items() if i >= 100)


def test_a_host_of_template_pages_is_rejected(spark):
    template = [_text(i, 20) for i in range(20)]
    rows = [(i, "\n".join([*template, _text(100 + i, 5)]), "a") for i in range(60)]
    assert not any(r["kept"] for r in judge(spark.createDataFrame(rows, SCHEMA)).collect())


def test_copies_of_one_page_do_not_spare_a_footer(spark):
    footer = "All rights reserved by the publisher"
    rows = [(i, f"{_text(i)}\n{footer}", "a") for i in range(20)]
    rows += [(100 + i, f"{_text(99)}\n{footer}", "a") for i in range(60)]
    texts = {r["doc_id"]: r["text"] for r in cleaned_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {i: text.split("\n")[0] for i, text, _ in rows}


def test_the_same_mix_is_judged_alike_at_ten_times_the_size(spark):
    def removed(n):
        menu, quotation = "Home | About | Contact us today", "As the old saying goes"
        rows = [(i, "\n".join([_text(i)] + [menu] * (i % 5 == 0) + [quotation] * (i % 50 == 1)), "a") for i in range(n)]
        return {r["doc"]["doc_id"]: len(r["removed_lines"] or []) for r in judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert removed(100) == {i: int(i % 5 == 0) for i in range(100)}
    assert removed(1000) == {i: int(i % 5 == 0) for i in range(1000)}


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_groups_match_brute_force(spark):
    rng, rows = random.Random(3), []
    for i in range(150):
        words = _text(i // 5).split()
        for _ in range(rng.choice([0, 1, 2, 4, 7])):
            words[rng.randrange(len(words))] = "edited%d" % rng.randrange(10 ** 6)
        rows.append((i, " ".join(words), "a"))
    sets, group = [_shingles(r[1]) for r in rows], list(range(150))
    for i in range(150):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == group
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 40: 30}


def test_surrogates_are_distinct_and_consistent(spark):
    # Made-up people and numbers.
    rows = [(1, "Mr. Smith (john.smith@corp.com) called +1 (644) 555-7859. Mary Smith did not.", "a"),
            (2, "Write to JOHN.SMITH@corp.com or 644-555-7859; Анна Петрова is away.", "a"),
            (3, "Nothing personal in 1,024 words, version 1.2.3.", "a")]
    rows += [(10 + i, f"a{i % 10}@x{i}.org 10.0.{i}.1", "a") for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    new = {r["doc_id"]: r["text"] for r in replace_personal_data(docs, "secret").collect()}
    assert new[3] == rows[2][1]
    assert not any(old in " ".join(new.values()).lower() for old in ("smith", "john", "7859", "петров", "corp.com"))
    surname = new[1].split()[1]
    assert new[1].count(surname) == 2
    assert new[1].split("(")[1].split(")")[0].lower() == new[2].split()[2].lower()
    assert new[1].split("555" if "555" in new[1] else ")")[0]
    made = [new[10 + i].split() for i in range(200)]
    assert len({m[0] for m in made}) == len({m[1] for m in made}) == 200


def test_phones_and_names_of_several_countries(spark):
    # Made-up people and numbers.
    found = ["+49 30 1234567", "030 1234567", "01 23 45 67 89", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "020 7946 0958",
             "612 34 56 78", "+34 612 34 56 78", "8 (912) 345-67-89", "+7 912 345-67-89", "Wolfgang Beispiel", "Véronique Exemple"]
    plain = ["on 01.02.2020 12:30", "rows 01 02 03 04 05 06", "sum 10 000 000 000", "from 2001-02-03 to 2004", "Then Nobody"]
    docs = spark.createDataFrame([(i, f"x {text}, y", "a") for i, text in enumerate(found + plain)], SCHEMA)
    new = [r["text"][2:-3] for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert new[len(found):] == plain
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    own = lambda text: "".join(c for c in text if c.isdigit())[-9:]
    for old, text in zip(found[:10], new):
        assert shape(text) == shape(old) and own(text) != own(old)
    for i in range(0, 10, 2):
        assert own(new[i]) == own(new[i + 1])
    assert new[3][:3] == "+33" and new[9][:2] == "+7"
    assert not {"Wolfgang", "Beispiel", "Véronique", "Exemple"} & set(" ".join(new).split())


def test_keys_in_capitals_are_replaced_alike(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    docs = spark.createDataFrame([(1, f'token = "{key}"', "a"), (2, f'TOKEN = "{key.upper()}"', "a")], SCHEMA)
    new = {r["doc_id"]: r["text"].split('"')[1] for r in replace_personal_data(docs, "secret").collect()}
    assert new[1] != key and len(new[1]) == 40
    assert new[2] == new[1].upper()


def test_all_known_names_get_distinct_single_names(spark):
    docs = spark.createDataFrame([(i, f"Then {name} Beispiel left", group) for i, (group, name) in enumerate(
        (group, name) for group, names in GIVEN_NAMES.items() for name in names)], SCHEMA)
    old = [r["text"].split()[1] for r in docs.orderBy("doc_id").collect()]
    new = [r["text"].split()[1] for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert len(set(zip(old, new))) == len(set(old)) == len(set(new))
    known = {name.lower() for name in old}
    assert all(b.lower() in known and a.lower() != b.lower() for a, b in zip(old, new))


def test_russian_surnames_keep_their_gender(spark):
    # Made-up people.
    docs = spark.createDataFrame([(1, "Анна Выдумкина и Иван Примеров", "a")], SCHEMA)
    new = replace_personal_data(docs, "secret").first()["text"].split()
    assert new[1].endswith("ова") and not new[4].endswith("а")


def test_a_document_with_few_words_left_is_rejected(spark):
    notice = " ".join(f"notice{chr(97 + i)}" for i in range(20))
    own = lambda i, n: " ".join(f"own{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(n))
    rows = [(i, f"{own(i, 40 if i < 20 else 60)}\n{notice}", "a") for i in range(40)]
    kept = {r["doc"]["doc_id"] for r in judge(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(20, 40))


def test_no_bin_of_keys_is_crowded():
    """Whatever their quality, documents spread over the bins: at most 1% in any of 1,024."""
    u = np.random.default_rng(2).random(200_000)
    for quality in (1.0, 0.7, 0.35, 0.15, 0.07, 0.05):
        key = -np.log(u) / quality
        share = sum(1 - np.exp(-key * q) for q in BIN_QUALITIES) / len(BIN_QUALITIES)
        assert np.bincount(np.minimum(share * 1024, 1023).astype(int)).max() < 0.01 * len(u)


def test_targets_are_met_and_capped(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w%d" % rng.randrange(999) for _ in range(rng.randrange(5, 40))), "abcd"[min(i % 9, 3)])
            for i in range(900)]
    found = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    total = sum(r["size"] for r in found)
    by_source = {}
    for r in found:
        entry = by_source.setdefault(r["doc"]["source"], [r["source_size"], r["target"], 0])
        entry[2] += r["copies"] * r["size"]
        assert 0 <= r["copies"] <= 3
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(total)
    for size, target, taken in by_source.values():
        assert target <= 3 * size + 1e-6
        assert abs(taken - target) <= 40


def test_odd_rows(odd_documents):
    columns = odd_documents.columns
    cleaned = cleaned_documents(odd_documents)
    assert cleaned.columns == columns and {r["doc_id"] for r in cleaned.collect()} == {1, 2}
    unique = without_near_duplicates(odd_documents)
    assert unique.columns == columns
    assert sorted(r["doc_id"] or 0 for r in unique.collect()) == [0, 1, 3, 4, 5, 7, 8]
    changed = replace_personal_data(odd_documents, "secret")
    assert changed.columns == columns and changed.count() == odd_documents.count()
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == columns and mixed.count() > 0


def test_empty_tables(odd_documents):
    none = odd_documents.where("false")
    for result in (cleaned_documents(none), without_near_duplicates(none), replace_personal_data(none, "s"), mixed_documents(none)):
        assert result.count() == 0


def test_parity_bitmaps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(1)
    for size in (1, 40, 600, 5000):
        a = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 5:], rng.integers(0, 2 ** 63, size // 7, dtype=np.uint64)])
        bits = np.unpackbits((parity_bitmap(a) ^ parity_bitmap(b)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(a, b))
