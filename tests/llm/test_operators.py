"""Corpus operators against brute-force versions on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskstream.llm import (decontamination, exact_dedup, language_id, license_scan, mixing, near_join,
                            repeated_phrases, sharding, token_counts, token_table)
from riskstream.session import materialize

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def _rows():
    """Invented documents: copies, near copies, shared passages, short, empty, null and very long texts."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    texts += [f"{t}\n{passage} {t[:40]}" for t in texts[:20]] + texts[20:30] + texts[20:22]
    for t in texts[30:45]:
        changed = t.split()
        changed[draw.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += ["", None, None, "...", "one", "one", "ONE!", "la " * 400, " ".join(draw.choices(vocabulary, k=20_000))]
    return [(i, t, "xx", f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]


ROWS = _rows()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(spark, documents, empty):
    groups = {}
    for i, text, *_ in ROWS:
        groups.setdefault(text or "", []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for counters in (1, 3, 1000):
        got = exact_dedup.mark_duplicates(documents, counters=counters).collect()
        assert {r.id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want and len(got) == len(ROWS)
    twice = exact_dedup.mark_duplicates(documents.union(documents)).where("kept").count()
    assert twice == len(groups)
    assert exact_dedup.mark_duplicates(empty).count() == 0


def test_similar_documents(spark, documents, empty):
    grams = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t, *_ in ROWS}
    links = {i: [j for j, b in grams.items() if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in grams.items()}
    name = {i: i for i in grams}
    for _ in ROWS:
        name = {i: min([name[i], *(name[j] for j in links[i])]) for i in name}
    got = near_join.join_similar(documents).collect()
    assert {r.id: (r.class_id, r.n_links) for r in got} == {i: (name[i], len(links[i])) for i in grams}
    kept = near_join.drop_similar(documents.union(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(name.values()))
    assert near_join.join_similar(empty).count() == 0


def test_dropping_copies_keeps_every_column_as_it_is(spark):
    """Made-up rows whose columns have the names of helper columns."""
    rows = [(1, "one two three", "mongo-1", 7, "a", "x"), (2, "one two three", "mongo-2", 8, "b", "y"),
            (None, "one two three", "mongo-3", 9, None, "z"), (4, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _id string, _hash int, id string, _row string")
    kept = near_join.drop_similar(table.union(table.where("doc_id = 1")))
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3]], key=str)


def test_meeting_in_blocks_finds_the_same_links(documents, monkeypatch):
    whole = {tuple(r) for r in near_join.join_similar(documents).select("id", "class_id", "n_links").collect()}
    monkeypatch.setattr(near_join, "BLOCK_MEMBERS", 2)
    assert {tuple(r) for r in near_join.join_similar(documents).select("id", "class_id", "n_links").collect()} == whole


@pytest.mark.parametrize("bounds", [{}, {"PART_BYTES": 2000, "AUTOMATON_WINDOWS": 7, "SHARD_DOCUMENTS": 3, "ALPHABET": 5}])
def test_repeated_passages(documents, empty, monkeypatch, bounds):
    for name, value in bounds.items():
        monkeypatch.setattr(repeated_phrases, name, value)
    first = {}
    for i, text, *_ in ROWS:
        w = VISIBLE.findall(text or "")
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, text, *_ in ROWS:
        w = VISIBLE.findall(text or "")
        gone = {k + n for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for n in range(13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = repeated_phrases.remove_repeated(documents).collect()
    assert {r.id: (r.n_words, r.n_removed, r.text) for r in got} == want and len(got) == len(ROWS)
    assert repeated_phrases.remove_repeated(empty).count() == 0


def test_contamination(spark, documents, empty, monkeypatch):
    items = [("a", " ".join(words(ROWS[5][1])[3:30])), ("b", "one"), ("c", None), ("d", "?"), ("b", "one")]
    table = spark.createDataFrame(items, "item_id string, text string")
    phrases = {tuple(w[k:k + 13]): name for name, t in items for w in [words(t)] if w for k in range(max(1, len(w) - 12))}
    want = {}
    for i, text, *_ in ROWS:
        w, hit, found = words(text), set(), set()
        for phrase, name in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found.add(name)
        want[i] = (len(w), len(hit), sorted(found))
    # One stored index answers every test set.
    index = materialize(decontamination.build_index(documents), "test")
    for block in (1, 1_000_000):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        got = decontamination.search_index(index, table).collect()
        assert {r.id: (r.n_words, sum(x["last"] - x["first"] + 1 for x in r.hits), r["items"]) for r in got} == want
        clean = decontamination.drop_contaminated(documents, table)
        assert {r.doc_id for r in clean.collect()} == {i for i, (n, hit, _) in want.items() if not hit or 20 * hit < n}
    assert {r.n_words for r in decontamination.search_index(index, table.where("false")).collect()} == {n for n, *_ in want.values()}
    clean = decontamination.drop_contaminated(documents, table)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (n, hit, _) in want.items() if not hit or 20 * hit < n}
    assert decontamination.find_contamination(empty, table).count() == 0


def test_items_are_found_nearby_whatever_else_a_slice_holds(spark):
    """Made-up passages: a long copy whose rarest words stand far apart, and one with a word that no text has."""
    long = " ".join(f"rare{n // 40}" if n % 40 == 0 else f"w{n}" for n in range(200))
    items = spark.createDataFrame([("long", long), ("reworded", "one two three four five six absent")], "item_id string, text string")
    texts = [long, "six five so four three then two one", "one", "two three", " ".join(f"w{n}" for n in range(200)) * 3]
    rows = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    for parts in (1, 5):
        got = decontamination.find_contamination(rows.repartition(parts, "doc_id"), items).collect()
        assert {r.id: r.near_items for r in got} == {0: ["long"], 1: ["reworded"], 2: [], 3: [], 4: []}


def test_shards_and_mix(documents, empty):
    for order in (None, documents.doc_id):
        got = sharding.shard_by_bytes(documents.where("doc_id < 100"), 4, order=order).collect()
        sizes = [sum(len((r.text or "").encode()) + 16 for r in got if r["shard"] == s) for s in range(4)]
        assert max(sizes) - min(sizes) < 2 * max(len((t or "").encode()) + 16 for i, t, *_ in ROWS if i < 100)
        for shard in range(4):
            rows = sorted((r for r in got if r["shard"] == shard), key=lambda r: r.slot)
            assert [r.slot for r in rows] == list(range(len(rows)))
            assert order is None or [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    assert sharding.shard_by_bytes(empty, 4).count() == 0
    weights = {"s0": 3.0, "s1": 1.0, "s2": 1.0}
    mixed = sorted(mixing.interleave(documents, weights, block_rows=1).collect(), key=lambda r: r.mix_position)
    assert sorted(r.doc_id for r in mixed) == [i for i, *_ in ROWS]
    known, total = {**weights, None: 5 / 3}, 5 + 5 / 3
    for n in range(1, 40):
        for source, weight in known.items():
            assert abs(sum(r.source == source for r in mixed[:n]) - n * weight / total) < 1.1
    assert mixing.interleave(empty).count() == 0


def test_a_written_table_is_mixed_and_sharded_without_a_copy(spark, documents, tmp_path):
    documents.withColumn("_metadata", F.lit("own")).repartition(3).write.parquet(f"{tmp_path}/documents")
    stored = spark.read.parquet(f"{tmp_path}/documents")
    mixed = mixing.interleave(stored, {"s0": 3.0, "s1": 1.0, "s2": 1.0}, stored=True)
    mixed.orderBy("mix_position").write.parquet(f"{tmp_path}/mixed")
    places = {r.doc_id: r.mix_position for r in spark.read.parquet(f"{tmp_path}/mixed").collect()}
    assert sorted(places) == [i for i, *_ in ROWS] and len(set(places.values())) == len(ROWS)
    written = spark.read.parquet(f"{tmp_path}/mixed")
    got = sharding.shard_by_bytes(written, 4, order=sharding.reading_order(written), stored=True).collect()
    got.sort(key=lambda r: (r["shard"], r.slot))
    assert [r.doc_id for r in got] == sorted(places, key=places.get) and {r["_metadata"] for r in got} == {"own"}
    for shard in range(4):
        slots = [r.slot for r in got if r["shard"] == shard]
        assert slots == list(range(len(slots)))


def test_weights_follow_tempered_sizes(spark):
    rows = [("a", "x" * 9999), ("b", "x" * 99), ("b", None), (None, None)]
    weights = mixing.tempered_weights(spark.createDataFrame(rows, "source string, text string"))
    assert weights == {"a": 90, "b": 9, None: 1}
    many = spark.range(1000).selectExpr("id AS doc_id", "if(id % 10 < 5, 'a', if(id % 10 < 9, 'b', null)) AS source")
    order = [r.source for r in mixing.interleave(many, weights, block_rows=1).orderBy("mix_position").collect()]
    for n in range(1, 500):
        assert all(abs(order[:n].count(name) - n * weight / 100) < 1 for name, weight in weights.items())


def test_weights_without_a_short_period_are_refused(monkeypatch):
    monkeypatch.setattr(mixing, "MOST_PLACES", 1000)
    with pytest.raises(ValueError, match="round them"):
        mixing.schedule({"a": 10_000, "b": 10_000}, {"a": 2 ** 0.5, "b": 1.0})


def test_shares_keep_the_ratio_of_the_weights():
    assert mixing.shares_of({"a": 0.7, "b": 0.2, "c": 0.1}) == {"a": 7, "b": 2, "c": 1}
    assert mixing.shares_of({"a": 1 / 3, "b": 2 / 3}) == {"a": 1, "b": 2}
    assert mixing.shares_of({"a": 1.0, "b": 1e-9}) == {"a": 10**9, "b": 1}
    order = list(mixing.one_period({"a": 7, "b": 2, "c": 1})) * 50
    for n in range(len(order) + 1):
        assert all(abs(order[:n].count(name) - n * share / 10) < 1 for name, share in (("a", 7), ("b", 2), ("c", 1)))


@pytest.mark.parametrize("weights", [
    {"a": 0.9999, "b": 0.0001}, {"a": 0.123456789, "b": 0.7, "c": 2 ** 0.5}, {f"s{n}": 1 + 2 * (n % 2) for n in range(2000)}])
def test_mix_stays_within_a_block_of_weights_of_any_ratio(weights):
    total, length = sum(weights.values()), 30_000
    blocks = {name: int(length * weight / total) + 2 for name, weight in weights.items()}
    order = {}
    for name, first, end, share, start, places, at in mixing.schedule(blocks, weights):
        for nth in range(end - first):
            order[start + nth // share * places + at[nth % share]] = name
    assert sorted(order) == list(range(sum(blocks.values())))
    seen = dict.fromkeys(weights, 0)
    for place in range(length):
        name = order[place]
        assert abs(seen[name] - place * weights[name] / total) < 1.001
        seen[name] += 1
        assert abs(seen[name] - (place + 1) * weights[name] / total) < 1.001
    assert all(abs(n - length * weights[name] / total) < 1.001 for name, n in seen.items())


def test_license_statements(spark):
    texts = ["Released under the MIT License. CC-BY-NC 4.0", None, "", "GNU General Public License version 3 or later",
             "préunder the mit license", "cc by nc cc by nc", "the common people", "_Apache License, Version 2.0_"]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got}
    assert found == {
        0: (10, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-4.0,mit"), 1: (0, 0, None, None, "", ""),
        2: (0, 0, None, None, "", ""), 3: (8, 0, None, None, "", "gpl-3.0-or-later"), 4: (4, 0, None, None, "", "mit"),
        5: (6, 2, 0, 3, "cc-by-nc", "cc-by-nc"), 6: (3, 0, None, None, "", ""), 7: (5, 1, 0, 0, "apache-2", "apache-2")}


def test_a_very_long_license_text(spark):
    """Made-up text of a million words around the clause of a licence whose holder has a long name."""
    clause = ("Neither the name of the University of California, Lawrence Berkeley National Laboratory, U.S. Dept. of Energy "
              "nor the names of its contributors may be used")
    texts = [clause, "word " * 500_000 + clause + " word" * 500_000 + " under the MIT license", "nor the names of the contributors"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.n_words, r.first_word, r.labels) for r in license_scan.scan_licenses(rows).collect()}
    assert got == {0: (26, None, "bsd-3-clause"), 1: (1_000_030, 1_000_026, "bsd-3-clause,mit"), 2: (6, None, "")}
    assert license_scan.scan_licenses(rows.where("false")).count() == 0


def test_languages(spark, empty):
    draw = random.Random(2)
    alphabets = {"aa": "abcde", "bb": "abxyz", "cc": "éèçaß"}
    rows = [(i, " ".join("".join(draw.choices(alphabets[lang], k=4)) for _ in range(12)), lang)
            for i in range(150) for lang in [draw.choice(sorted(alphabets))]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(table.where("doc_id % 5 > 0"))
    got = {r.id: r for r in language_id.identify_languages(table, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i % 5 == 0]) > 0.95
    odd = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "12 !?", ""), (4, "🙂", ""), (5, "a", "")], table.schema)
    assert [r.lang_pred == "und" for r in language_id.identify_languages(odd, model).orderBy("id").collect()] == [True] * 4 + [False]
    assert [r.doc_id for r in language_id.keep_identified(odd, model, least_score=0).collect()] == [5]
    nothing = language_id.train_language_model(empty)
    assert [r.doc_id for r in language_id.keep_identified(odd, nothing).collect()] == [5]
    assert {r.lang_pred for r in language_id.identify_languages(table, nothing).collect()} == {"und"}


ODD_SPACES = ["a  b", "a\n\nb", " \n x ", "\n", "   lead", "tail   ", "don't I'M\tx", "<|endoftext|> hi<|endoftext|>", "x!'s 'tis",
              "é́ é", "\x1c x", "a\r\nb", "日本語　x", "🙂🙂 ok", "12345 678", "a  b", "wörd!ü…!a"]


def test_tokens_are_those_of_the_library(spark, documents, empty, scratch):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    odd = spark.createDataFrame([(1000 + i, t, "", "", "") for i, t in enumerate(ODD_SPACES)], SCHEMA)
    texts = {r.doc_id: r.text or "" for r in documents.union(odd).collect()}
    path = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    got = token_counts.count_tokens(documents.union(odd), path, table_pieces=50).collect()
    assert {r.id: (r.n_bytes, r.n_tokens) for r in got} == {
        i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    path = f"{folder}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    token_table.write_token_table(documents.union(odd), f"{scratch}/t", path, 2)
    got = token_table.with_checksum(token_table.read_token_table(spark, f"{scratch}/t")).orderBy("id").collect()
    start = 0
    for row, (i, text) in zip(got, sorted(texts.items()), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_counts.count_tokens(empty, f"{folder}/byte_bpe_50k.json").count() == 0


@pytest.fixture(scope="module")
def unbroken(spark):
    """One made-up text of 70,000 ideographs without a space, among short ones."""
    draw = random.Random(4)
    texts = ["a b a b", "".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(70_000)), "b a"]
    return spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA).coalesce(1)


def test_token_table_holds_every_id_of_an_unbroken_text(spark, unbroken, scratch):
    from tokenizers import Tokenizer
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    token_table.write_token_table(unbroken, f"{scratch}/t", path, 2)
    got = {r.id: list(r.tokens) for r in token_table.read_token_table(spark, f"{scratch}/t").collect()}
    assert len(got[1]) > 65_536
    assert got == {r.doc_id: library.encode(r.text, add_special_tokens=False).ids + [2] for r in unbroken.collect()}


def test_token_counts_of_an_unbroken_text(unbroken):
    from tokenizers import Tokenizer
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    want = {r.doc_id: len(library.encode(r.text, add_special_tokens=False).ids) for r in unbroken.collect()}
    assert want[1] > 65_536
    for pieces in (1, 50_000):  # the long text outside and inside the table of lengths
        assert {r.id: r.n_tokens for r in token_counts.count_tokens(unbroken, path, table_pieces=pieces).collect()} == want
