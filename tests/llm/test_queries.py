"""The corpus jobs, column by column, against plain Python over a small folder of made-up tables with odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from riskstream.llm import manifest, neighbours, queries, resampling
from tests.llm.test_operators import ROWS, VISIBLE, words

LICENSED = ["Released under the MIT License, under the\nMIT license.", "apache license version 2, cc by nc", "Under the MIT  licence"]
PLAIN = [text for _, text, *_ in ROWS] + LICENSED + ["<|endoftext|> line\nline\n", "日本語 текст"]
# (doc_id, text, lang, source, n_chars): one source holds most rows, one document stands there twice.
DOCUMENTS = [(3 * i, t, None if i % 11 == 0 else "xy"[i % 2], None if i % 13 == 0 else "cde"[i % 7 % 3 if i % 7 < 3 else 0],
              None if t is None else len(t)) for i, t in enumerate(PLAIN)]
DOCUMENTS.append(DOCUMENTS[8])
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = [(1, " ".join(words(ROWS[5][1])[3:30])), (2, "one"), (10, "ONE"), (3, None), (4, "?"), (2, "la la la la")]


def text_of(row):
    return row[1] or ""


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc(text):
    return zlib.crc32(text.encode())


def bag(rows):
    return Counter(map(tuple, rows))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables whose columns also have names that the operators use themselves."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = spark.createDataFrame(DOCUMENTS, SCHEMA).selectExpr("*", "'mine' AS id", "7 AS shard", "'own' AS _row", "0.5 AS rank", "1 AS size")
    rows.repartition(3, "doc_id").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.mark.parametrize("job", [
    queries.document_shards, queries.benchmark_contamination, queries.document_languages, queries.document_token_counts,
    queries.exact_duplicates, queries.similar_documents, queries.source_mix, queries.token_table_digest, queries.license_statements,
    queries.without_repeated_passages, queries.nearest_vectors, queries.verified_manifest, queries.benchmark_like_documents,
    corpus_pipeline.run])
def test_tables_without_rows_give_results_without_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_document_shards(spark, tables):
    got = queries.document_shards(spark, tables).collect()
    assert bag((r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in got) == bag(
        (d[0], len(text_of(d).encode()) + 16, crc(text_of(d)), "bytes", None) for d in DOCUMENTS)
    for shard in range(40):
        slots = sorted(r.slot for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_benchmark_contamination(spark, tables):
    phrases = [(w[k:k + 13], item) for item, t in BENCHMARK for w in [words(t)] if w for k in range(max(1, len(w) - 12))]
    want = []
    for d in DOCUMENTS:
        w, hit, items = words(d[1]), set(), set()
        for phrase, item in phrases:
            for k in range(len(w) - len(phrase) + 1):
                if w[k:k + len(phrase)] == phrase:
                    hit.update(range(k, k + len(phrase)))
                    items.add(str(item))
        want.append((d[0], len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(w)))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert bag(queries.benchmark_contamination(spark, tables).select(columns).collect()) == bag(want)


def test_document_languages(spark, tables):
    """Naive Bayes written out with dictionaries, over the same hashed character n-grams."""
    def grams(text):
        letters = re.sub(r"[\W\d_]+", " ", text or "").lstrip().lower()
        for k in range(len(letters)):
            total = 0
            for letter in (letters + "  ")[k:k + 3]:
                total = (total ^ ord(letter)) * 0x9E3779B1 & 0xFFFFFFFF
                total ^= total >> 15
                yield total & 0xFFFF

    def held(d):
        return crc(str(d[0])) % 5 == 0

    counts, texts = {}, Counter()
    for d in DOCUMENTS:
        if not held(d) and d[1] is not None and d[2] is not None:
            counts.setdefault(d[2], Counter()).update(grams(d[1]))
            texts[d[2]] += 1
    got = {r.doc_id: r for r in queries.document_languages(spark, tables).collect()}
    assert len(got) == len({d[0] for d in DOCUMENTS})
    for d in DOCUMENTS:
        row, found = got[d[0]], list(grams(d[1]))
        assert row.held_out == held(d)
        if not any(c.isalpha() for c in text_of(d)):
            assert (row.lang_pred, row.score) == ("und", 0)
            continue
        likely = {lang: math.log(texts[lang] / sum(texts.values())) + sum(
            math.log((own[g] + 0.5) / (sum(own.values()) + 0.5 * 65536)) for g in found) for lang, own in counts.items()}
        best = max(likely.values())
        assert best - likely[row.lang_pred] < 0.01
        assert row.score == pytest.approx(1 / sum(math.exp(x - best) for x in likely.values()), abs=0.01)


def test_document_token_counts(spark, tables):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    sizes = [(d[0], len(text_of(d).encode()), len(library.encode(text_of(d), add_special_tokens=False).ids)) for d in DOCUMENTS]
    got = queries.document_token_counts(spark, tables).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert bag(got) == bag((*x, x[2] > 512) for x in sizes)


def test_exact_duplicates(spark, tables):
    groups = {}
    for d in DOCUMENTS:
        groups.setdefault(text_of(d), []).append(d[0])
    got = queries.exact_duplicates(spark, tables).select("doc_id", "keep_id", "group_size", "text_sha256", "kept").collect()
    assert bag(r[:4] for r in got) == bag((d[0], max(g), len(g), sha(text_of(d))) for d in DOCUMENTS for g in [groups[text_of(d)]])
    assert sorted(r.doc_id for r in got if r.kept) == sorted(map(max, groups.values()))


def test_token_table_digest(spark, tables):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k.json"))
    start, want = 0, []
    for d in sorted(DOCUMENTS, key=lambda d: d[0]):
        ids = library.encode(text_of(d), add_special_tokens=False).ids + [2]
        want.append((d[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = queries.token_table_digest(spark, tables).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert bag(got) == bag(want)


def test_license_statements(spark, tables):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = []
    for d in DOCUMENTS:
        w = words(d[1])
        at = [(k, label) for phrase, label in phrases.items() for p in [phrase.split()] for k in range(len(w)) if w[k:k + len(p)] == p]
        places = [k for k, _ in at]
        want.append((d[0], len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))))
    got = queries.license_statements(spark, tables).collect()
    assert bag((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == bag(want)
    for r in got:
        labels = r["labels"].split(",") if r["labels"] else []
        assert labels == sorted(set(labels)) and set(filter(None, r.base_labels.split(","))) <= set(labels) and 0 <= r.score <= 1


def test_without_repeated_passages(spark, tables):
    first = {}
    for d in DOCUMENTS:
        w = VISIBLE.findall(text_of(d))
        for k in range(len(w) - 12):
            first[tuple(w[k:k + 13])] = min(d[0], first.get(tuple(w[k:k + 13]), d[0]))
    want = []
    for d in DOCUMENTS:
        w = VISIBLE.findall(text_of(d))
        gone = {k + n for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < d[0] for n in range(13)}
        want.append((d[0], len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone))))
    assert bag(queries.without_repeated_passages(spark, tables).collect()) == bag(want)


def test_nearest_vectors(spark, tmp_path_factory):
    """Vectors in clusters, with copies, ties and some that cannot be compared."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + 0.3 * draw.normal(size=8)]) for i in range(1500)]
    rows += [(1500 + i, rows[i % 3][1]) for i in range(100)]
    odd = [(1600, None), (1601, [0.0] * 8), (1602, [math.nan] + [1.0] * 7), (1603, [None] + [1.0] * 7), (1620, [math.inf] * 8), (1640, [])]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    table = np.array([v for _, v in rows])
    got = {}
    for r in queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1600, 20))
    hits = 0
    for query, found in got.items():
        scores = table @ table[query]
        assert [n for n, _, _ in found] == list(range(1, 21))
        assert [x for _, _, x in found] == pytest.approx([scores[i] for _, i, _ in found], rel=1e-12)
        assert [(-x, i) for _, i, x in found] == sorted((-x, i) for _, i, x in found) and query not in {i for _, i, _ in found}
        hits += len({i for _, i, _ in found} & set(sorted((i for i in range(1600) if i != query), key=lambda i: (-scores[i], i))[:20]))
    assert hits >= 0.9 * 20 * len(got)


def test_few_vectors_are_all_compared_also_in_blocks(spark, monkeypatch):
    rows = [(i, [float(i % 5), 1.0, float(-i % 3)]) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = {(q, rank, i) for q, a in rows for rank, (_, i) in enumerate(sorted(
        (-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:60], 1)}
    for size in (7, 20_000):
        monkeypatch.setattr(neighbours, "BLOCK_VECTORS", size)
        monkeypatch.setattr(neighbours, "BLOCK_QUERIES", size)
        found = neighbours.search_index(neighbours.build_index(table), table, 60).select("query_id", "rank", "id").collect()
        assert set(map(tuple, found)) == want and len(found) == len(want)


def merkle(nodes):
    """The root over the nodes, and for each node the siblings on its way up."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for at in runs:
            for child in range(at, min(at + 3, len(nodes))):
                for leaf in under[child]:
                    paths[leaf] += nodes[at:child] + nodes[child + 1:at + 3]
        nodes, under = [sha("".join(nodes[at:at + 3])) for at in runs], [sum(under[at:at + 3], []) for at in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_verified_manifest(spark, tables, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)

    def leaf(d, text):
        return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (d[0], d[3], d[2], d[4], text)))

    sources = sorted({d[3] for d in DOCUMENTS}, key=lambda s: (s is not None, s))
    trees = []
    for source in sources:
        members = sorted((d for d in DOCUMENTS if d[3] == source), key=lambda d: d[0])
        trees.append((members, *merkle([leaf(d, d[1]) for d in members])))
    root, above = merkle([subroot for _, subroot, _ in trees])
    want = []
    for (members, subroot, paths), upper in zip(trees, above):
        for d, path in zip(members, paths):
            altered = crc(str(d[0])) % 2 == 0 and "\n" in text_of(d)
            want.append((d[0], leaf(d, d[1]), subroot, root, sha("".join(path + upper)), not altered))
    got = queries.verified_manifest(spark, tables).collect()
    assert bag((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == bag(want)
    assert all(r.verified == (r.folded_root == root) for r in got) and {r.verified for r in got} == {True, False}


def test_benchmark_like_documents(spark, tables):
    corpus, target = (Counter(crc(w) % 10_000 for row in rows for w in words(row[1])) for rows in (DOCUMENTS, BENCHMARK))
    total, aimed = corpus.total() + 10_000, target.total() + 10_000
    scored = []
    for d in DOCUMENTS:
        w = words(d[1])
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * total / ((corpus[b] + 1) * aimed))) for x in w for b in [crc(x) % 10_000])
        drawn = (int(sha(f"2024:{d[0]}")[:8], 16) + 0.5) / 4294967296
        scored.append((d[0], len(w), weight, weight + math.floor(-1000 * math.log(-math.log(drawn)))))
    fit = sorted((x for x in scored if x[1] >= 20), key=lambda x: (-x[3], x[0]))
    rank = {x[0]: n for n, x in enumerate(fit[:len(fit) // 10], 1)}
    got = queries.benchmark_like_documents(spark, tables).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert bag(got) == bag((*x, rank.get(x[0])) for x in scored)


def test_the_last_key_is_exact_among_ties(spark):
    keys = [(n * 7 % 5, n * 11 % 17) for n in range(300)]
    table = spark.createDataFrame(keys, "a long, b long").repartition(6)
    for wanted in (1, 2, 150, 299, 300):
        assert resampling.last_key(table, wanted) == sorted(keys)[wanted - 1]
    assert resampling.last_key(table, 0) is None and resampling.last_key(table, 301) is None


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_keeps_documents_as_they_are(spark, tmp_path_factory, labelled):
    """Made-up documents whose other columns have the names of helper columns; no benchmark passage, one near copy."""
    texts = [" ".join(f"{chr(97 + (i * n) % 26)}{chr(97 + (i + n) % 26)}x" for n in range(1, 40)) for i in range(1, 27)]
    texts += [texts[4] + " end", None, "12 34", texts[7]]
    rows = [(i, t, "zz" if labelled else None, "s" * (i % 3), i, f"mongo-{i}", -i, f"id-{i}", f"b{i}") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("pipeline"))
    names = f"{SCHEMA}, _id string, _hash int, id string, _block string"
    spark.createDataFrame(rows, names).selectExpr("*", "9 AS shard", "9 AS mix_position").repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "nothing of this stands in a document")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = corpus_pipeline.run(spark, folder).collect()
    left = {r.doc_id: tuple(r)[:len(rows[0])] for r in got}
    assert len(left) == len(got) and left == {i: rows[i] for i in range(26)}
    sizes = Counter()
    for r in got:
        sizes[r["shard"]] += 1
    assert sum(sizes.values()) == 26 and set(sizes) <= set(range(40))
