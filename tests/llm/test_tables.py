"""Operators on pages, vectors, token files and lengths, and the corpus pipeline.

All texts and addresses are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quadrel.llm import jobs, shards, token_counts, top_products, url_rules
from quadrel.llm.shipping import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture(scope="module")
def export():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stated_rules_and_address_parts(spark):
    rules = [
        url_rules.Rule("org", "/", "allow"),
        url_rules.Rule("example.org", "/es/", "block"),
    ]
    cases = {
        "http://A.Example.ORG/es/1?q=/x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en#/es/": ("example.org", "/en", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?x": ("example.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "x://y://z/w": ("y:", "//z/w", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    for row in url_rules.judged(pages, rules).collect():
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.url]
    assert url_rules.judged(pages.limit(0), rules).collect() == []


def test_mined_rules_follow_their_confidence(spark):
    rows = [(["a", "b"], "block")] * 8 + [(["a"], "allow")] * 12 + [(["b"], "allow")] * 2
    rules = url_rules.mined_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.1, 0.75)
    found = {tuple(sorted(r.needed)): (r.verdict, r.confidence) for r in rules.collect()}
    assert found == {("a", "b"): ("block", 1.0), ("b",): ("block", 0.8)}
    asked = spark.createDataFrame([(["a", "b"],), (["b", "c"],), (["a"],), ([],)], "tokens array<string>")
    verdicts = {tuple(r.tokens): r.mined for r in url_rules.mined_verdicts(asked, rules).collect()}
    assert verdicts == {("a", "b"): "block", ("b", "c"): "block"}


def test_mined_verdicts_reach_pages_and_their_columns_stay(spark):
    """Against going through all rules for each page; the addresses are made up."""
    urls = [f"http://a{i % 5}.org/{'ads' if i % 3 else 'news'}/{i}" for i in range(60)]
    urls += [f"http://b{i % 4}.net/{'ads' if i % 2 else 'news'}/{i}" for i in range(40)]
    pages = spark.createDataFrame([(u, i, i, i, i) for i, u in enumerate(urls)], "url string, mined int, tokens int, stated int, page int")
    stated = [url_rules.Rule("org", "/ads", "block"), url_rules.Rule("org", "/", "allow")]
    found = url_rules.judged(pages, stated).collect()
    assert found[0].asDict().keys() == {"url", "mined", "tokens", "stated", "page", "host", "path", "rule", "verdict"}
    assert sorted(r.mined for r in found) == sorted(r.page for r in found) == list(range(100))
    for r in found:
        assert r.verdict == ("block" if "/ads/" in r.url else "allow")


def test_top_products_match_multiplying_all(spark):
    choose = random.Random(1)
    rows = [(i, [choose.randint(-9, 9) * (1 + i % 4) for _ in range(5)]) for i in range(300)]
    rows += [(400, [0] * 5), (401, rows[3][1]), (402, [1, 2]), (403, None), (404, [1, None, 3, 4, 5]), (None, [1] * 5), (405, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for r in top_products.top_products(df, df.where("vec_id % 10 = 0 OR vec_id > 399"), k=4).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    valid = {i: v for i, v in rows if i is not None and v and None not in v}
    for own, query in valid.items():
        if own % 10 == 0 or own > 399:
            scores = sorted(
                (-int(np.dot(query, v)), i) for i, v in valid.items() if i != own and len(v) == len(query)
            )
            wanted = {n: (-s, i) for n, (s, i) in enumerate(scores[:4], 1)}
            assert found.get(own, {}) == wanted


@pytest.mark.parametrize("dimension", [6, top_products.LONG])
def test_every_product_that_reaches_its_bound_is_found(dimension):
    choose = np.random.default_rng(dimension)
    rows = choose.integers(-50, 50, (200, dimension)) * choose.integers(1, 5, (200, 1))
    queries = np.concatenate([rows[:20] + choose.integers(-3, 3, (20, dimension)), choose.integers(-9, 9, (9, dimension))])
    products = queries @ rows.T
    least = np.sort(products, axis=1)[:, -3]
    least[0] = 10**12
    query, row, scores = top_products._reached(rows, queries, least)
    wanted = {(q, r, products[q, r]) for q, r in zip(*np.nonzero(products >= least[:, None]))}
    assert set(zip(query, row, scores)) == wanted and len(query) == len(wanted)


def test_blocks_of_queries_are_never_broadcast(spark):
    """Their copies look small once compressed, but grow with the table."""
    vectors = spark.range(300).select("id", F.array(F.col("id"), F.lit(1)).cast("array<long>").alias("vector"))
    found = top_products.top_products(vectors, vectors.where("id % 20 = 0"), k=3, id_column="id")
    assert found.count() == 45
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_buckets_out_of_reach_never_meet_the_queries(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BUCKET", 50)
    monkeypatch.setattr(top_products, "BLOCK", 5)
    rows = [(i, 5, [2_000 - i] * 5, 5**0.5 * (2_000 - i)) for i in range(2_000)]
    candidates = spark.createDataFrame(rows, "id long, dimension int, vector array<long>, length double")
    asked = candidates.where("id % 200 = 0")
    anything = top_products._pairs(candidates, asked.withColumn("least", F.lit(-1).cast("long"))).count()
    # Products with one of the ten longest vectors are the least that the queries ask for.
    least = asked.withColumn("least", 5 * 1_990 * F.col("vector")[0])
    reached = top_products._pairs(candidates, least)
    assert reached.count() < anything / 10
    assert {i for r in reached.collect() for i in r.bucket.ids} >= set(range(11))
    assert top_products.top_products(candidates.limit(0), asked.limit(0), id_column="id").collect() == []


def test_context_limits_match_cutting_every_document(spark):
    lengths = [0, 3, 3, 1024, 1500, 1500, 5000]
    rows = spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n int")
    lengths.append(0)
    for r in token_counts.context_limits(token_counts.length_histogram(rows, F.col("n"))).collect():
        kept = sum(min(n, r.context_limit) for n in lengths)
        assert (r.kept_tokens, r.cut_tokens) == (kept, sum(lengths) - kept)
        assert r.longer_documents == sum(n > r.context_limit for n in lengths)
        assert r.shorter_share == pytest.approx(1 - r.longer_documents / len(lengths))


def test_any_context_limit_is_answered(spark):
    lengths, limits = [0, 3, 3, 1024, 1500, 1500, 5000], [0, 2, 3, 1030, 2048, 4096, 5000, 9000, 2048]
    rows = spark.createDataFrame([(n,) for n in lengths], "n int")
    histogram = token_counts.length_histogram(rows, F.col("n"))
    found = token_counts.context_limits(histogram, limits).collect()
    assert sorted(r.context_limit for r in found) == sorted(set(limits))
    for r in found:
        kept = sum(min(n, r.context_limit) for n in lengths)
        assert (r.kept_tokens, r.cut_tokens) == (kept, sum(lengths) - kept)
        assert (r.documents, r.longer_documents) == (
            lengths.count(r.context_limit),
            sum(n > r.context_limit for n in lengths),
        )
        assert r.shorter_share == pytest.approx(1 - r.longer_documents / len(lengths))
    assert token_counts.context_limits(histogram.limit(0), limits).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 1025])
def test_places_are_a_permutation(size):
    assert sorted(shards.permuted(np.arange(size), size, "k")) == list(range(size))


def test_token_files_give_back_every_text(spark, scratch):
    texts = {i: "word " * (i * 7) for i in range(20)} | {50: "x", 51: "", 52: None}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    def letters(batch):
        return [[ord(c) for c in text] for text in batch]

    index = shards.write_shards(rows, letters, "k", length=16, folder=f"file://{scratch}/out").collect()
    stored = list(shards.read_sequences(f"file://{scratch}/out", length=16))
    assert sorted(r.slot for r in index) == list(range(len(stored)))
    parts = {}
    for r in index:
        assert len(stored[r.slot]) == r.n_tokens
        parts.setdefault(r.doc_id, {})[r.part] = "".join(map(chr, stored[r.slot]))
    for i, text in texts.items():
        assert "".join(t for _, t in sorted(parts.get(i, {}).items())) == (text or "")
    later = list(shards.read_sequences(f"file://{scratch}/out", length=16, slot=30))
    assert [x.tolist() for x in later] == [x.tolist() for x in stored[30:]]


def test_rows_without_an_id_are_spread_over_the_shards(spark, scratch):
    rows = [(i if i % 2 else None, f"text {i}") for i in range(800)] + [(5, "again")] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string")

    def letters(batch):
        return [[ord(c) for c in text] for text in batch]

    index = shards.write_shards(df, letters, "k", folder=f"file://{scratch}/out").collect()
    assert sorted(r.slot for r in index) == list(range(803))
    assert sum(r.doc_id is None for r in index) == 400
    sizes = {}
    for r in index:
        sizes[r.shard] = sizes.get(r.shard, 0) + 1
    assert max(sizes.values()) < 2 * min(sizes.values())
    assert shards.write_shards(df.limit(0), letters, "k", folder=f"file://{scratch}/none").collect() == []


def test_pipeline_stages_keep_the_columns_and_decide(spark, export):
    docs = spark.read.parquet(f"{export}/documents.parquet")
    odd = docs.limit(3).withColumns({"text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    docs = docs.union(odd).union(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, export)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        if name in ("language", "near copies", "benchmarks"):
            assert kept.exceptAll(docs).count() == 0
    once = corpus_pipeline.without_near_copies(spark, docs, export)
    assert once.groupBy("text").count().where("count > 1").count() == 0
    result = corpus_pipeline.run(spark, export)
    assert result.where(F.size("token_ids") == 0).count() == 0


def test_documents_with_equal_digests_both_stay(spark, export, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "row_digest", lambda: F.lit(1))
    texts = ["one quiet river under the stone bridge", "seven paper lanterns in a copper field", None]
    docs = spark.createDataFrame([(i, t, "en", "s", 9) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.without_near_copies(spark, docs, export).count() == 3


def test_language_scores_on_held_out_documents(spark, export):
    found = jobs.document_languages(spark, export).where("held_out")
    truth = spark.read.parquet(f"{export}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
