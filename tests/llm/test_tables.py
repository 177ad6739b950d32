"""URL rules, shards, conversations and vector search against plain Python versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import chat, rotated_codes, sharding, url_filter


def test_url_rules(spark):
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "a.com", "/x/"), url_filter.Rule("allow", "b.a.com", "/x/")]
    urls = ["http://A.com/x/1", "https://b.a.com/x/?q", "http://c.b.a.com/x/", "http://aa.com/x/1", "http://com", "x", "", None, "s://n.org/x/#/", "http://a.com/y"]
    table = spark.createDataFrame(list(enumerate(urls * 2)), "page_id long, url string").withColumn("rule", F.lit("own"))
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(table, rules, "page_id").collect()}
    wanted = ["a.com/x/", "b.a.com/x/", "b.a.com/x/", "com/", None, None, None, None, None, "com/"]
    assert [found[i] for i in range(20)] == [(x, "block" if x == "a.com/x/" else "allow") for x in wanted * 2]
    assert url_filter.judge_urls(table.where("false"), rules, "page_id").count() == 0


def test_cascade_is_exact_for_every_key(spark):
    keys = [f"key{i}" for i in range(3000)]
    universe = spark.createDataFrame([(k,) for k in keys], "key string").select("key", F.array("key").alias("keys"))
    levels = url_filter.build_cascade(universe, "keys", keys[:200])
    found = universe.where(url_filter.in_cascade(levels, F.col("key"))).collect()
    assert {r["key"] for r in found} == set(keys[:200])


def test_appended_shard_only_gains_rows(spark):
    rows = [(i if i % 50 else None, f"text {i}" if i % 7 else None, i) for i in range(1000)] + [(5, "text 5", 5)] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4)
    found = sharding.assign_shards(table, 8).collect()
    assert len(found) == len(rows)
    for shard in range(8):
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in found)
    assert 50 < sum(r["grown_shard"] == 8 for r in found) < 180
    assert sharding.assign_shards(table.where("false"), 8).count() == 0


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns: 2 continues 1, 3 equals 2, 4 differs in its first turn.
    said = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(c, i, *turn) for c, n in ((1, 2), (2, 3), (3, 3)) for i, turn in enumerate(said[:n])]
    rows += [(4, 0, "user", "Hi"), (4, 0, "user", "Hi"), (None, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.maximal_conversations(turns).collect()}
    assert sorted(found) == [2, 4]
    assert found[2]["n_turns"] == 3 and found[4]["n_turns"] == 1
    assert found[2]["text"] == "".join(chat.TURN_FORMAT % (r, t or "") for r, t in said)


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 24)).round(3)
    vectors[100:140] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0])]
    index = rotated_codes.build_index(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = rotated_codes.search(index, index.where("id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    right = 0
    for q in range(0, 600, 50):
        near = unit @ unit[q]
        near[q] = -2
        wanted = sorted(range(600), key=lambda i: (-round(near[i], 12), i))[:5]
        own = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])]
        assert len(own) == 5
        right += len(set(own) & set(wanted))
    assert right >= 0.9 * 60


def test_vectors_of_each_length_have_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=24 if i % 3 else 10) for i in range(300)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    index = rotated_codes.build_index(table)
    found = rotated_codes.search(index, index.where("id % 10 = 0")).collect()
    assert len(found) == 30 * 5
    right = 0
    for q in range(0, 300, 10):
        same = [i for i, v in enumerate(vectors) if i != q and len(v) == len(vectors[q])]
        near = {i: float(rotated_codes.cosine(vectors[i][None], vectors[q][None])[0]) for i in same}
        own = {r["vec_id"] for r in found if r["query_id"] == q}
        assert own <= near.keys()
        right += len(own & set(sorted(near, key=near.get)[-5:]))
    assert right >= 0.9 * 150
