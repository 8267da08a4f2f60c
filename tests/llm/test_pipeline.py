"""The stages from raw documents to shards, on a small table with odd rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    # Made-up texts in two invented languages, with a near copy, a benchmark passage and odd rows.
    words = {"aa": [f"ba{x}" for x in "bcdfghklmn"], "zz": [f"xu{x}" for x in "oiuaeyrst"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=80)), lang, f"s{i % 3}" if i % 7 else None, 0) for i, lang in enumerate(["aa", "zz"] * 40)]
    passage = " ".join(rng.choices(words["aa"], k=40))
    rows += [(100, rows[0][1] + " end", "aa", "s0", 0), (101, rows[1][1], None, "s1", 0), (102, passage + " " + rows[2][1][:90], "aa", "s0", 0)]
    rows += [(103, None, "aa", "s0", 0), (104, "", None, None, None), (105, "12 — 34", "zz", "s2", 0)]
    folder = str(tmp_path)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")

    known = corpus_pipeline.known_language(spark, docs, folder)
    assert {r.doc_id for r in known.collect()} == {*range(80), 100, 101, 102}
    assert {r.lang for r in known.where("doc_id = 101").collect()} == {"zz"}
    single = corpus_pipeline.one_of_each(spark, known, folder)
    assert {r.doc_id for r in single.collect()} == {*range(80), 102}
    clean = corpus_pipeline.uncontaminated(spark, single, folder)
    assert {r.doc_id for r in clean.collect()} == set(range(80))
    mixed = corpus_pipeline.mixed(spark, clean, folder)
    assert {r.doc_id for r in mixed.collect()} == set(range(80)) and mixed.columns == docs.columns
    rows = corpus_pipeline.sharded(spark, mixed, folder).collect()
    assert {r.doc_id for r in rows} == set(range(80)) and {r.shard for r in rows} == set(range(corpus_pipeline.SHARDS))
    assert corpus_pipeline.run(spark, folder).count() == len(rows)
