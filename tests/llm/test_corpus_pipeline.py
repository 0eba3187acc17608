"""All stages of the corpus pipeline on a small made-up corpus with odd rows."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
VOICE = [a + b for a in ("lo", "mi", "ra", "te", "su", "ko", "ba") for b in ("n", "rd", "st", "ve", "lk", "mb", "pa")]


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choices(VOICE, k=n)) + "."
    fine = [(i, f"{prose(80)}\nshared notice of all sites\n{prose(30)}", "en", f"s{i % 15}") for i in range(60)]
    poor = [(100 + i, "$$ ## 1234 @@ " * 30, "en", "s1") for i in range(60)]
    item = prose(40)
    copies = [(200 + i, fine[0][1] + " and more", "en", "s2") for i in range(3)]
    leak = [(300, f"{prose(50)} {item} {prose(50)}", "en", "s3")]
    odd = [(400, None, None, None), (401, "", "en", "s4"), (401, "", "en", "s4"), (402, f"{prose(20_000)}", "en", "s5"), (None, prose(90), "en", "s6")]
    rows = [(*r, len(r[1] or ""), r[0], "own") for r in fine + poor + copies + leak + odd]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score long, predicted string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], int(r in fine), 0) for r in fine + poor]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        done = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert done.columns == docs.columns and all(r.predicted == "own" and r.score == r.doc_id for r in done.collect())
        docs, ids[name] = done, {r.doc_id for r in done.select("doc_id").collect()}
    good = {r[0] for r in fine}
    assert good <= ids["quality_classifier"] and not ids["quality_classifier"] & {r[0] for r in poor}
    assert ids["line_dedup"] == ids["quality_classifier"]
    lines = [r.text for r in spark.read.parquet(f"{tmp_path}/line_dedup").where("text like '%shared notice%'").collect()]
    assert len(lines) == 1
    assert ids["ngram_jaccard_join"] == ids["line_dedup"] - {r[0] for r in copies}
    assert ids["benchmark_decontamination"] == ids["ngram_jaccard_join"] - {300} and 402 in ids["packing"] and good <= ids["packing"]
