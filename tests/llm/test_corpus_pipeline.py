"""The whole corpus pipeline over a small folder of tables that the test writes."""

import os
import sys

import numpy as np
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(9)
    word = lambda: "".join(rng.choice(list("bcdfgklmnprst"), 1).tolist() + rng.choice(list("aeiou"), 1).tolist() + rng.choice(list("bcdfgklmnprst"), 3).tolist())
    text = lambda n: " ".join(word() for _ in range(n)) + "."
    plain = [text(60) for _ in range(300)]
    # Made up for the test: rude texts repeat a few invented insults.
    rude = [" ".join(rng.choice(["zorgface", "blarghead", "snotwit", word()]) for _ in range(60)) + "." for _ in range(120)]
    item, passage = text(30), text(60)
    docs = [(i, t, "a") for i, t in enumerate(plain)] + [(1000 + i, t, "b") for i, t in enumerate(rude)]
    docs += [(2000, plain[0] + " more.", "b"), (2001, f"{text(80)} {item} {text(80)}", "a")]
    docs += [(2002 + k, f"{text(90)} {passage} {text(90)}", "b") for k in range(2)] + [(2010, None, "a"), (2011, "", None), (None, text(50), "a")]
    frame = spark.createDataFrame([(*d, "en", len(d[1] or "")) for d in docs], "doc_id long, text string, source string, lang string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 1000)) for i, *_ in docs[:420]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stage, left = frame, {}
    for name, run in corpus_pipeline.STAGES:
        before, stage = stage, run(spark, stage, str(tmp_path))
        stage.write.parquet(f"{tmp_path}/{name}")
        stage = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id: r for r in stage.collect()}
        if name != "mixing":
            assert stage.columns == frame.columns and before.columns == frame.columns
    assert sum(i in left["toxicity"] for i in range(1000, 1120)) < 6 and sum(i in left["toxicity"] for i in range(300)) > 290
    assert 0 in left["near_dedup"] and 2000 not in left["near_dedup"]
    held = [passage in left["substring_dedup"][i].text for i in (2002, 2003)]
    assert held == [True, False]
    assert 2001 in left["substring_dedup"] and 2001 not in left["decontamination"]
    assert left["mixing"].keys() == left["decontamination"].keys()
