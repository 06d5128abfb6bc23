"""The whole way from documents to tokens on a small made-up corpus."""

import random

import corpus_pipeline

WORDS = {  # frequent words of two languages, enough to tell them apart
    "en": "the of and to in that it is was for on are with they be at have this from by not but what all were when we there can an".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
}


def _text(draw, lang, n=80):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def test_pipeline_takes_effect_at_every_stage(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i, _text(draw, lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    passage, item = _text(draw, "en", 60), _text(draw, "en", 40)
    rows += [(100, rows[0][1], "en"), (101, rows[1][1] + " und", "de")]  # an exact and a near copy
    rows += [(102 + i, f"{_text(draw, 'en', 50)}\n{passage}\n{_text(draw, 'en', 50)}", "en") for i in range(2)]  # a shared passage
    rows += [(110, item, "en"), (111, "12345 !!", None), (112, None, "en"), (113, "", None)]  # a leak, and no language
    spark.createDataFrame([(*row, "web", len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    got = {r["doc_id"]: r.asDict() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(80), 102, 103}
    assert all(got[i]["text"] == rows[i][1] for i in range(80))
    assert passage in got[102]["text"] and passage not in got[103]["text"]
    assert all(row["n_chars"] == len(row["text"]) and row["token_ids"] for row in got.values())
    # The decoder marks the ends of words.
    assert all(row["decoded"].replace("</w>", "").split() == row["text"].split() for row in got.values() if row["lang"] == "en")
