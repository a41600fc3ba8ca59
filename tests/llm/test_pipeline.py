"""The corpus pipeline on documents made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from fleetcast.llm.tables import stored

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, score double, kept boolean,"
          " rejected string, lang_pred int, target string, copies string, fingerprint int, component_id int, _counts int")
LETTERS = {"aa": "abcdefg", "bb": "nopqrst"}


def row(doc_id, text, lang, source):
    return doc_id, text, lang, source, len(text or ""), 7, 0.25, None, "r", 3, "t", "c", 4, 5, 6


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = []
    for i in range(300):
        lang = rng.choice(["aa", "bb"])
        text = " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 8))) for _ in range(90))
        out.append(row(i, text, lang, rng.choice(["x", "x", "y", None])))
    copies = [row(1000 + i, out[i][1], out[i][2], "x") for i in range(20)]
    odd = [row(2000, None, None, None), row(2001, "", "aa", "x"), row(2002, "123 456", None, "y"), row(None, None, "bb", None)]
    return out + copies + odd


def test_stages_keep_whole_rows_and_drop_what_they_should(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    by_id = {r[0]: r for r in rows}
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        found = [tuple(r) for r in docs.collect()]
        assert all(r == by_id[r[0]] for r in found), name
        ids.append([r[0] for r in found])
    language, quality, single, mixed = ids
    assert sorted(language) == sorted(r[0] for r in rows if r[0] is not None and r[0] < 2000)
    assert len(quality) >= 0.95 * len(language)
    assert sorted(single) == sorted(i for i in quality if i < 1000)
    assert set(mixed) <= set(single) and len(mixed) > len(single)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_an_empty_table_passes_every_stage(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() == 0 and {"doc_id", "token_ids", "decoded"} <= set(out.columns)
