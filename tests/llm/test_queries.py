"""Queries over whole tables, on small tables made up for the tests."""

from hashlib import sha256

import pytest

from fleetcast.llm import queries


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = "one two three four five six seven eight nine ten"
    docs = [(1, f"Before {passage.upper()} after"), (2, "nothing of it"), (3, None), (4, f"{passage} eleven, {passage}")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    items = [(10, f"{passage} eleven"), (9, f"zero {passage}"), (8, "not there")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_overlap_with_benchmark_items(spark, tables):
    out = queries.contaminated_documents(spark, tables)
    assert out.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    both, none = sha256(b"10,9").hexdigest(), sha256(b"").hexdigest()
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 12, 10, 2, both, True), (2, 3, 0, 0, none, False), (3, 0, 0, 0, none, False), (4, 21, 21, 2, both, True)]


def test_documents_ranked_for_benchmark_items(spark, tables):
    out = queries.ranked_documents(spark, tables)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    rows = sorted(tuple(r) for r in out.collect())
    assert [r[:3] for r in rows] == [(9, 1, 4), (9, 2, 1), (10, 1, 4), (10, 2, 1)] and all(r[3] > 0 for r in rows)
