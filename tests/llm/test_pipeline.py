"""What each stage of the corpus pipeline drops or changes, on a table made by hand."""

import os

import pytest
from texts import prose

import corpus_pipeline as pipeline
from roadedits.llm.bpe import decode

ITEM = prose(300, 12)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    good, poor = ([(1000 + 2 * k + i, text(k)) for k in range(60)] for i, text in (
        (0, lambda k: prose(1000 + k, 80)), (1, lambda k: "BUY!!! $$$ now >>> " * (k % 7 + 5))))
    spark.createDataFrame([(i, int(text[:3] != "BUY")) for i, text in good + poor], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    rows = [(i, text, "en", "web", len(text)) for i, text in good + poor] + [(1, None, None, None, None), (2, "", "en", "web", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], SCHEMA).coalesce(1)


def test_poor_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.drop_poor_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {1, 2} | {1000 + 2 * k for k in range(60)}


def test_near_duplicates_go_by_row(spark, folder):
    long = prose(200, 300)
    near = long.replace(long.split()[50], "changed", 1)
    rows = [(1, long), (2, near), (3, prose(201, 90)), (3, long), (3, prose(202, 90)), (4, prose(203, 90)), (4, prose(203, 90)),
            (None, prose(204, 90)), (5, None), (6, ""), (5, None)]
    kept = pipeline.drop_near_duplicates(spark, table(spark, rows), folder).collect()
    assert sorted(((x.doc_id, x.text) for x in kept), key=str) == sorted(
        [(1, long), (3, rows[2][1]), (3, rows[4][1]), rows[5], rows[7], (5, None), (6, ""), (5, None)], key=str)


def test_benchmark_passages_and_secrets(spark, folder):
    rows = [(1, f"{prose(210, 20)} {ITEM} {prose(211, 20)}"), (2, prose(212, 40)), (3, None)]
    assert {x.doc_id for x in pipeline.drop_benchmark_passages(spark, table(spark, rows), folder).collect()} == {2, 3}
    # the password is made up for the test
    docs = table(spark, [(1, "mail password: hunter2hunter2 now"), (2, prose(212, 40)), (3, None)])
    clean = {x.doc_id: x for x in pipeline.redact_secrets(spark, docs, folder).collect()}
    assert (clean[1].text, clean[1].n_chars) == ("mail [SECRET] now", 17) and clean[2].text == rows[1][1]
    assert pipeline.redact_secrets(spark, docs.drop("n_chars"), folder).columns == ["doc_id", "text", "lang", "source"]


def test_whole_pipeline(spark, folder):
    tokens = pipeline.run(spark, folder)
    assert {x.doc_id for x in tokens.collect()} == {1, 2} | {1000 + 2 * k for k in range(60)}
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = {x.doc_id: (x.text or "").encode() for x in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(texts[x.doc_id] == x.data for x in decode(tokens, ranks).collect())


def test_stages_take_empty_tables(spark, folder):
    none = table(spark, [(1, "x")]).limit(0)
    assert all(stage(spark, none, folder).count() == 0 for _, stage in pipeline.STAGES)
