"""Each stage of the cleaning pipeline on made-up documents with null and repeated ids."""

import os

import corpus_pipeline
import pytest
from texts import SCHEMA, prose

from matchframe.llm.byte_pairs import decode_tokens, vocabulary_path

# the credential is made up for the test
SECRET = "AKIA" + "Q7" * 10
CLEAN = {k: prose(k, 90) for k in range(40)}
ITEM = prose(700, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    junk = {1000 + k: " ".join(w + "###" for w in CLEAN[k].split()) for k in range(40)}
    rows = [(k, text) for k, text in [*CLEAN.items(), *junk.items()]]
    rows += [(100, CLEAN[3]), (101, CLEAN[3] + " more"), (102, f"{prose(102, 60)} {ITEM} {prose(103, 60)}"), (None, f"{prose(104, 70)} {ITEM}")]
    rows += [(5, f"{prose(105, 60)} {SECRET} {prose(106, 60)}"), (None, f"{prose(107, 70)} {SECRET}"), (None, prose(108, 70)), (6, CLEAN[6])]
    docs = [(k, text, None, None, len(text), "own score", "own id") for k, text in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 1000)) for k in [*CLEAN, *junk]]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in df.collect())


def stage(spark, name, docs, folder):
    after = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert after.columns[: len(docs.columns)] == docs.columns
    return after


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = stage(spark, "quality", docs, folder)
    assert texts(good) == texts(docs.filter("doc_id is null or doc_id < 1000"))
    assert {r.score for r in good.collect()} == {"own score"}

    distinct = stage(spark, "near-duplicates", docs, folder)
    assert texts(distinct) == texts(docs.filter("doc_id is null or doc_id not in (100, 101)"))

    unleaked = stage(spark, "decontamination", docs, folder)
    assert texts(unleaked) == sorted(row for row in texts(docs) if ITEM not in row[2])

    redacted = stage(spark, "secrets", docs, folder)
    assert texts(redacted) == sorted((*row[:2], row[2].replace(SECRET, "[secret]")) for row in texts(docs))
    assert [r for r in redacted.collect() if r.n_chars != len(r.text)] == []

    coded = decode_tokens(spark, stage(spark, "tokens", docs, folder), vocabulary_path(os.environ["TOKENIZER_DIR"]))
    assert all(bytes(r.decoded).decode() == r.text for r in coded.collect())


def test_whole_run_and_odd_rows(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    left = {r.text for r in result.collect()}
    assert set(CLEAN.values()) <= left and len(left) == len(CLEAN) + 3
    assert not any(SECRET in text or ITEM in text for text in left)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None,) * 7, (1, None, *[None] * 5), (2, "", *[None] * 5), (2, "", *[None] * 5)], docs.schema)
    for name, run in corpus_pipeline.STAGES:
        assert run(spark, docs.limit(0), folder).count() == 0
        assert name == "quality" or run(spark, odd, folder).count() == 4
