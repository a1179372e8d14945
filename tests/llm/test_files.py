"""Web archives and token files: what is written is read back."""

import gzip
import hashlib

import numpy as np
from texts import corpus, frame

from matchframe.llm.byte_pairs import encode_texts, vocabulary_path
from matchframe.llm.token_files import document_lengths, write_token_files
from matchframe.llm.web_archives import assemble_captures, parse_archive, read_records, write_archives


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 200 + "</p>"
    tricky = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
    html = {1: "short", 2: "short", 3: long, 4: long, 5: None, 6: tricky, 7: long}
    pages = spark.createDataFrame([(k, None if k == 5 else f"http://a/{k} b", t) for k, t in html.items()], "page_id bigint, url string, html string")
    path = str(tmp_path / "archives")
    write_archives(spark, pages, path)
    found = {int(r["record_id"].split(":")[2]): r for r in assemble_captures(read_records(spark, path)).collect()}
    assert set(found) == set(html)
    for k, text in html.items():
        data, response = (text or "").encode(), found[k]["response"]
        assert (response["payload_bytes"], response["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert response["record_type"] == ("revisit" if k in (4, 7) else "response")
        assert response["refers_to"] == ("<urn:capture:3:response>" if k in (4, 7) else None)
        assert bytes(response["payload"]) == (b"" if k in (4, 7) else data)
        assert bytes(found[k]["metadata"]["block"]) == f"page: {k}\r\n".encode() and found[k]["request"]


def test_archives_with_a_member_for_each_record():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [r["block"] for r in parse_archive(gzip.compress(record) * 2)] == [b"abc", b"abc"]


def test_documents_of_token_files(spark, tmp_path):
    # lengths of made-up documents: empty ones, one over many blocks, and a last one without end
    files = {"a": [3, 0, 0, 25, 1, 4], "b": [7], "c": [], "d": [0]}
    for name, lengths in files.items():
        ids = np.concatenate([np.zeros(0), *[np.append(np.full(n, 5), 9) for n in lengths]]).astype("<u2")
        (ids[:-1] if name == "a" else ids).tofile(tmp_path / name)
    found = {}
    for r in document_lengths(spark, str(tmp_path), separator=9, block_tokens=4).orderBy("path", "document").collect():
        found.setdefault(r["path"][-1], []).append(r["n_tokens"])
    assert found == {name: lengths for name, lengths in files.items() if lengths}


def test_written_token_files_give_the_lengths_back(spark, tmp_path):
    docs, vocabulary = frame(spark, corpus()).coalesce(1), vocabulary_path()
    write_token_files(spark, docs, str(tmp_path / "tokens"), vocabulary)
    found = document_lengths(spark, str(tmp_path / "tokens"), 50256, block_tokens=5000).orderBy("document").collect()
    assert [r.n_tokens for r in found] == [len(r.token_ids) for r in encode_texts(spark, docs, vocabulary).collect()]
    write_token_files(spark, docs.limit(0), str(tmp_path / "none"), vocabulary)
    assert document_lengths(spark, str(tmp_path / "none"), 50256).count() == 0
