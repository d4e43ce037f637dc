from __future__ import annotations

import gzip
import hashlib

from cartpath.llm import warc
from cartpath.llm.files import create


def test_one_stream_becomes_single_records(spark, tmp_path):
    rows = [(1, "http://a/ü b\n", "<p>" + "é" * 900), (2, None, "<p>" + "é" * 900), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 40_000)]
    pages = warc.page_payloads(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    path, file = create(str(tmp_path), ".warc.gz")
    with file:
        file.write(gzip.compress(b"".join(warc.record(p.asDict(), "2021-01-01T00:00:00Z") for p in pages)))
    empty, file = create(str(tmp_path), ".warc.gz")
    with file:
        file.write(gzip.compress(b""))
    archives = warc.normalise(spark.createDataFrame([(path,), (empty,)], "path string"), str(tmp_path / "out"))
    assert sorted(r["records"] for r in archives.collect()) == [0, len(rows)]
    got = {r["page_id"]: r for r in warc.read_pages(archives).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i]["payload"] == (None if i == 1 else data)
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {1: 2}
    for r in archives.where("records > 0").collect():  # any gzip tool still reads the whole archive
        assert gzip.decompress(open(r["path"], "rb").read()).count(b"WARC-Record-ID") == len(rows)
