"""Pages survive the trip through archives and index, and lookups find single captures."""

import gzip
import hashlib
from datetime import datetime
from pathlib import Path

from spotflow.llm import warc_archive as wa


def test_round_trip_and_lookup(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(wa, "BLOCK_LINES", 7)
    long = "é" * 600 + "\r\n\r\nWARC/1.1\r\n"
    rows = [(i, f"http://www.s{i % 5}.example.org/p{i % 20}?q=1#x", f"{long}{i % 9}" if i % 3 else "short") for i in range(60)]
    rows += [(100, None, None), (101, "http://[bad", ""), (102, "a\r\nb", long), (103, "", long), (103, "", long)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, size int")
    folder = f"file://{scratch_dir}/warc"
    directory = wa.build_index(wa.write_archives(pages, folder), folder)
    assert spark.read.parquet(directory).count() >= len(rows) / 7
    found = wa.read_captures(wa.find_captures(pages, directory), folder).collect()
    payloads = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= 1000:
            payloads[html] = max(i, payloads.get(html, i))
    expected = []
    for i, url, html in rows:
        data = (html or "").encode()
        other = payloads.get(html, i) if payloads.get(html, i) != i else None
        expected.append((i, url, "response" if other is None else "revisit", hashlib.sha1(data).hexdigest(), len(data), other, None if other is not None else html or ""))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))

    urls = spark.createDataFrame([("https://s3.example.org/p3?q=1",), ("http://nowhere.example",)], "url string")
    assert sorted(r.page_id for r in wa.find_captures(urls, directory).collect()) == [3, 23, 43]


def test_records_have_the_required_fields(spark, scratch_dir):
    """Read from the files themselves, member by member, as another reader would."""
    html = "<p>text</p>" * 200
    rows = [(1, "http://a.example/", html), (1, None, html), (2, "http://b.example/ä", html), (2, "http://b.example/ä", html)]
    wa.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch_dir}/warc")
    heads = []
    for file in Path(scratch_dir, "warc").glob("*.warc.gz"):
        with gzip.open(file) as records:
            while line := records.readline():
                assert line == b"WARC/1.1\r\n"
                head = {}
                while (line := records.readline()) != b"\r\n":
                    name, value = line.decode().rstrip("\r\n").split(": ", 1)
                    head[name] = value
                assert len(records.read(int(head["Content-Length"]))) == int(head["Content-Length"])
                assert records.read(4) == b"\r\n\r\n"
                heads.append(head)
    assert sorted(h["WARC-Type"] for h in heads) == ["response", "response", "revisit", "revisit"]
    assert len({h["WARC-Record-ID"] for h in heads}) == 4
    for head in heads:
        datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
        assert head["WARC-Target-URI"]
        assert head["WARC-Type"] == "response" or head["WARC-Refers-To-Target-URI"].startswith("http://b.example/")


def test_empty_table(spark):
    assert wa.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_url_keys_group_a_site():
    assert wa.url_key("https://user@www.a.example.org:80/x?y#z") == "org,example,a)/x?y"
    assert wa.url_key(None) == ")/"
