"""Index text files and the catalog JSON document, written by the test
(made-up lines) and read back through the readers."""

from __future__ import annotations

import gzip
import json

from crawlframe.sources.catalog import parse_catalog, read_catalog_json
from crawlframe.sources.cdx import read_cdx_files
from crawlframe.sources.cdx_json import read_cdx_json_files

LINES = [
    "com,example)/ 20240115093000 https://example.com/ text/html 200 AAAA 1256",
    "com,example)/ 20240301000000 http://www.example.com/ warc/revisit - AAAA -",
    "",
    "short line",
]


def test_cdx_files_plain_and_gzip(spark, tmp_path):
    (tmp_path / "a.cdx").write_text("\n".join(LINES) + "\n")
    with gzip.open(tmp_path / "b.cdx.gz", "wt") as fh:
        fh.write("\n".join(LINES[:1]) + "\n")
    rows = read_cdx_files(spark, [str(tmp_path / "a.cdx"), str(tmp_path / "b.cdx.gz")]).collect()
    assert sorted(r.statuscode for r in rows) == [0, 200, 200]


def test_cdx_field_subset(spark, tmp_path):
    (tmp_path / "c.cdx").write_text("20240115093000 https://example.com/ 200\n")
    rows = read_cdx_files(spark, str(tmp_path / "c.cdx"), ["timestamp", "original", "statuscode"]).collect()
    assert len(rows) == 1 and rows[0].url == "https://example.com/" and rows[0].statuscode == 200 and rows[0].length == 0


def test_json_files(spark, tmp_path):
    lines = [json.dumps({"url": "https://a.test/", "timestamp": "20241105120000", "status": "200"}), "oops"]
    (tmp_path / "j.json").write_text("\n".join(lines) + "\n")
    rows = read_cdx_json_files(spark, str(tmp_path / "j.json"), "CC-MAIN-2024-46").collect()
    assert len(rows) == 1 and rows[0].crawl_id == "CC-MAIN-2024-46"


def test_catalog_document(spark, tmp_path):
    doc = [
        {"id": "CC-MAIN-2024-46", "name": "November 2024", "from": "2024-11-01T00:00:00", "to": "2024-11-15T00:00:00"},
        {"name": "no id", "from": "2024-10-01T00:00:00Z", "to": ""},
        {"id": "CC-MAIN-2024-42", "name": "October 2024", "from": "2024-10-03T00:00:00", "to": "2024-10-16T00:00:00"},
    ]
    (tmp_path / "collinfo.json").write_text(json.dumps(doc))
    cat = parse_catalog(read_catalog_json(spark, str(tmp_path / "collinfo.json"))).orderBy("position").collect()
    assert [(r.position, r.id) for r in cat] == [(0, "CC-MAIN-2024-46"), (2, "CC-MAIN-2024-42")]
