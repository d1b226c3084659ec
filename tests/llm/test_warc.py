import base64
import hashlib

import numpy as np
import pytest

from tillroll.llm.warc import reachable, read_archives, records, write_archives

#: Made-up pages; the third holds text that looks like a record of its own.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
PAGES = [
    (3, "http://a.example/", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://b.example/\r\nX: y", f"before{FAKE}{FAKE}"),
    (4, "", None), (5, "u", ""), (6, "u", "ü" * 5000), (7, "u", "WARC/1.1\r\n"), (8, "u", "\r\n\r\n"), (None, "u", "no name"),
]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS body")
    write_archives(pages, str(tmp_path / "a"), file_bytes=4000)
    got = {r.page_id: tuple(r)[1:] for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(got) == len(PAGES)
    first = {}
    for key, _, html in sorted(PAGES, key=lambda p: (p[0] is None, p[0] or 0)):
        data = (html or "").encode()
        home = first.setdefault(data, key)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[key] == (len(data), digest, "response" if home == key else "revisit", None if home == key else home)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"), least_bytes=3)
    got = {r.page_id: r.refers_to for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0


def test_only_the_chain_from_the_start_counts():
    starts, after = np.array([0, 10, 15, 30, 50]), np.array([30, 15, 50, 70, 70])
    assert reachable(starts, after).tolist() == [True, False, False, True, False]


@pytest.mark.parametrize("cut", [5, 60])
def test_a_cut_record_is_left_out(cut):
    whole = FAKE.encode()
    assert len(list(records(whole + whole[:-cut]))) == 1
    assert list(records(b"")) == []
