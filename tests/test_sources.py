"""Reading the customer's CSV files with declared text schemas."""

from __future__ import annotations

import pytest

import os
import tempfile

from tillroll.plans.cleaning import clean_pos
from tillroll.sources.raw import read_csv_extract


def test_store_file_round_trip(spark):
    # Made-up store file: CRLF line ends, Cyrillic names, a quoted empty name,
    # an unquoted empty name, a trailing space in a code and a repeated line.
    text = (
        "pos,pos_name\r\n"
        "ТТ-001,Стройдвор Северный\r\n"
        'ТТ-002,""\r\n'
        "ТТ-003,\r\n"
        "ТТ-041 ,Стройдвор Пристань\r\n"
        "ТТ-001,Стройдвор Северный\r\n"
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "pos.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    raw = read_csv_extract(spark, path, "pos")
    rows = [(r.pos, r.pos_name) for r in raw.orderBy("src_row").collect()]
    assert rows == [
        ("ТТ-001", "Стройдвор Северный"),
        ("ТТ-002", ""),
        ("ТТ-003", None),
        ("ТТ-041 ", "Стройдвор Пристань"),
        ("ТТ-001", "Стройдвор Северный"),
    ]
    clean = sorted((r.pos, r.pos_name) for r in clean_pos(raw).clean.collect())
    assert clean == [("ТТ-001", "Стройдвор Северный"), ("ТТ-002", ""), ("ТТ-003", None), ("ТТ-041 ", "Стройдвор Пристань")]
