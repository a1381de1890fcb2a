"""License scans, WARC derivatives and decontamination on small texts made up for the tests."""

import gzip
import re
from pathlib import Path

import pytest

from orchard.llm import decontaminate, licenses, warc


def one(spark, rows, names="doc_id long, text string"):
    return spark.createDataFrame(rows, names)


def test_license_phrases_labels_and_places(spark):
    rows = [
        (1, "Read on.\nReleased UNDER the MIT-License. It is under the mit license!"),
        (2, "Licensed under the Apache License, Version 2.0."),
        (3, "This work is licensed under the GNU General Public License, version 3."),
        (4, None),
        (5, ""),
        (6, "under the permit license of the mitten"),
        (None, "cc by-nc 4.0"),
    ]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(one(spark, rows)).collect()}
    fixed = {k: [(d["label"], d["first_word"]) for d in r["detections"] if d["fixed"]] for k, r in found.items()}
    assert fixed == {1: [("mit", 3), ("mit", 9)], 2: [("apache-2", 3)], 3: [], 4: [], 5: [], 6: [], None: [("cc-by-nc", 0)]}
    assert [d["label"] for d in found[3]["detections"]] == ["gpl-3"]
    assert found[4]["n_words"] == found[5]["n_words"] == 0 and found[1]["n_words"] == 13


@pytest.mark.parametrize(
    "text, labels",
    [
        ("SPDX-License-Identifier: MIT", {"mit"}),
        ("// SPDX-License-Identifier: GPL-2.0-only", {"gpl-2"}),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", {"lgpl-2.1"}),
        ("This driver is GPLv2.", {"gpl-2"}),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", {"mit"}),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that", {"bsd"}),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", {"isc"}),
        ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software", {"bsd-3-clause"}),
        ("it is under the terms of the Python Software Foundation License", {"python-2"}),
        ("the python license plate", set()),
        ("permission is granted to any person", set()),
    ],
)
def test_identifiers_joined_names_and_license_texts(spark, text, labels):
    found = licenses.scan_licenses(one(spark, [(1, text)])).first()
    assert {d["label"] for d in found["detections"]} == labels


def test_covered_detections_are_dropped():
    rules = {r.name: r for r in licenses.default_rules()}
    make = licenses.Detection
    grant, name, fixed = rules["grant:mit"], rules["name:mit"], rules["phrase:under the mit license"]
    inside, outside = make(5, 7, name), make(20, 22, name)
    assert licenses.uncovered([inside, make(2, 7, grant), outside, make(3, 7, fixed)]) == [make(2, 7, grant), make(3, 7, fixed), outside]
    assert len(rules) > 300


def test_page_text_and_linked_records(spark, tmp_path):
    page = '<html><head><title>A &amp; B</title></head><body><script>x("<p>")</script><p>One<br>two &lt;3<!-- no --><a href="/x?a=1&amp;b=2">go</a></body>'
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n", page), (None,) * 5]
    records = warc.derive_records(one(spark, rows, "record_id string, target_uri string, date string, http_headers string, payload string"))
    meta, text = (next(r for r in records.collect() if r["record_type"] == kind and r["refers_to"]) for kind in ("metadata", "conversion"))
    assert text["block"] == "One\ntwo <3 go"
    assert "title: A & B\r\n" in meta["block"] and "outlink: /x?a=1&b=2\r\n" in meta["block"] and "http-header: Server: s\r\n" in meta["block"]
    assert meta["concurrent_to"] == text["warc_record_id"] and text["refers_to"] == "<urn:uuid:1>"
    assert text["payload_digest"] == warc.digest(page.encode()) and records.count() == 4

    warc.write_records(records, str(tmp_path / "out"))
    written = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "out").glob("*.gz"))
    seen = 0
    while written:
        head, _, rest = written.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest[size : size + 4] == b"\r\n\r\n"
        written, seen = rest[size + 4 :], seen + 1
    assert seen == 4


@pytest.mark.parametrize("end", ["</head><body>", "<body class=a>", ""])
def test_a_head_without_end_tag_leaves_the_text(end):
    head = '<html><head lang=en><meta charset="utf-8"><title>Not shown</title><!-- <p>no --><script>x("<p>no</p>")</script>\n<link rel=icon href=i>'
    assert warc.page_text(f"{head}{end}<p>Shown</p><header>Also</header>") == "Shown\nAlso"


@pytest.mark.parametrize("changed, found", [((), (400, 430, 30)), ((7,), (400, 430, 29)), ((3, 14, 25), (404, 425, 20))])
def test_benchmark_items_are_found_with_changed_words(spark, changed, found):
    item = [f"w{i}" for i in range(30)]
    leak = " ".join("other" if i in changed else w for i, w in enumerate(item))
    plain = " ".join(f"v{i}" for i in range(400))
    docs = one(spark, [(1, f"{plain} {leak} {plain}"), (2, plain), (3, None), (4, ""), (5, " ".join(item[:11]))])
    items = one(spark, [(8, " ".join(item)), (9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_overlaps(docs, items).collect()] == [(1, 8, *found)]
    assert decontaminate.find_overlaps(docs.limit(0), items).count() == decontaminate.find_overlaps(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("size", [5, 7, 8, 11, 12])
def test_short_benchmark_items_are_found_inside_documents(spark, size):
    item = [f"q{i}" for i in range(size)]
    own = [f"w{i}" for i in range(40)]
    docs = one(spark, [(1, " ".join(own + item + own)), (2, " ".join(item)), (3, " ".join(own + item[:-1] + own)), (4, None), (5, "")])
    found = decontaminate.find_overlaps(docs, one(spark, [(8, " ".join(item)), (9, "")], "item_id long, text string"))
    want = {(2, 8, 0, size, size)} | ({(1, 8, 40, 40 + size, size)} if size >= decontaminate.SHORT else set())
    assert {tuple(r) for r in found.collect()} == want
