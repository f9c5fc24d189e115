"""Licence notices, revisits, fingerprints and shard placement on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricetrail.llm import licenses, placement, revisits, sketches


def test_notices_are_found_and_ordinary_text_is_not(spark, odd_docs):
    model = licenses.train([f"An ordinary paragraph about the weather in place {i} and what people say of it" for i in range(300)])
    rows = [
        (101, "Some text.\nReleased under the MIT License.\nMore text."),
        (102, "The ship was released under the bridge."),
        (103, "This work is licensed under the GNU General Public License, version 3."),
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.paragraph, r.family) for r in licenses.license_notices(docs, model).filter("confirmed").collect()}
    assert found == {(101, 1, "mit"), (103, 0, "gpl")}


def test_wrapped_notices_are_found(spark):
    model = licenses.train([f"An ordinary paragraph about the weather in place {i} and what people say of it" for i in range(300)])
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    rows = [(1, f"A title\n\n{mit}"), (2, gpl), (3, f"{bsd}\n *\n * Released under the MIT License.\n{gpl}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licenses.license_notices(docs, model).filter("confirmed").collect())
    assert found == [(1, 2, "mit"), (2, 0, "gpl"), (3, 0, "bsd"), (3, 4, "mit"), (3, 5, "gpl")]


def test_related_licences_are_told_apart(spark):
    model = licenses.train([f"An ordinary paragraph about the weather in place {i} and what people say of it" for i in range(300)])
    rows = [(f"{family} {i}", notice) for family, notices in licenses.NOTICES.items() for i, notice in enumerate(notices)]
    unlisted = [
        "Licensed under CC BY-ND 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-\nNoDerivatives 4.0 International License.",
        "This work is licensed under the GNU Free Documentation License, version 1.3.",
        "Licensed under the Apache License, Version 1.1.",
        "Released under the Artistic License.",
    ]
    docs = spark.createDataFrame(rows + [(text, text) for text in unlisted], "doc_id string, text string")
    found = {r.doc_id: r.family for r in licenses.license_notices(docs, model).filter("confirmed").collect()}
    assert found == {name: name.split(" ")[0] for name, _ in rows}


def test_notices_in_very_long_texts_are_found(spark):
    """Made-up texts: short lines without end, and a notice on every line."""
    model = licenses.train([f"An ordinary paragraph about the weather in place {i} and what people say of it" for i in range(300)])
    short = ["word", "of", "the", "", "software"] * 20_000
    short[50_000:50_002] = ["Released under the", "MIT License."]
    rows = [(1, "\n".join(short)), (2, "\n".join(["Released under the MIT License."] * 2000)), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.license_notices(docs, model).filter("confirmed").select("doc_id", "paragraph", "family").collect()
    assert sorted(map(tuple, found)) == [(1, 50_000, "mit"), *((2, i, "mit") for i in range(2000))]


def test_no_documents_have_no_notices(no_docs):
    assert licenses.ordinary_paragraphs(no_docs) == []
    assert licenses.license_notices(no_docs, licenses.train([])).count() == 0


def test_ordinary_text_comes_from_anywhere(spark):
    docs = spark.createDataFrame([(i, "a" * 5000 + "b" * 5000) for i in range(50)] + [(99, "short")], "doc_id long, text string")
    sample = licenses.ordinary_paragraphs(docs, length=100)
    assert sorted(map(len, sample)) == [5] + [100] * 50
    assert {p[0] for p in sample} == {"a", "b", "s"}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://www.A.example/x", "2024-01-01 10:00:00", 200, {"ETag": "a", "Content-Type": "t"}),
        (2, "https://a.example/x#top", "2024-01-03 10:00:00", 200, {"ETag": "b"}),
        (3, "https://a.example/x", "2024-01-02 10:00:00", 304, {"etag": "a", "Date": "d", "Content-Type": "no"}),
        (4, "https://a.example/x?utm_source=f", "2024-01-03 11:00:00", 304, {"ETag": "a"}),
        (5, "https://a.example/x", "2023-12-31 10:00:00", 304, None),
        (6, "https://a.example/x", "2024-01-05 10:00:00", 304, None),
        (7, None, None, 304, {"ETag": "a"}),
    ]
    kind = "record_id long, url string, captured_at string, status int, headers map<string,string>"
    records = spark.createDataFrame(rows, kind).withColumn("captured_at", F.to_timestamp("captured_at"))
    found = {r.record_id: r for r in revisits.resolved_revisits(records).collect()}
    assert {k: (r.refers_to, r.verdict) for k, r in found.items()} == {
        3: (1, "confirmed"),
        4: (None, "changed"),
        5: (None, "no response"),
        6: (2, "unchecked"),
        7: (None, "no response"),
    }
    assert found[3].headers == {"etag": "a", "date": "d", "content-type": "t"}


def test_fingerprints_tell_copies_edits_and_others_apart(spark):
    words = [f"word{i}" for i in range(3000)]
    text, part = " ".join(words), " ".join(words[:600])
    rows = [(1, text, text, 2), (2, part, "", 1), (3, None, "a b", 2), (4, "a b", "a b", 9)]
    found = {r.doc_id: r for r in sketches.fingerprinted(spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long")).collect()}
    assert found[1].fingerprint == found[1].edited_fingerprint and found[1].near_edited == 1
    assert found[1].near_next > 0.9 and found[2].near_next > 0.9
    assert found[3].fingerprint == "" and found[3].near_edited == 0 and found[3].near_next == 0
    assert found[4].near_edited == 1 and found[4].near_next == 0


def test_one_more_shard_takes_rows_only_into_itself(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text").union(spark.range(100, 3100).select("id", F.lit("t")))
    tree = placement.uniform_tree(40)
    found = placement.placed_documents(docs, tree, placement.with_region(tree, "new", {40: 1.0})).collect()
    assert len(found) == docs.count()
    assert {r.grown_shard for r in found if r.grown_shard != r.shard} == {40}
    for shard in range(40):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 30
