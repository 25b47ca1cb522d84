"""Licence notices are found in damaged and surrounded form, and nothing else is."""

from feedgate.llm.licenses import COVERAGE, NOTICES, grams, license_paragraphs, telling_pairs, texts_with_telling_pairs, train

SCHEMA = "doc_id long, text string, paragraph int, grams string"


def made_up_documents(spark):
    filler = [f"Chapter {k} is about rivers and the people who live by them\nand about version {k} of the map" for k in range(300)]
    notices = [(family, n) for family, ns in NOTICES.items() for n in ns]
    texts = [*filler, *(f"An opening line.\n!! {n.upper()} !! some more words\nThe end." for _, n in notices)]
    texts += [None, "", "My driving license is new and I work for the general public", "word " * 50_000]
    return spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], SCHEMA), notices


def test_notices_are_found_and_other_text_is_not(spark):
    docs, notices = made_up_documents(spark)
    model = train(docs)
    got = license_paragraphs(docs, model).filter("confirmed").collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in got} == {(300 + k, 1, family) for k, (family, _) in enumerate(notices)}
    assert all(0.5 < r["probability"] <= 1 for r in got)


def test_wrapped_notices_are_found_once(spark):
    docs, _ = made_up_documents(spark)
    gpl = """/*
 * Copyright the authors of the map
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    share_alike = "This work is licensed under a Creative Commons Attribution-\nShareAlike 4.0 International License."
    two = "dnl Licensed under CC BY 4.0.\r\ndnl Released under the MIT License.\r\nint main"
    texts = [gpl, bsd, f"{gpl}\n{bsd}", share_alike, two, f"A map\n{bsd}\nA river\n{gpl}"]
    made_up = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = license_paragraphs(made_up.union(made_up.filter("doc_id = 0")), train(docs)).filter("confirmed").collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == [
        (0, 3, "GPL"),
        (0, 3, "GPL"),
        (1, 0, "BSD"),
        (2, 3, "GPL"),
        (2, 8, "BSD"),
        (3, 0, "CC-BY-SA"),
        (4, 0, "CC-BY"),
        (4, 1, "MIT"),
        (5, 1, "BSD"),
        (5, 8, "GPL"),
    ]


def test_screening_leaves_no_prediction_out(spark):
    docs, _ = made_up_documents(spark)
    model = train(docs)
    anchors = set(model.anchors())
    rest = [k for k, g in enumerate(model.vocabulary) if not anchors & set(g.split())]
    lead = (model.weights[rest, 1:] - model.weights[rest, :1]).clip(min=0).sum(axis=0)
    assert (lead + model.bias[1:] < model.bias[0]).all()
    assert grams("CC BY-NC 4.0") == {"cc", "by", "nc", "4", "0", "cc by", "by nc", "nc 4", "4 0"}


def test_only_texts_with_a_telling_word_pair_are_looked_through(spark):
    apart = "The general version of this 2-nd software project,\nreleased or licensed, needs a source and a license of the library"
    holding = ["Sold under CC-BY", "dnl Spread under the Mozilla\ndnl * Public notice", "# GNU\r\n#   General"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([apart, None, "", *holding])], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in texts_with_telling_pairs(docs).collect()) == [3, 4, 5]


def test_no_notice_shares_most_pairs_without_a_telling_one():
    telling = {" ".join(pair) for pair in telling_pairs()}
    for notice in (n for ns in NOTICES.values() for n in ns):
        pairs = {g for g in grams(notice) if " " in g}
        assert len(pairs - telling) < COVERAGE * len(pairs)


def test_empty_table(spark):
    docs, _ = made_up_documents(spark)
    assert license_paragraphs(docs.limit(0), train(docs.limit(0))).count() == 0
