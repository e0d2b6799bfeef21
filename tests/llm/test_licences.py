"""Licence notices with their spans, in made-up and landed texts."""

from marquee.llm.licences import NOTICES, document_licenses, whole_notices, with_licenses


def test_spans_and_changed_notices(spark):
    mit = NOTICES["MIT"][2]
    changed = mit.replace("free of charge, ", "").replace("\"Software\"", "Program")
    docs = ["é ü (x) Released under the  MIT\nlicense. More text", f"..{changed} and so on", None, "",
            "Licensed under CC BY-NC 4.0. " * 3, "under the License", "All rights reserved",
            "word " * 30_000 + "Licensed under the Apache License, Version 2.0", " \n"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)],
                                  "doc_id long, text string, license string")
    got = [x.licenses for x in with_licenses(frame).collect()]
    assert [[f.license for f in x] for x in got] == [
        ["MIT"], ["MIT"], [], [], ["CC-BY-NC-4.0"] * 3, [], ["proprietary"], ["Apache-2.0"], []]
    assert docs[0][got[0][0].from_char:got[0][0].to_char] == "Released under the  MIT\nlicense"
    assert 0.85 <= got[1][0].coverage < 1 and docs[1][got[1][0].from_char:].startswith("Permission")
    assert with_licenses(frame.limit(0)).count() == 0


def test_versions_variants_and_whole_texts(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms "
           "of the GNU {} as published by the Free Software Foundation; either version {} of the "
           "License, or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons {} License."
    cases = [(gnu.format("General Public License", "2"), ["GPL-2.0"]),
             (gnu.format("General Public License", "3"), ["GPL-3.0"]),
             (gnu.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
             (gnu.format("Affero General Public License", "3"), ["AGPL-3.0"]),
             (gnu.format("General Public License", "7"), []),
             (cc.format("Attribution 4.0 International"), ["CC-BY-4.0"]),
             (cc.format("Attribution-NonCommercial 4.0 International"), ["CC-BY-NC-4.0"]),
             (cc.format("Attribution-Share Alike 3.0 Unported"), ["CC-BY-SA-3.0"]),
             (cc.format("Attribution-Sampling 4.0 International"), [])]
    whole = whole_notices()
    cases += [(f"Some words. {t}\nMore words.", [n]) for n, t in whole.items()]
    mit = whole["MIT"].replace("AUTHORS OR COPYRIGHT HOLDERS", "WRITERS")
    cases += [(f"{mit} and {whole['ISC']} and {mit}", ["MIT", "ISC", "MIT"])]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")
    got = with_licenses(frame).orderBy("i").collect()
    for x, (text, want) in zip(got, cases):
        assert [f.license for f in x.licenses] == want, text[:300]
    for x, text in zip(got[9:], whole.values()):
        assert x.licenses[0].to_char - x.licenses[0].from_char > 0.95 * len(text.strip())


def test_every_landed_notice_is_found(spark, data_root):
    lines = {t: name for name, texts in NOTICES.items() for t in texts}
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").collect()
    want = sorted((d.doc_id, lines[x]) for d in docs for x in (d.text or "").split("\n") if x in lines)
    got = sorted((x.doc_id, x.license) for x in document_licenses(spark, f"{data_root}/sf0.1").collect())
    assert got == want and len(want) > 100
