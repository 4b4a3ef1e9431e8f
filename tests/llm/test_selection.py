"""Toxicity, source mixes, benchmark copies, licenses and web archives on small made-up inputs."""

from __future__ import annotations

import gzip
import io
import json
import random
import time
import zipfile
import zlib

from starmetrics.llm import decontamination, jobs, license_texts, licenses, mixing, toxicity, zip_archives
from starmetrics.session import scratch_path

WORDS = [f"word{k}" for k in range(400)]


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def test_toxicity_ranks_held_out_documents(spark):
    # Made-up insults stand for toxic language.
    rows = [(k, prose(k, 60) + (" you grubnik fool" if k % 4 == 0 else ""), "x") for k in range(400)] + [(900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity_note string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, labels).collect()
    held = [r for r in scored if r["doc_id"] < 400 and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    right = sum((r["toxicity"] >= toxicity.CUTOFF) == (r["doc_id"] % 4 == 0) for r in held)
    assert right >= 0.95 * len(held) and all(0 <= r["toxicity"] <= 1 for r in scored)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 280 <= kept.count() <= 320
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == len(rows)


def test_targets_are_capped_and_shared_again():
    got = mixing.source_targets({"a": 10, "b": 100, None: 90}, mixing.cycled_weights(["a", "b", None], (5, 1, 1)), 200)
    assert got == {"a": 30.0, "b": 85.0, None: 85.0}


def test_flow_meets_overlapping_quotas_and_prefers_fresh_words():
    given = mixing.route([(("a",), 100), (("a", "b"), 100), (("b",), 10)], {"a": 150, "b": 60})
    assert sum(given) == 210 and given[2] == 10 and given[0] <= 110 and given[1] <= 110


def test_sources_apart_from_others_need_no_search():
    """Ten thousand sources, two of which share documents; the quotas are met within seconds."""
    patterns = [((f"s{k}",), 100) for k in range(10_000)] + [(("s0", "s1"), 100)]
    begun = time.monotonic()
    given = mixing.route(patterns, {f"s{k}": 90 + k % 300 for k in range(10_000)})
    assert time.monotonic() - begun < 5
    assert given[2:10_000] == [min(300, 90 + k % 300) for k in range(2, 10_000)]
    assert given[0] + given[1] + given[-1] == 181


def test_no_document_is_lost_for_the_name_of_its_source(spark, tmp_path):
    names = ["plain", "tab\t", "\x0b\x1f", 'quote "', "back\\slash", "é/", None, "", "<&>", "\u2028"]
    rows = [(k, prose(k, 30), name) for k, name in enumerate(names)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    mixed = jobs.mixed_documents(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["source_size"]) for r in mixed) == [(k, 30) for k in range(len(names))]


def test_mix_comes_near_its_targets_and_is_repeatable(spark):
    rows = [(k, prose(k, 5 + k % 50), "ab"[k % 2] if k % 9 else None, "x") for k in range(600)] + [(900, None, "a", "x"), (901, "", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mix = mixing.Mix(docs)
    rows = mix.taken().collect()
    for source, target in mix.targets.items():
        taken = sum(r["taken"] for r in rows if mix.members[r["pattern"]] == (source,))
        assert abs(taken - target) <= 10
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.Mix(docs).taken().collect()))
    copies = mix.documents()
    assert copies.columns == docs.columns
    assert copies.count() == sum(r["taken"] // r["size"] for r in rows if r["size"])
    assert mixing.Mix(docs.limit(0)).documents().count() == 0


def test_edited_copies_of_items_are_found_and_clean_texts_left(spark):
    items = [(k, prose(1000 + k, 30)) for k in range(5)] + [(8, None), (9, "too short")]
    edited = items[1][1].split()
    edited[6::7] = ["changed"] * len(edited[6::7])
    texts = [items[0][1].upper().replace(" ", ", "), f"{prose(1, 50)} {' '.join(edited)} {prose(2, 50)}", prose(3, 200), None, ""]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_copies(docs, benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1)}
    assert got[0, 0]["score"] == 1 and 0.6 < got[1, 1]["score"] < 1 and got[1, 1]["start_word"] == 50
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {2, 3, 4}
    assert decontamination.find_copies(docs, benchmark.limit(0)).count() == 0


def test_no_copy_that_aligns_well_enough_is_missed(spark):
    rng = random.Random(8)
    items = [prose(2000 + k, rng.choice((7, 12, 15, 30, 59))) for k in range(12)]
    texts = [prose(1, 400), " ".join(" ".join(pair) for pair in zip(items[0].split(), prose(2, 99).split(), strict=False))]
    for k in range(240):
        changed = []
        for word in items[k % 12].split():
            roll = rng.random()
            changed += [] if roll < k / 1500 else [f"new{rng.randrange(99)}"] if roll < k / 800 else [word, "more"] if roll > 1 - k / 700 else [word]
        texts.append(f"{prose(k, 40)} {' '.join(changed)} {prose(k + 300, 40)}")
    docs, benchmark = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    best: dict[tuple[int, int], float] = {}
    for r in decontamination.find_copies(docs, benchmark).collect():
        best[r["doc_id"], r["item_id"]] = max(r["score"], best.get((r["doc_id"], r["item_id"]), 0))
    want = {(d, i): found[0] for d, text in enumerate(texts) for i, item in enumerate(items)
            if (found := decontamination.align(text.split(), item.split(), decontamination.MIN_SCORE))}
    assert best == want and 100 < len(want) < 240


def test_licenses_are_told_apart_by_exact_wording(spark):
    texts = ["intro\nLicensed under CC BY 4.0.", "licensed under CC BY-NC 4.0", "Licensed under CC BY 3.0.", "a license to drive", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["line"], r["license"]) for r in licenses.find_licenses(docs).collect()}
    assert got == {(0, 1, "CC-BY-4.0"), (1, 0, "CC-BY-NC-4.0")}


def test_copies_are_found_however_often_they_were_copied(spark):
    long = [f"item{k}" for k in range(15)]
    edited = [w if k not in (3, 6, 9, 12) else "changed" for k, w in enumerate(long)]
    benchmark = spark.createDataFrame([(1, "four words stand here"), (2, " ".join(long))], "item_id long, text string")
    texts = [f"{prose(k, 30)} {('Four words stand here.', ' '.join(edited), '')[k % 3]} {prose(k + 500, 30)}" for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for few in (docs, docs.where("doc_id < 3")):
        got = {(r["doc_id"], r["item_id"], r["score"]) for r in decontamination.find_copies(few, benchmark).collect()}
        assert got == {(k, k % 3 + 1, (1.0, 0.6)[k % 3]) for k in range(few.count()) if k % 3 < 2}


def found_licenses(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted((r["doc_id"], r["line"], r["license"]) for r in licenses.find_licenses(docs, **options).collect())


def test_licenses_are_found_within_long_lines(spark):
    notices = {"Apache-2.0": "Licensed under the Apache License, Version 2.0.", "MIT": "Released under the MIT License.",
               "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0."}
    texts = [f"{prose(k, 2500)} {notice} {prose(k + 9, 2500)}" for k, notice in enumerate(notices.values())]
    assert found_licenses(spark, texts) == [(k, 0, name) for k, name in enumerate(notices)]
    both = "Licensed under either of the MIT License or the Apache License, Version 2.0, at your option."
    assert found_licenses(spark, [both, " ".join([*notices.values()] * 2)]) == sorted(
        [(0, 0, "Apache-2.0"), (0, 0, "MIT")] + [(1, 0, name) for name in notices] * 2)


def test_licenses_are_found_across_lines_and_in_other_words(spark):
    header = ["# This program is free software: you can redistribute it and/or modify", "# it under the terms of the GNU {} as published by",
              "# the Free Software Foundation, either version 3 of the License, or", "# (at your option) any later version."]
    mit, bsd = license_texts.TEMPLATES["MIT"][1], license_texts.TEMPLATES["BSD-3-Clause"][1]
    texts = ["x\n" + "\n".join(header).format("General Public License"), "\n".join(header).format("Lesser General Public License"),
             "MIT License\n\nCopyright (c) A. Nyone\n" + mit, bsd.replace("COPYRIGHT HOLDER ", "REGENTS "), "Licensed under the\nMIT License",
             "/* SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR MIT */", "Licensed under the Educational Community License, Version 2.0"]
    assert found_licenses(spark, texts) == [(0, 1, "GPL-3.0"), (1, 0, "LGPL-3.0"), (2, 4, "MIT"), (3, 1, "BSD-3-Clause"), (4, 0, "MIT"),
                                            (5, 0, "GPL-2.0-only"), (5, 0, "MIT")]
    own = {"House": "All rights reserved.\nAsk the house before copying."}
    assert found_licenses(spark, ["a\nAll rights reserved.\nAsk the house\nbefore copying."], templates=own) == [(0, 1, "House")]


def test_packages_give_back_every_page(spark):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/ c", None), (4, "u", ""), (5, "u", "x\r\n\r\ny" * 500)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = zip_archives.write_packages(table, scratch_path(spark, "packages"), package_bytes=300)
    got = {int(r["record_id"][10:-1]): r for r in zip_archives.read_packages(spark, written, range_bytes=100).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(payload), zip_archives.digest(payload))
        assert got[page]["payload"] == (b"" if page in (1, 3) else payload)
    assert {k: r["refers_to"] for k, r in got.items() if r["refers_to"]} == {1: "<urn:page:2>", 3: "<urn:page:4>"}


def test_directories_in_zip64_form_are_read():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for k in range(66_000):  # more than the plain form can count
            package.writestr(f"m{k}", b"")
        package.writestr("last", b"payload")
        package.comment = b"a comment"
    last = zip_archives.members(file)[-1]
    start = zip_archives.data_start(file, last)
    assert (last.name, file.getvalue()[start : start + last.size]) == ("last", b"payload")


def test_packages_of_other_writers(spark, tmp_path):
    def made(kind, name, head, body, http=b"HTTP/1.1 200 OK\r\n\r\n"):
        block = http + body
        return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    web = "Content-Type: application/http; msgtype=response"
    one = [gzip.compress(made("warcinfo", "i", [], b"software: x", b"")), gzip.compress(made("response", "a", [web], b"first")),
           gzip.compress(made("revisit", "b", [web, "WARC-Refers-To: <a>"], b""))]
    two = [made("response", "c", [web, "WARC-Target-URI: http://x.test/"], b"second"), made("resource", "d", ["Content-Type: text/plain"], b"a\r\n\r\nb", b"")]

    def line(parts, k, name):
        return "test,x)/ 20240101000000 " + json.dumps({"offset": str(sum(map(len, parts[:k]))), "length": len(parts[k]), "filename": name})

    index = "\n".join(["!meta 0 {}", line(two, 1, "two.warc"), line(one, 2, "one.warc.gz"), line(one, 1, "one.warc.gz"), line(two, 0, "two.warc")])
    path = str(tmp_path / "foreign.wacz")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
        package.writestr("archive/two.warc", b"".join(two))
        package.writestr("archive/one.warc.gz", b"".join(one))
    rows = zip_archives.read_packages(spark, spark.createDataFrame([(path,)], "path string")).collect()
    assert {(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], bytes(r["payload"])) for r in rows} == {
        ("<a>", "response", None, 5, b"first"), ("<b>", "revisit", "<a>", None, b""),
        ("<c>", "response", None, 6, b"second"), ("<d>", "resource", None, 6, b"a\r\n\r\nb")}
    assert zip_archives.url_key("https://News.x.test/A b?q=1") == "test,x,news)/a%20b?q=1"


def test_common_short_notices_are_found(spark):
    notices = {
        "Licensed under the Mozilla Public License 2.0": "MPL-2.0", "License: MIT": "MIT", "Apache License 2.0": "Apache-2.0",
        "Licensed under GPLv3": "GPL-3.0", "The MIT License (MIT)": "MIT", "license: apache-2.0": "Apache-2.0",
        "This project is licensed under the MIT License": "MIT", "Distributed under the GPL v2": "GPL-2.0", "License: BSD-3-Clause": "BSD-3-Clause",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "GPL-3.0", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "published under MIT Press": "", "a driving license from MIT": "", "the Apache people had 2.0 children and no license": "",
    }
    got = found_licenses(spark, [f"{prose(k, 9)}. {text}. {prose(k + 50, 9)}" for k, text in enumerate(notices)])
    assert got == [(k, 0, license) for k, license in enumerate(notices.values()) if license]
