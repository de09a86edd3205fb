"""Token shards, page languages and file licences, over small made-up rows with odd cases."""

import glob
import os

import numpy as np
import pytest
import sentencepiece

from riskspark.llm.language_id import page_languages
from riskspark.llm.license_scan import file_licenses
from riskspark.llm.token_shards import SEQUENCE_TOKENS, STRIDE, training_slots, write_token_shards

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000, 4097])
def test_slots_are_a_permutation(count):
    slots = training_slots(np.arange(count), count, key=7)
    assert sorted(slots) == list(range(count))
    assert count < 64 or (slots != np.arange(count)).mean() > 0.9


def test_shards_hold_every_text(spark, tmp_path):
    texts = [None, "", "one two\nthree", "x " * 5000, "é🙂" * 700] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, slot int").repartition(3)
    docs.write.parquet(f"{tmp_path}/docs")
    places = write_token_shards(spark.read.parquet(f"{tmp_path}/docs"), MODEL, f"{tmp_path}/shards").collect()
    (file,) = glob.glob(f"{tmp_path}/shards/shard=0/part-*")
    records = np.fromfile(file, np.uint8).reshape(-1, STRIDE)
    assert (records[:, -1] == ord("\n")).all()
    ids = records[:, :-1].copy().view("<u2")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(places) == len(texts)
    for place in places:
        expected = library.encode(texts[place.doc_id] or "", add_bos=True, add_eos=True)
        assert place.n_tokens == len(expected)
        assert ids[place.record, place.token :][: len(expected)].tolist() == expected[: SEQUENCE_TOKENS - place.token]
    empty = write_token_shards(docs.limit(0), MODEL, f"{tmp_path}/none")
    assert empty.count() == 0


def test_page_language_weighs_all_evidence(spark):
    docs = [("the cat and the dog are here", "en"), ("der hund und die katze sind hier", "de"), (None, "en"), ("x", None)] * 5
    docs = spark.createDataFrame(docs, "text string, lang string")
    pages = [(i, f"https://de.example.org/{i}", f"<p>der hund und die katze {i}</p>") for i in range(20)]
    pages += [(20 + i, f"http://www.example.com/{i}", f'<html lang="en"><script>der die</script>the dog and the cat {i}') for i in range(20)]
    pages += [
        (100, "https://de.example.org/none", "<html><br></html>"),  # the host alone tells
        (101, None, '<HTML class=x lang="en-GB">'),  # the markup alone tells
        (102, "//www.example.com", '<html lang="de">the dog and the cat are here and the dog'),  # the markup is wrong
        (103, None, None),
        (None, "nonsense", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = page_languages(table, docs).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(pages)
    assert all(got[i].lang == ("de" if i < 20 else "en") for i in range(40))
    assert (got[100].lang, got[101].lang, got[102].lang) == ("de", "en", "en")
    assert got[100].text_lang is None and got[103].lang in ("de", "en") and 0 < got[103].probability <= 1
    assert page_languages(table.limit(0), docs).count() == 0
    assert {r.lang for r in page_languages(table, docs.limit(0)).collect()} == {None}


def test_small_languages_and_unspaced_scripts_have_words(spark):
    english = [(" ".join(f"word{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}{chr(97 + i // 676)}" for i in range(k, k + 500)), "en") for k in range(0, 5000, 500)]
    docs = english * 4 + [("mae'r gath yn yr ardd", "cy"), ("今天天气很好,我们去公园散步。", "zh"), ("今日は天気がいいので、公園を散歩します。", "ja"), ("วันนี้อากาศดีมาก", "th")]
    texts = {"en": english[0][0], "cy": "yr ardd yn", "zh": "我们很好", "ja": "散歩がいいので", "th": "อากาศดี"}
    pages = spark.createDataFrame([(i, None, f"<p>{text}</p>") for i, text in enumerate(texts.values())], "page_id long, url string, html string")
    got = {r.page_id: r.text_lang for r in page_languages(pages, spark.createDataFrame(docs, "text string, lang string")).collect()}
    assert got == dict(enumerate(texts))


def test_licenses_come_from_the_text_or_the_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "# Licensed under the Apache License, Version 2.0."
    files = [
        ("a/LICENSE", mit), ("a/x.py", "code\n" + apache), ("a/b/y.py", "code"), ("a/c/COPYING.txt", apache),
        ("a/c/d/z.py", None), ("ab/q.py", ""), ("top.py", "licence of nothing"), (None, mit), (None, None), ("a/b/y.py", "again"),
    ]
    rows = file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert sorted(((r.path or "", r.license, r.inherited_from) for r in rows), key=str) == sorted([
        ("a/LICENSE", "MIT", None), ("a/x.py", "Apache-2.0", None), ("a/b/y.py", "MIT", "a"), ("a/b/y.py", "MIT", "a"),
        ("a/c/COPYING.txt", "Apache-2.0", None), ("a/c/d/z.py", "Apache-2.0", "a/c"), ("ab/q.py", None, None),
        ("top.py", None, None), ("", "MIT", None), ("", None, None),
    ], key=str)
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licenses_are_read_across_line_breaks(spark):
    notice = (
        "# This program is free software; you can redistribute it and/or modify it under the terms of the GNU General\n"
        "Public License as published by the Free Software Foundation; either\nversion {} of the License, or any later version."
    )
    lesser = "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n" + "text " * 50 + "version 3 of the GNU General Public License"
    files = {
        "a/2.c": (notice.format(2), "GPL-2.0"), "a/3.c": (notice.format(3), "GPL-3.0"),
        "b/2.c": ("Under the GNU General Public License\nversion 2", "GPL-2.0"), "b/3.c": ("Under the GNU General Public License\nversion 3", "GPL-3.0"),
        "c/LICENSE": ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n" + "text " * 50, "GPL-2.0"), "c/x.c": ("code", "GPL-2.0"),
        "d/COPYING": (lesser, "LGPL-3.0"), "e.txt": ("MIT released the study under embargo.", None),
        "g.txt": ("Released under the terms of the\nMIT license", "MIT"),
    }
    # Plain lines, so that the words of the licences are as rare as in real folders.
    rows = [(path, text) for path, (text, _) in files.items()] + [("f.txt", "the code under general use\n" * 2000)]
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: name for path, (_, name) in files.items()} | {"f.txt": None}


def test_licenses_are_found_in_long_lines_and_identifiers(spark):
    files = {f"{n}.js": ("Licensed under the Apache License, Version 2.0. " + " ".join(f"w{i}" for i in range(n)), "Apache-2.0") for n in (400, 3000, 30_000)}
    files["end.js"] = (" ".join(f"w{i}" for i in range(30_000)) + " released under the MIT license", "MIT")
    names = ["MIT", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "Apache-2.0", "BSD-3-Clause", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "Unlicense"]
    files |= {f"by-{name}.c": (f"/* SPDX-License-Identifier: {name} */\nint x;", name) for name in names}
    files |= {"later.c": ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), "other.c": ("// SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"), "none.c": ("// SPDX-License-Identifier: Zlib", None)}
    rows = [(path, text) for path, (text, _) in files.items()]
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: name for path, (_, name) in files.items()}


def test_relatives_of_a_license_are_told_apart(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} General Public License as published by\n"
        "the Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    )
    bsd = (
        "Copyright (c) 2020, Some Body\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
        "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce it.\n"
    )
    clause = "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software without permission."
    isc = "ISC License\n\nCopyright (c) 2020 Some Body\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that"
    files = {
        "a.c": (header.format("Affero", "3"), "AGPL-3.0"), "b.c": (header.format("Lesser", "2.1"), "LGPL-2.1"), "c.c": (header.format("", "3"), "GPL-3.0"),
        "d/LICENSE": ("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n" + "text " * 50, "AGPL-3.0"),
        "e/LICENSE": (bsd, "BSD-2-Clause"), "f/LICENSE": (bsd + clause, "BSD-3-Clause"), "g/LICENSE": (isc, "ISC"), "h.c": (isc[50:], "ISC"),
        "i.md": ("Licensed under CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0"), "j.md": ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        "k.md": ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
        "l.md": ("This is not released under the MIT License.", None), "n.md": ("This notice may not be removed. Released under the MIT License.", "MIT"), "m.md": ("It was not ever released under the MIT license", None),
    }
    rows = [(path, text) for path, (text, _) in files.items()] + [("plain.txt", "line\n" * 2000)]
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path: got[path] for path in files} == {path: name for path, (_, name) in files.items()}
