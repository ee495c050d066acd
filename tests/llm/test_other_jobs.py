"""Embedding links, chat transcripts and licences on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwrangle.llm import chat_format, embedding_links, license_scan
from sparkwrangle.sources.workspace import Workspace


@pytest.mark.parametrize("task", [3000, 150])
def test_embedding_links(spark, monkeypatch, task):
    monkeypatch.setattr(embedding_links, "_TASK", task)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    x = (centres[rng.integers(0, 30, 600)] + rng.standard_normal((600, 16)) * rng.uniform(0, 0.5, (600, 1))).astype(np.float32)
    x[:40] = x[40:80]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(600, dtype=bool)
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [1.0]), (None, [1.0] * 16)]
    short = [(605, [1.0, 2.0, 3.0]), (606, [2.0, 4.0, 6.0]), (607, [1.0, 2.0, 3.0]), (608, [-1.0, 2.0, 3.0])]
    rows = [(i, row.tolist()) for i, row in enumerate(x)] + odd + short
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<float>, key string, component string")
    got = {r.vec_id: r for r in embedding_links.link_embeddings(df, Workspace(spark, "test")).collect()}
    links = np.array([got[i].n_links for i in range(600)])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.99 * near.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(600, 605))
    assert [(got[i].n_links, got[i].component_id) for i in range(605, 609)] == [(2, 605), (2, 605), (2, 605), (0, 608)]
    assert {(r.key, r.component) for r in got.values()} == {("x", "y")}
    assert got[None].component_id is None and not got[None].kept
    assert embedding_links.link_embeddings(df.where("false"), Workspace(spark, "test")).count() == 0


def test_estimates_are_unbiased():
    rng, d = np.random.default_rng(2), 64
    x = rng.standard_normal((400, d))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turned = x @ embedding_links.rotations(d, d, 3)
    factors = np.abs(turned).sum(1) / np.sqrt(d)
    estimate, error = embedding_links.estimates(np.where(turned > 0, 1.0, -1.0), factors, turned)
    miss = estimate - x @ x.T
    assert abs(miss.mean()) < 0.002 and (np.abs(miss) <= error[:, None]).mean() > 0.999


def test_events_fold(spark):
    # The chat turns are made up for this test.
    log = [
        (1, 1, 1, "message", "user", "Hel"), (1, 2, 1, "delta", None, "lo"),
        (1, 3, 2, "message", "assistant", "Yes"), (1, 4, 3, "message", "user", "dropped"),
        (1, 5, 2, "regenerate", None, "N"), (1, 6, 2, "delta", None, "o"),
        (1, 7, 1, "edit", None, "<s>x</s> \\ <m>"), (2, 1, 1, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, event string, role string, text string")
    turns = chat_format.fold_events(events)
    assert sorted(map(tuple, turns.select("conv_id", "turn", "role", "text").collect())) == [(1, 1, "user", "<s>x</s> \\ <m>"), (1, 2, "assistant", "No"), (2, 1, None, "")]
    back = {r.conv_id: r for r in chat_format.read_back(chat_format.render_conversations(turns)).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", "<s>x</s> \\ <m>"), ("assistant", "No")]
    assert (back[1].loss_text, back[2].loss_text) == ("No", "")


def test_licenses(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "Nothing here."), ("a/b/d.txt", "Text.\nLicensed under the Apache License, Version 2.0. More text."),
        ("a/e/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."), ("a/e/f/g.txt", None), ("h.txt", ""), (None, "x"), ("k/notes", "Released under the MIT License."), ("k/z", "plain"),
        ("m/LICENSE-MIT", "Released under the MIT License."), ("m/LICENSE-APACHE", "Licensed under the Apache License, Version 2.0."), ("m/n/x.rs", ""),
    ]
    df = spark.createDataFrame(files, "path string, text string")
    got = license_scan.scan_licenses(df, license_scan.notice_templates(spark))
    assert {r.path: (r.license, r.found_in, r.from_folder) for r in got.collect()} == {
        "a/LICENSE": ("MIT", "text", None), "a/b/c.txt": ("MIT", "folder", "a"), "a/b/d.txt": ("Apache-2.0", "text", None),
        "a/e/LICENSE.txt": ("GPL-3.0", "text", None), "a/e/f/g.txt": ("GPL-3.0", "folder", "a/e"), "h.txt": (None, None, None), None: (None, None, None),
        "k/notes": ("MIT", "text", None), "k/z": (None, None, None),
        "m/LICENSE-MIT": ("MIT", "text", None), "m/LICENSE-APACHE": ("Apache-2.0", "text", None), "m/n/x.rs": ("Apache-2.0, MIT", "folder", "m"),
    }
    assert license_scan.scan_licenses(df.where("false"), license_scan.notice_templates(spark)).select(F.count("*")).first()[0] == 0


def test_standard_headers_and_license_files(spark):
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,"""
    mit = """Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice"""
    files = [
        ("a.py", gnu + "\nimport os"),
        ("b.c", "/*\n" + gnu.replace("#", " *").replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2") + "\n */"),
        ("c.js", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"),
        ("d/LICENSE", mit), ("d/x.py", "import os"),
        ("e/COPYING", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc."), ("e/x.py", "import os"),
        ("f.txt", "The general public may copy the terms.\nThis program is free of charge."),
    ]
    got = license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string"), license_scan.notice_templates(spark)).collect()
    assert all(r.score is None or r.score <= 1 for r in got)
    assert {r.path: r.license for r in got} == {
        "a.py": "GPL-3.0", "b.c": "GPL-2.0", "c.js": "MPL-2.0", "d/LICENSE": "MIT", "d/x.py": "MIT", "e/COPYING": "GPL-3.0", "e/x.py": "GPL-3.0", "f.txt": None,
    }
