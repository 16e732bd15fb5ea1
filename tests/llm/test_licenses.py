"""Licence notices against a plain search for their words."""

from __future__ import annotations

import random
import re

from valora.llm.licenses import NOTICES, license_notices


def test_notices_equal_those_of_a_plain_search(spark):
    rng, names = random.Random(6), list(NOTICES)
    texts = [None, "", "license", "Under the MIT\nlicense", "under the MIT", "under the GNU General Public License", "Apache " * 500]
    for _ in range(300):
        words = [rng.choice(("under", "the", "license", "licensed", "by", "foo", "4", "public")) for _ in range(rng.randrange(120))]
        for name in rng.sample(names, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = [rng.choice((str.upper, str.lower))(rng.choice(NOTICES[name]).replace(" ", rng.choice((" ", "\n", " - "))))]
        texts.append(" ".join(words))
    words_of = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    plain = lambda t: " " + " ".join(words_of(t)) + " "
    expected = {(i, n) for i, t in enumerate(texts) for n, notices in NOTICES.items() if any(plain(notice) in plain(t) for notice in notices)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, step int").repartition(4)
    got = license_notices(docs)
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.license) for r in got.collect()} == expected
    assert license_notices(docs.limit(0)).count() == 0


def test_headers_tags_and_licence_texts_are_found(spark):
    texts = {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
            of this software and associated documentation files (the "Software"), to deal
            in the Software without restriction, including without limitation the rights
            to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
            copies of the Software, and to permit persons to whom the Software is
            furnished to do so, subject to the following conditions:""",
        "GPL-3.0": """# it under the terms of the GNU General Public License as published by
            # the Free Software Foundation, either version 3 of the License, or""",
        "LGPL-3.0": "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not",
        "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0",
    }
    docs = spark.createDataFrame([(name, f"{'word ' * 70}{text} {'more ' * 90}") for name, text in texts.items()], "doc_id string, text string")
    assert sorted((r.id, r.license) for r in license_notices(docs).collect()) == sorted((name, name) for name in texts)
