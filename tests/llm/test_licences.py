"""Licence notices against a plain search for their key phrases.

The texts around the notices are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from partgraph.llm import licences


def labels(documents, texts):
    return [row.labels for row in sorted(licences.scan_licences(documents(texts)).collect(), key=lambda row: row.doc_id)]


def test_usual_ways_to_name_a_licence_are_found(documents):
    texts = {
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "gpl,gpl-3.0",
        "Apache License 2.0": "apache-2.0",
        "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "# SPDX-License-Identifier: MIT": "mit",
        "Shared under Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
        "https://creativecommons.org/licenses/by-nc-nd/3.0/": "cc-by-nc-nd-3.0",
        "the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License": "gpl,lgpl",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "isc",
        # A font licence opens like another one, but goes on in its own way.
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use, study, copy": "",
        "the apache tribe had no license in version 2 0": "",
    }
    assert labels(documents, list(texts)) == list(texts.values())


def plain_labels(text):
    """All notices whose key phrases stand about as far apart as they should."""
    words = licences.words_of(text)
    found = {label for phrase, label in licences.PHRASES.items() if f" {phrase} " in f" {' '.join(words)} "}
    for own in licences.all_notices():
        (at, first), *rest = own.phrases
        for start in licences.starts_of(first, words, 0, len(words)):
            moves = [(start + to - at, phrase) for to, phrase in rest]
            if all(list(licences.starts_of(phrase, words, place - licences.SLIP, place + licences.SLIP + 1)) for place, phrase in moves):
                found.add(own.label)
    return ",".join(sorted(found))


def test_labels_agree_with_a_plain_search(documents):
    rng = random.Random(17)
    notices = licences.all_notices()
    vocabulary = sorted({word for own in notices for word in own.words})
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(4)):
            own = rng.choice(notices).words
            words += rng.choices(vocabulary, k=rng.randrange(30)) + own[: rng.choice((len(own), len(own), len(own) // 2))]
        texts.append(" ".join(words))
    got = labels(documents, texts)
    assert got == [plain_labels(text) for text in texts]
    assert len({label for found in got for label in found.split(",")}) > 20


def test_empty_tables_have_no_licences(documents):
    assert licences.scan_licences(documents(["x"]).filter(F.lit(False))).count() == 0
