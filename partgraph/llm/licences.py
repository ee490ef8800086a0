"""Licences named or quoted in texts, found through a positional index.

The notices looked for are names of licences, their SPDX tags, and the standard
headers and openings of licence texts. Each has mandatory key phrases at known
positions, and the index maps every word of these phrases to its postings
(notice, positions). Of each text, the licence words are looked up from the
highest inverse document frequency over the whole corpus on, until every notice
that the text can hold at all has been met by ``RARE_WORDS`` of them. Where
these agree on one beginning of the notice, each of its key phrases is verified
word by word. Words left out or put in may move a phrase by ``SLIP`` places.

As all words of all key phrases must be there, the rarest ones lose no notice.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case. Defined results: null and empty texts have no words and no
labels; repeated rows get equal results; columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that name a licence wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# How licences are named in running text.
NAMES = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache-2.0"],
    "mit": ["MIT License", "MIT Licence"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "3-Clause BSD License", "2-Clause BSD License"],
    "isc": ["ISC License"],
    "gpl-2.0": ["GNU General Public License, version 2", "GNU General Public License v2", "GPL v2", "GPLv2", "GPL-2.0"],
    "gpl-3.0": ["GNU General Public License, version 3", "GNU General Public License v3", "GPL v3", "GPLv3", "GPL-3.0"],
    "agpl-3.0": ["GNU Affero General Public License", "AGPL v3", "AGPLv3", "AGPL-3.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "LGPL v3", "LGPLv3", "LGPL-2.1", "LGPL-3.0"],
    "mpl-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "cc0-1.0": ["CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
}
# Tags that tools read, for the licences whose own names above are not unmistakable.
TAGS = {"mit": "MIT", "bsd": "BSD", "isc": "ISC", "unlicense": "Unlicense"}

# Creative Commons licences combine these terms.
TERMS = {"sa": "ShareAlike", "nc": "NonCommercial", "nd": "NoDerivatives"}
COMBINED_TERMS = ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd"))
COMMONS_VERSIONS = ("3.0", "4.0")

# (label, standard header or opening, its mandatory key phrases in their order)
TEXTS = [
    (
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ["Apache License, Version 2.0", "except in compliance with the License"],
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ["Permission is hereby granted, free of charge, to any person obtaining a copy", "to deal in the Software without restriction"],
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        ["Redistribution and use in source and binary forms", "permitted provided that the following conditions are met"],
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ["Permission to use, copy, modify", "distribute this software for any purpose with or without fee is hereby granted"],
    ),
    *(
        (
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
            "your option) any later version.",
            ["GNU General Public License as published by the Free Software Foundation", f"version {version} of the License"],
        )
        for version in (2, 3)
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        ["This Source Code Form is subject to the terms of the Mozilla Public License", "2.0"],
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ["free and unencumbered software released into the public domain"],
    ),
]
# How many of a text's rarest licence words have to agree on where a notice
# begins, and by how many places they and the key phrases may be moved.
RARE_WORDS, SLIP = 3, 5


def words_of(text: str | None) -> list[str]:
    # Lower-casing bytes changes A-Z alone.
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


class Notice(NamedTuple):
    label: str
    words: list[str]
    # (position, words) of each key phrase
    phrases: list[tuple[int, list[str]]]


def starts_of(phrase: list[str], words: list[str], first: int, end: int) -> Iterator[int]:
    """Where a phrase stands that starts from ``first`` on and before ``end``."""
    for start in range(max(first, 0), min(end, len(words) - len(phrase) + 1)):
        if words[start : start + len(phrase)] == phrase:
            yield start


def notice(label: str, text: str, phrases: list[str]) -> Notice:
    words = words_of(text)
    return Notice(label, words, [(next(starts_of(words_of(phrase), words, 0, len(words))), words_of(phrase)) for phrase in phrases])


def all_notices() -> list[Notice]:
    named = [(label, name) for label, names in NAMES.items() for name in names]
    named += [(label, f"SPDX-License-Identifier: {tag}") for label, tag in TAGS.items()]
    for version in COMMONS_VERSIONS:
        for terms in COMBINED_TERMS:
            short = "-".join(("by", *terms))
            named += [(f"cc-{short}-{version}", name) for name in (
                f"CC {short} {version}", f"creativecommons.org/licenses/{short}/{version}",
                f"Creative Commons {'-'.join(('Attribution', *(TERMS[term] for term in terms)))} {version}",
            )]
    return [notice(label, name, [name]) for label, name in named] + [notice(*text) for text in TEXTS]


class NoticeIndex:
    """Postings of the words of all key phrases: word -> {notice: positions}."""

    def __init__(self, idf: dict[str, float]):
        self.notices = all_notices()
        self.postings: dict[str, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for number, own in enumerate(self.notices):
            for at, phrase in own.phrases:
                for offset, word in enumerate(phrase):
                    self.postings[word][number].append(at + offset)
        self.required = [{word for _, phrase in own.phrases for word in phrase} for own in self.notices]
        self.rank = {word: place for place, word in enumerate(sorted(self.postings, key=lambda word: (-idf[word], word)))}

    def lookups(self, present: set[str]) -> dict[int, list[str]]:
        """The rarest words of a text, given all its licence words, that meet
        each notice whose key phrases it can hold."""
        found = {number: [] for number, required in enumerate(self.required) if required <= present}
        left = set(found)
        for word in sorted(present, key=self.rank.__getitem__) if found else ():
            for number in left.intersection(self.postings[word]):
                found[number].append(word)
                if len(found[number]) == min(RARE_WORDS, len(self.required[number])):
                    left.remove(number)
            if not left:
                break
        return found

    def found(self, words: list[str], lookups: dict[int, list[str]], places: dict[str, list[int]]) -> dict[tuple[str, int], float]:
        """(label, place of the first key phrase) of every verified notice, with
        the share of the notice's words that stand there."""
        verified = {}
        for number, rare in lookups.items():
            own = self.notices[number]
            begins, *others = (sorted({place - at for place in places[word] for at in self.postings[word][number]}) for word in rare)
            for begin in begins:
                if not all(self._near(begin, other) for other in others):
                    continue
                # Each phrase may have moved, and so may the word that gave the beginning.
                starts = [list(starts_of(phrase, words, begin + at - SLIP, begin + at + SLIP + 1)) for at, phrase in own.phrases]
                if all(starts):
                    first = starts[0][0]
                    start = max(first - own.phrases[0][0], 0)
                    there = Counter(words[start : start + len(own.words) + SLIP]) & Counter(own.words)
                    share = there.total() / len(own.words)
                    verified[own.label, first] = max(share, verified.get((own.label, first), 0.0))
        return verified

    @staticmethod
    def _near(begin: int, others: list[int]) -> bool:
        at = bisect_left(others, begin - SLIP)
        return at < len(others) and others[at] <= begin + SLIP


def document_frequencies(documents: DataFrame) -> tuple[dict[str, int], int]:
    """In how many documents each licence word occurs, and how many there are.
    The result is as long as the vocabulary of the key phrases, whatever the corpus."""
    wanted = {word for own in all_notices() for _, phrase in own.phrases for word in phrase}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                seen.update(wanted.intersection(words_of(text.as_py())))
                total += 1
        yield pa.RecordBatch.from_pydict({"word": ["", *seen], "n": [total, *seen.values()]})

    rows = documents.select("text").mapInArrow(counted, "word string, n long").groupBy("word").sum("n").collect()
    counts = {row[0]: row[1] for row in rows}
    return {word: counts.get(word, 0) for word in wanted}, counts.get("", 0)


SCANNED = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan_licences(documents: DataFrame) -> DataFrame:
    """For every document the places of licence phrases and the labels of all
    notices found. ``score`` is the share of a notice's words that stand there, of
    the best notice; 1 for a phrase alone, 0 without labels."""
    frequencies, total = document_frequencies(documents)
    idf = {word: log((total + 1) / (count + 1)) for word, count in frequencies.items()}
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(idf)
        starts = {phrase[0] for phrase, _ in phrases}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                distinct = set(words)
                lookups = index.lookups(distinct.intersection(index.rank))
                looked_up = {word for rare in lookups.values() for word in rare} | (starts & distinct)
                places: dict[str, list[int]] = defaultdict(list)
                for place, word in enumerate(words) if looked_up else ():
                    if word in looked_up:
                        places[word].append(place)
                base = sorted(
                    (place, label) for phrase, label in phrases for place in places.get(phrase[0], ())
                    if words[place : place + len(phrase)] == phrase
                )
                notices = index.found(words, lookups, places)
                base_labels = {label for _, label in base}
                labels = base_labels | {label for label, _ in notices}
                score = max(notices.values(), default=1.0 if base else 0.0)
                rows.append((
                    doc_id, len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
                    ",".join(sorted(base_labels)), ",".join(sorted(labels)), score,
                ))
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            columns = list(zip(*rows)) or [()] * len(types)
            names = [field.split()[0] for field in SCANNED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scanned, SCANNED)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
