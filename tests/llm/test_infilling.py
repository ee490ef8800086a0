"""Rearranged documents against plain slicing of strings."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from partgraph.llm.infilling import MARKS, rearrange_documents, restored_text


def expected(doc_id, text, unit, seed=7):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "lines" else list(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, _, form = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    if not text or any(mark in text for mark in MARKS):
        return doc_id, len(units), "plain", None, None, text, text
    one, two = sorted([first % (len(units) + 1), second % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if form % 100 < 50 else "psm", len(prefix), len(middle), output, text


@pytest.mark.parametrize("unit", ["lines", "characters"])
def test_cuts_equal_plain_slicing(spark, documents, unit):
    chosen, parts = random.Random(4), ["a", "é", "中", "😀", "\n", "\n\n", " ", "<P>", "<", "S>", "P>", "<M", "\r"]
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 12))) for _ in range(400)]
    texts += [None, "", "é" * 9999 + "\n" + "x" * 9999, "same", "same"]
    ids = [None if text == "" else number // 2 for number, text in enumerate(texts)]
    done = rearrange_documents(documents(texts, ids), unit).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    assert sorted(map(tuple, done.collect()), key=str) == sorted((expected(*row, unit) for row in zip(ids, texts)), key=str)


def test_share_of_rearranged_texts_and_empty_tables(documents):
    assert {row.form for row in rearrange_documents(documents(["a\nb"] * 50), percent=0).collect()} == {"plain"}
    assert {row.form for row in rearrange_documents(documents(["a\nb"] * 50), suffix_first_percent=0).collect()} == {"psm"}
    assert rearrange_documents(documents(["a"]).limit(0)).count() == 0


def test_marks_that_could_not_be_found_again_are_refused(documents):
    with pytest.raises(ValueError):
        rearrange_documents(documents(["a"]), marks=("<P>", "<P>", "<M>"))
    with pytest.raises(ValueError):
        rearrange_documents(documents(["a"]), unit="words")
