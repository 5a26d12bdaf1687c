"""Repeated lines against a line-by-line reading in order."""

from __future__ import annotations

import re

import numpy as np
import pytest

from gridlens.llm import line_dedup


def _words(line):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in line))


def _near(a, b):
    if a == b:
        return 0
    if min(len(a), len(b)) < line_dedup.MIN_WORDS or abs(len(a) - len(b)) > 1:
        return None
    cuts = [{(i, *x[:i], *x[i + 1:]) for i in range(len(x))} for x in (a, b)]
    if len(a) == len(b):
        return 1 if cuts[0] & cuts[1] else None
    short, long = sorted((a, b), key=len)
    return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else None


def _expected(texts):
    """Each line goes if an earlier one that stays is near: {(doc, line): edits}."""
    stay, gone = [], {}
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = _words(line)
            edits = [e for e in (_near(words, s) for s in stay) if e is not None] if words else []
            if edits:
                gone[doc, number] = min(edits)
            elif words:
                stay.append(words)
    return gone


@pytest.mark.parametrize("bits", [line_dedup.FILTER_BITS, line_dedup.SEGMENT_BITS])
def test_every_line_that_goes_has_a_near_one_that_stays(spark, monkeypatch, bits):
    """Made-up lines: chains in which each is one word from the next, templates, short and odd lines."""
    monkeypatch.setattr(line_dedup, "FILTER_BITS", bits)
    random = np.random.default_rng(8)
    lines = ["a b c d e f", "a b c d e g", "a b c d h g", "a b c k h g", "one two three four", "one two three four", "ONE two\tthree  four",
             "one two three", "x y b c d e f", "x y b c d e", "", " ", "É b c d e", "é b c d e", "w " * 3000]
    lines += [" ".join(random.choice(list("abc"), 6)) for _ in range(150)]
    lines += [f"item number {i} of the list" for i in range(40)]
    random.shuffle(lines)
    texts = ["\n".join(lines[i:i + 7]) for i in range(0, len(lines), 7)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = line_dedup.repeated_lines(docs).collect()
    expected = _expected(texts)
    assert {(r.doc_id, r.line_no): r.edits for r in rows}.keys() == expected.keys() and len(rows) == len(expected)
    at = {(d, n): _words(line) for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n"))}
    for r in rows:
        kept = (r.keep_doc_id, r.keep_line_no)
        assert kept not in expected and kept < (r.doc_id, r.line_no)
        assert _near(at[r.doc_id, r.line_no], at[kept]) is not None


def test_clashing_columns_and_ids_that_repeat(spark):
    rows = [(1, "same line", "x", 1), (1, "same line", "y", 2), (None, "same line", "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, _gone int")
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns and sorted(r._gone for r in left.collect()) == [1, 2, 3]
