"""Personal data against plain regular expressions, digests and counts included."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from gridlens.llm import private_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up identifiers, valid and not, some touching each other.
TEXTS = ["a@b.org and a@b, 4111 1111 1111 1111; 4111111111111112", "10.0.0.1 300.1.1.1 1.2.3.4.5 +1 (555) 010-7777, +12",
         "é a.b%c@x-y.co.uk..z 4111-1111-1111-1111 5500 0000 0000 0004", None, "", "no data here", "+49 30 12345678 x@y.z",
         "5" * 4000, " ".join(f"u{i}@host.org 10.0.{i % 256}.1" for i in range(700))]


def _luhn(digits):
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
            "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_counts_digest_and_spans(spark, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in private_data.private_data_of_documents(spark, scratch).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        found = sorted((m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(BASE.items())
                       for m in re.finditer(pattern, text or "") if _accepted(kind, m[0]))
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in found]
        row = rows[i]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(
            sum(f[3] == kind for f in found) for kind in BASE), text
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))


@pytest.mark.parametrize("size", [1, 255, 256, 257, 1000])
def test_running_sums(spark, size):
    row = spark.range(1).select(private_data.running_sums(F.expr(f"transform(sequence(1, {size}), x -> cast(x as int))"))).first()
    assert row[0][:size] == [i * (i + 1) // 2 for i in range(size)]


def test_found_identifiers_make_new_patterns(spark):
    """Made-up numbers: those after 'call me' are known by context, and alone vouch for 'reach me'."""
    seeds = [f"you can call me +1 (555) 010-{1000 + i} or not" for i in range(40)]
    first = [f"you can call me 555-010-{2000 + i} some time" for i in range(8)]
    second = [f"please do reach 555-010-{2000 + i} any time" for i in range(8)] + ["please do reach 555-010-7777 any time"]
    docs = spark.createDataFrame(list(enumerate(seeds + first + second)), "doc_id long, text string")
    spans = {r.doc_id: len(r.spans) for r in private_data.private_spans(docs).collect()}
    assert set(spans.values()) == {1}


def test_time_grows_with_the_text(spark):
    def seconds(numbers):
        docs = spark.createDataFrame([(1, " ".join(str(10 ** 6 + i) for i in range(numbers)))], "doc_id long, text string")
        began = time.monotonic()
        docs.select(private_data.known_marks(F.col("text"))).collect()
        return time.monotonic() - began

    seconds(100)
    assert seconds(80_000) < 20
