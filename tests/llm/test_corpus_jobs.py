"""Corpus jobs against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from gridlens.llm import encoding, exact_dedup, key_filters, line_dedup, neighbours
from gridlens.llm import packing, private_data, sharding, toxicity
from gridlens.llm.chat import chat_examples, conversation_digests, read_turns
from gridlens.llm.fuzzy_lexicon import FuzzyLexicon
from gridlens.llm.word_pieces import WordTable

WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS * 4)
# Made-up texts: copies, near copies, white space only, null, empty, a long word, markup.
TEXTS = [LONG, LONG, LONG.replace(" ", "\n "), LONG.replace("w7 ", "other ", 1), "short one", "short  one", "", None,
         " ", "x" * 5000, "<|endoftext|> é́ it's 12  34", "a b c d e f", "A b c d e f"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "recipe", i % 3) for i, t in enumerate(TEXTS)] + [(None, "short one", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, recipe string, kept int")


def test_exact_duplicates(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    rows = exact_dedup.duplicate_groups(docs).collect()
    expected = {i: (min(x for x in g if x is not None), len(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == expected
    assert sum(r.kept for r in rows) == len(groups)
    twice = docs.unionByName(docs)
    left = exact_dedup.drop_exact_duplicates(twice)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_weak_chunk_identifiers_are_noticed(docs):
    from pyspark.sql import functions as F

    with pytest.raises(RuntimeError, match="different contents"):
        exact_dedup.verified_seed(docs, lambda chunk, seed: F.lit(seed))


def test_filter_of_few_keys_is_small(spark):
    wanted = [7 ** k * (-1) ** k for k in range(20)]
    bits = key_filters.filter_of(spark.createDataFrame([(k,) for k in wanted], "key long"))
    assert key_filters.passes(bits, np.array(wanted)).all()
    assert not key_filters.passes(bits, np.arange(10**9, 10**9 + 1_000)).all()
    assert bits.nbytes <= 10_000  # a filter for any number of keys takes 16 MB


def test_private_data(spark):
    # Made-up identifiers: a known one of each kind, bad ones, and one only its context gives away.
    known = [f"please call my phone +1 (555) 010-{1000 + i} today" for i in range(30)]
    texts = [*known, "please call my phone 555-010-7777 today", "é a@b.org, 10.0.0.1, 4111 1111 1111 1111, 999.1.1.1",
             "4111 1111 1111 1112", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.start, private_data.KINDS[s.kind], s.end) for s in r.spans]
             for r in private_data.private_spans(rows).collect()}
    assert spans[31] == [(2, "email", 9), (11, "ip", 19), (21, "card", 40)]
    assert spans[30] == [(21, "phone", 33)]
    assert spans[32] == spans[33] == spans[34] == []
    masked = {r.doc_id: r.text for r in private_data.redact_private_data(rows).collect()}
    assert masked[31] == "é <email>, <ip>, <card>, 999.1.1.1" and masked[33] is None


def test_encoding_and_packing_match_the_library(docs):
    from tokenizers import Tokenizer

    for name in (encoding.WORD_TOKENIZER, packing.TOKENIZER):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = Tokenizer.from_file(path)
        for r in encoding.decode_documents(encoding.encode_documents(docs.where("doc_id >= 0"), path), path).collect():
            assert r.ids == library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
            assert r.text == library.decode(r.ids, skip_special_tokens=False)
    pieces = packing.pack_documents(docs, path).collect()
    held = {}
    for p in pieces:
        held.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in held.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == list(ends[:-1]) and ends[-1] <= packing.LENGTH
    assert sum(p.length for p in pieces) > 2 * packing.LENGTH and len(held) == 4  # no two of the longest fit


def test_word_table_encodes_like_the_library():
    from tokenizers import Tokenizer

    # Made-up texts: random runs of characters on which tokenizer rules differ.
    parts = ["a", "Don't", "'s", "é", "e\u0301", ".", ",", "...", "!'s", "(", ")", "#", "&&&", "=\u0338", "12", " ", "  ", "\n",
             "\t", "<|endoftext|>", "<|startoftext|>", "|", "\u00a0", "ß.", "中", "$"]
    picks = np.random.default_rng(8).integers(0, len(parts), (3000, 12))
    texts = ["".join(parts[i] for i in row) for row in picks]
    for name in (encoding.WORD_TOKENIZER, packing.TOKENIZER):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        ids, bounds = WordTable(path).encode(pa.array(texts))
        expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        wrong = [t for t, a, b, e in zip(texts, bounds, bounds[1:], expected) if ids[a:b].tolist() != e.ids]
        assert not wrong


def test_word_table_asks_for_few_words_at_a_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    table = WordTable(path)
    asked = []

    class Recorded:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, words, **options):
            asked.append(len(words))
            return self.tokenizer.encode_batch_fast(words, **options)

    whole = table.tokenizer
    table.tokenizer = Recorded(whole)
    text = " ".join(f"word{i}" for i in range(10_000))
    ids, bounds = table.encode(pa.array([text, None, text]))
    expected = whole.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == expected * 2 and bounds.tolist() == [0, len(expected), len(expected), 2 * len(expected)]
    assert sum(asked) >= 10_000 and max(asked) <= 5_000


def test_toxicity_learns_words_stems_and_misspellings(spark):
    # Made-up labels: "nastyword" and words that begin with "grumb" mark toxic texts.
    texts = [f"plain talk number{i} and more" for i in range(80)]
    texts += [f"you nastyword person{i}" for i in range(20)] + [f"so grumb{chr(97 + i)}x again{i}" for i in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 80)) for i in range(120)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(rows, labels)
    new = ["what a nastywrd", "grumbling", "plain talk", None, "", "nastyword nastyword"]
    asked = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(asked, model, ["doc_id"]).collect()}
    assert [scores[i] >= 0.5 for i in range(6)] == [True, True, False, False, False, True]


def test_fuzzy_lexicon_counts_edits():
    lexicon = FuzzyLexicon(["stupid", "disgusting"], ["vequ"])
    assert lexicon.match("stupid") == ("stupid", 0) and lexicon.match("stuppid") == ("stupid", 1)
    assert lexicon.match("disgsting") == ("disgusting", 1) and lexicon.match("dsgustin") == ("disgusting", 2)
    assert lexicon.match("vequal") == ("vequ", 0) and lexicon.match("stop") is None and lexicon.match("") is None


def test_chat_examples_come_back_as_they_were(spark):
    # Made-up turns that hold the format's own markers.
    hard = "\\### assistant: </turn>\n<\\/turn> ### user: "
    turns = [(1, 0, "user", hard), (1, 1, "assistant", hard), (1, 2, "assistant", None), (1, 3, "a b: c", "x"),
             (2, 0, "user", ""), (None, 0, None, "y")]
    examples = chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id or 0, r.turns) for r in examples.collect()) == [(0, 1), (1, 2), (1, 3), (1, 4), (2, 1)]
    last = examples.where("conv_id = 1 and turns = 4").select(read_turns(examples["text"]).alias("t")).first().t
    assert [tuple(t) for t in last] == [(r, t or "") for c, _, r, t in turns if c == 1]
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(examples).collect()}
    assert digests == {1: (4, len(hard)), 2: (1, 0), None: (1, 0)}


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((600, 16)).round(2)
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, ids in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(ids & set(np.lexsort((np.arange(600), -scores))[:10].tolist()))
    assert len(found) == 30 and hits >= 0.9 * 300


def test_repeated_lines(spark):
    texts = ["one two three four five six\nhi\nhi", "one two three four five six\none two four five six",
             "one two three four FIVE seven\nquite another line of words", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = sorted(map(tuple, line_dedup.repeated_lines(rows).collect()))
    assert gone == [(0, 2, 0, 1, 0), (1, 0, 0, 0, 0), (1, 1, 0, 0, 1), (2, 0, 0, 0, 1)]
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert kept == {0: "one two three four five six\nhi", 1: "", 2: "quite another line of words", 3: None, 4: ""}


def test_curve_shards(spark):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    walk = cells[np.argsort(sharding.hilbert_index(cells, 3))]
    assert np.abs(np.diff(walk, axis=0)).sum(1).max() == 1
    rows = spark.range(1003).selectExpr("id", "id % 7 as a", "if(id % 3 = 0, null, 'hot') as b")
    slots = {}
    for r in sharding.curve_shards(rows, ["a", "b"], ties=["id"]).collect():
        slots.setdefault(r._shard, []).append(r._slot)
    assert sorted(slots) == list(range(16)) and {len(s) for s in slots.values()} == {62, 63}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
