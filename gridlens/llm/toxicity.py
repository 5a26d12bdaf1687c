"""Toxicity of documents from abusive terms, misspelled ones included, and how they are used.

A lexicon is learned from labelled documents: whole words and word stems that toxic
documents hold and others hardly ever do, chosen so that each explains documents which the
ones before it leave open.  Every distinct word of a text is run through Levenshtein
automata over that lexicon.  The words around a hit then tell abuse from quotation: the
sign in the window that speaks most against abuse decides what the hit counts.

A hit weighs as much as its entry is commoner in toxic documents.  The score is a logistic
function of the weights' sum and the text's length.  Null and empty texts are scored as texts
without hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.fuzzy_lexicon import FuzzyLexicon
from gridlens.llm.word_pieces import cut_pieces, small_batches

# So many labelled documents of each class are read to fit the model.
SAMPLE_ROWS = 3_000
MIN_STEM, MAX_STEM = 4, 12
MIN_PRECISION = 0.5
WHOLE_WORD = 0.9  # of the documents that an entry explains, for the entry to be one word
MIN_DOCS = 3
MOST_REPEATS = 5  # of one entry in a text that count
WINDOW = 4
QUOTES = "\"'‘’“”«»„‟`"
EDGES = QUOTES + ".,;:!?()[]{}<>*_~-|#%&$…"


@dataclass
class ToxicityModel:
    """``weights`` by (entry, edits), ``signs`` in a window and the share they leave, and the curve."""

    terms: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    weights: dict[tuple[str, int], float] = field(default_factory=dict)
    signs: dict[str, float] = field(default_factory=dict)
    curve: np.ndarray = field(default_factory=lambda: np.array([-4.0, 1.0, 0.0]))

    def features(self, hits: list[tuple[str, int, list[str]]], words: int) -> tuple[float, float, float]:
        total: dict[str, list[float]] = defaultdict(list)
        for entry, edits, signs in hits:
            left = min((self.signs[s] for s in signs if s in self.signs), default=1.0)
            total[entry].append(self.weights[entry, edits] * left)
        return 1.0, sum(sum(sorted(w)[-MOST_REPEATS:]) for w in total.values()), float(np.log1p(words))


def _plain(piece: str) -> str:
    return piece.strip().strip(EDGES).lower()


class _Finder:
    """Hits of a lexicon in whole texts; every distinct word is matched once per batch."""

    def __init__(self, terms: list[str], stems: list[str]):
        self.lexicon = FuzzyLexicon(terms, stems)

    def hits(self, texts: pa.Array) -> Iterator[tuple[list[tuple[str, int, list[str]]], int]]:
        """For every text its number of words and its hits: entry, edits, signs in the window."""
        pieces, bounds = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        matches = [self.lexicon.match(_plain(w)) for w in coded.dictionary.to_pylist()]
        is_hit = np.fromiter((m is not None for m in matches), bool, len(matches))
        indices = coded.indices.to_numpy() if len(pieces) else np.empty(0, np.int64)
        places = np.flatnonzero(is_hit[indices]) if len(indices) else indices
        cuts = np.searchsorted(places, bounds)
        for doc, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            found = []
            for place in places[a:b]:
                low, high = max(bounds[doc], place - WINDOW), min(bounds[doc + 1], place + WINDOW + 1)
                before, hit = pieces[low:place].to_pylist(), pieces[place].as_py().strip()
                after = pieces[place + 1:high].to_pylist()
                entry, edits = matches[indices[place]]
                found.append((entry, edits, _signs(before, hit, after)))
            yield found, int(bounds[doc + 1] - bounds[doc])


def _signs(before: list[str], hit: str, after: list[str]) -> list[str]:
    """Words of the window, and a mark when the hit stands between quotation marks."""
    words = [_plain(w) for w in before + after]
    opened = hit[:1] in QUOTES or any(w.strip()[:1] in QUOTES for w in before if w.strip())
    closed = any(hit.rstrip(".,;:!?").endswith(q) for q in QUOTES) or any(
        w.strip().rstrip(".,;:!?")[-1:] in QUOTES for w in after if w.strip().rstrip(".,;:!?"))
    return [w for w in words if w] + (["<quoted>"] if opened and closed else [])


def _word_rows(sample: DataFrame) -> DataFrame:
    """Every distinct plain word of each labelled text: doc, toxic, word."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            docs, labels = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc, label, text in zip(docs, labels, batch.column(2).to_pylist()):
                found = [w for w in {_plain(w) for w in text.split()} if len(w) >= MIN_STEM]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * len(found), pa.int64()), pa.array([label] * len(found), pa.int32()),
                     pa.array(found, pa.string())], ["doc", "toxic", "word"])

    return sample.select("doc", F.col("toxic").cast("int"), "text").mapInArrow(words, "doc long, toxic int, word string")


def _stems(sample: DataFrame, precision: Callable[[Column, Column], Column]) -> list[Row]:
    """Beginnings of telling words that toxic texts hold: stem, docs (toxic ones), good, word, of_word.

    Everything is counted in the executors; only stems of enough toxic texts come back.
    """
    words = _word_rows(sample).checkpoint()
    bad = F.count_if(F.col("toxic") == 1)
    counts = words.groupBy("word").agg(bad.alias("bad"), (F.count("*") - bad).alias("good"))
    stem = F.explode(F.transform(F.sequence(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(MAX_STEM))),
                                 lambda n: F.left("word", n)))
    telling = counts.where((F.col("bad") > 0) & (precision(F.col("bad"), F.col("good")) >= MIN_PRECISION)).select("word")
    forms = (words.where("toxic = 1").join(telling, "word", "left_semi").select("doc", "word", stem.alias("stem"))
                  .groupBy("stem").agg(F.collect_set("doc").alias("docs")).where(F.size("docs") >= MIN_DOCS))
    held = counts.select("word", "bad", "good", stem.alias("stem")).join(forms.select("stem"), "stem", "left_semi").groupBy(
        "stem").agg(F.sum("good").alias("good"), F.max(F.struct("bad", "word")).alias("often"))
    able = forms.join(held, "stem").where(precision(F.size("docs"), F.col("good")) >= MIN_PRECISION)
    return able.select("stem", "docs", "good", "often.word", F.col("often.bad").alias("of_word")).collect()


def _learn_lexicon(stems: list[Row], toxic: int, clean: int) -> ToxicityModel:
    """Choose entries so that each explains toxic texts which those before it leave open."""
    able = {r.stem: set(r.docs) for r in stems}
    rows = {r.stem: r for r in stems}
    model, open_docs = ToxicityModel(), set().union(*able.values())

    def add(entry: str) -> None:
        row = rows[entry]
        whole = row.of_word >= WHOLE_WORD * len(able[entry])
        (model.terms if whole else model.stems).append(row.word if whole else entry)
        often = (len(able[entry]) + 0.5) / (toxic + 1)
        seldom = (row.good + 0.5) / (clean + 1)
        model.weights[row.word if whole else entry, 0] = max(0.1, float(np.log(often / seldom)))

    # The entry that explains most open documents comes next; gains only fall, so a stale one is put back.
    ranked = sorted(able, key=lambda s: (-rows[s].good, len(s), s), reverse=True)
    gains = [(-len(able[s]), rank) for rank, s in enumerate(ranked)]
    heapify(gains)
    while gains:
        gain, rank = heappop(gains)
        now = len(able[ranked[rank]] & open_docs)
        if now == -gain:
            add(ranked[rank])
            open_docs -= able[ranked[rank]]
        elif now >= MIN_DOCS:
            heappush(gains, (-now, rank))
    # Frequent entries whose documents others explain too.
    for s in sorted(able, key=lambda s: (-len(able[s]), rows[s].good, -len(s), s)):
        if len(able[s]) < max(20, toxic // 50):
            break
        if not any(s.startswith(e) or e.startswith(s) for e in model.terms + model.stems):
            add(s)
    return model


def _hit_rows(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """What each labelled text tells about hits: toxic, kind ('fuzzy' or 'sign'), name, edits; each once."""
    terms, stems = model.terms, model.stems

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(terms, stems)
        for batch in small_batches(batches):
            rows = []
            for label, (found, _) in zip(batch.column(0).to_pylist(), finder.hits(batch.column(1))):
                exact = [h for h in found if h[1] == 0]
                rows += [(label, "sign", sign, 0) for sign in {s for h in exact for s in h[2]}]
                rows += [(label, "fuzzy", *hit) for hit in {(e, n) for e, n, _ in found if not exact}]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int32(), pa.string(), pa.string(), pa.int32()))], ["toxic", "kind", "name", "edits"])

    return sample.select(F.col("toxic").cast("int"), "text").mapInArrow(
        hits, "toxic int, kind string, name string, edits int")


def _fit_use(model: ToxicityModel, sample: DataFrame, toxic: int, clean: int, clean_weight: float) -> None:
    """What misspelled hits and signs around hits say, and the curve from weights to chances."""
    bad_ones = F.count_if(F.col("toxic") == 1)
    counts = {(r.kind, r.name, r.edits): (r.all - r.bad, r.bad) for r in _hit_rows(sample, model).groupBy(
        "kind", "name", "edits").agg(F.count("*").alias("all"), bad_ones.alias("bad")).where(
        (F.col("kind") == "fuzzy") | (F.col("all") >= 5) | (F.col("name") == "<quoted>")).collect()}
    for entry in model.terms:
        for edits in (1, 2):
            good, bad = counts.get(("fuzzy", entry, edits), (0, 0))
            model.weights[entry, edits] = model.weights[entry, 0] * (bad + 10) / (bad + good * clean_weight + 10.5)
    usual = toxic / max(1, toxic + clean)
    model.signs = {name: (bad + 1) / (bad + good + 1) for (kind, name, _), (good, bad) in counts.items()
                   if kind == "sign" and good >= 5 and bad < usual * good}
    # Quotation marks take most of a hit's weight until labelled quotations say otherwise.
    good, bad = counts.get(("sign", "<quoted>", 0), (0, 0))
    model.signs["<quoted>"] = (bad + 1) / (bad + good * clean_weight + 4)
    # Two numbers a text come back: its hits' weight and its length.
    found = _features(sample, model, ["toxic"]).toArrow()
    x = np.column_stack([np.ones(found.num_rows), found.column("hits").to_numpy(), found.column("length").to_numpy()])
    y = found.column("toxic").to_numpy().astype(float)
    weight = np.where(y == 1, 1.0, clean_weight)
    for _ in range(25):  # Newton's method with a small penalty towards the first curve
        chance = 1 / (1 + np.exp(-np.clip(x @ model.curve, -30, 30)))
        pull = 0.5 * (model.curve - ToxicityModel().curve)
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + 0.5 * np.eye(3)
        model.curve = model.curve - np.linalg.solve(bend, x.T @ (weight * (chance - y)) + pull)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the model on at most ``rows`` labelled documents of each class.

    ``labels`` needs doc_id and toxic (0 or 1); nulls and documents without a text are passed over,
    and rows that repeat count each time.  No text comes to the driver.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where(
        "text is not null").select("text", "toxic").checkpoint().withColumn("doc", F.monotonically_increasing_id())
    taken = {c: min(rows, totals.get(c, 0)) for c in (0, 1)}
    ratio = (totals.get(0, 0) / max(1, taken[0])) / max(1.0, totals.get(1, 0) / max(1, taken[1]))
    clean_weight = max(0.1, ratio)
    held = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = held.get(1, 0), held.get(0, 0)
    model = _learn_lexicon(_stems(sample, lambda bad, good: bad / (bad + good * clean_weight)), toxic, clean)
    _fit_use(model, sample, toxic, clean, clean_weight)
    return model


def _features(docs: DataFrame, model: ToxicityModel, columns: list[str]) -> DataFrame:
    """``columns`` of every document with the weight of its hits and the logarithm of its length."""
    schema = docs.select(*columns).withColumns({"hits": F.lit(0.0), "length": F.lit(0.0)}).schema

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(model.terms, model.stems)
        for batch in small_batches(batches):
            x = np.array([model.features(*f) for f in finder.hits(batch.column(batch.num_columns - 1))])
            kept = [batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(x[:, 1]), pa.array(x[:, 2])], [*columns, "hits", "length"])

    return docs.select(*columns, F.col("text").alias("_scored_text")).mapInArrow(features, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: list[str]) -> DataFrame:
    """``columns`` of every document with its ``toxicity`` (0 to 1) added."""
    start, by_hits, by_length = (float(c) for c in model.curve)
    value = start + by_hits * F.col("hits") + by_length * F.col("length")
    chance = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), value))))
    return _features(docs, model, columns).select(*columns, chance.alias("toxicity"))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without those whose toxicity reaches ``limit``; columns unchanged."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    scored = score_toxicity(packed, learn_toxicity(docs, labels), ["doc"])
    return scored.where(F.col("toxicity") < limit).select("doc.*")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document; a fifth of the labels, by a hash of the id, is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, learn_toxicity(docs, labels), ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"))
