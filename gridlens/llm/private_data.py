r"""Personal data in documents: validated identifiers, and others found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers that pass their checks
are the seeds.  The words before and after a seed are lexical patterns.  Patterns and the
identifiers seen in them form a graph that is scored in rounds: a pattern is as good as
the share of known identifiers of one kind among all identifier-like strings in it, and an
unknown string is as good as its patterns together.  Strings of the right shape that only
good patterns surround (a phone number without its country code, a mistyped card number)
are added to the seeds' spans.

Spans count code points, end exclusive.  A null text counts as empty and has no spans.
Equal texts give equal spans whatever their other columns hold.  Copies of a text count
once in the scores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the look-behind keep the search linear on long runs of one class;
# \G lets a match begin where the one before it ended.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Strings shaped like an identifier of the kind that its strict form doesn't accept.
LOOSE = {
    "email": r"(?<![^\s<(\[:,;])[^\s@<(\[:,;]++(?:@|\(at\)|\[at\])[A-Za-z0-9-][^\s@,;]*+",
    "ip": r"(?<![0-9A-Fa-f:.])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){3,7}",
    "card": STRICT["card"],
    "phone": r"(?<![0-9+(.-])\(?[0-9][\x20().0-9-]+[0-9]",
}
# A text without this cannot hold the kind.
NEEDED = {"email": "@|\\(at\\)|\\[at\\]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}

RUN = 256
ROUNDS = 3
MIN_SEEDS = 5
MIN_SCORE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _accepted(kind: str, value: Column) -> Column:
    """Whether a match of the strict form is a real identifier of its kind."""
    if kind == "ip":
        parts = F.split(value, r"\.")
        return F.forall(parts, lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _plausible(kind: str, value: Column) -> Column:
    """Whether a match of the loose form has the size of an identifier of its kind."""
    if kind == "card":
        return F.length(_digits(value)).between(12, 19)
    if kind == "phone":
        return F.length(_digits(value)).between(7, 11)
    return F.length(value) >= 6


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """Sums of the numbers before each place of a non-empty array, then the sum of all.

    Short runs are summed first and then moved by the runs before them, so that long arrays aren't
    copied once per number.
    """
    def sums(some: Column) -> Column:
        return F.aggregate(some, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def moved(runs: Column) -> Column:
        pairs = F.arrays_zip(runs.alias("run"), sums(F.transform(runs, lambda r: F.element_at(r, -1))).alias("by"))
        whole = F.filter(pairs, lambda p: p["run"].isNotNull())
        return F.flatten(F.transform(whole, lambda p: F.transform(
            F.slice(p["run"], 1, F.size(p["run"]) - 1), lambda x: x + p["by"])))

    return _with(numbers, lambda all_of_them: _with(
        F.transform(F.sequence(F.lit(1), F.size(all_of_them), F.lit(RUN)),
                    lambda at: sums(F.slice(all_of_them, at, F.lit(RUN)))), moved))


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their places and the text between them and their neighbours.

    The pieces between the matches give each match's place as a running sum.
    """
    pieces = F.split(text, pattern, -1)
    cells = F.arrays_zip(pieces.alias("piece"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.slice(pieces, F.lit(2), F.size(pieces)).alias("next"))

    def placed(cells: Column) -> Column:
        sizes = F.transform(cells, lambda c: F.length(c["piece"]) + F.coalesce(F.length(c["value"]), F.lit(0)))
        return F.arrays_zip(cells.alias("cell"), running_sums(sizes).alias("at"))

    def match(m: Column) -> Column:
        start = m["at"] + F.length(m["cell"]["piece"])
        return F.struct(start.alias("start"), (start + F.length(m["cell"]["value"])).alias("end"),
                        m["cell"]["value"].alias("value"), m["cell"]["piece"].alias("before"), m["cell"]["next"].alias("after"))

    return F.transform(F.filter(_with(cells, placed), lambda m: m["cell"]["value"].isNotNull()), match)


def _marks_of_kind(text: Column, kind: str, strict: bool) -> Column:
    pattern = (STRICT if strict else LOOSE)[kind]
    holds = _accepted if strict else _plausible
    found = F.transform(
        F.filter(_located(text, pattern), lambda m: holds(kind, m["value"])),
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
            F.lit(strict).alias("known"),
            (F.lower(m["value"]) if kind in ("email", "ip") else _digits(m["value"])).alias("value"),
            # Read backwards, the last two words come first, and the search ends with them.
            F.lower(F.reverse(F.regexp_extract(F.reverse(m["before"]), r"^\s*+(\S++\s++\S++)", 1))).alias("left"),
            F.lower(F.regexp_extract(m["after"], r"^\s*+(\S++\s++\S++)", 1)).alias("right")))
    nothing = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,known:boolean,"
                     "value:string,left:string,right:string>>)")
    return F.when(text.rlike(NEEDED[kind]), found).otherwise(nothing)


def known_marks(text: Column) -> Column:
    """Validated identifiers of all kinds, by place and then kind."""
    return F.array_sort(F.concat(*(_marks_of_kind(text, k, True) for k in KINDS)))


def _apart(mark: Column, others: Column) -> Column:
    return ~F.exists(others, lambda o: (o["start"] < mark["end"]) & (o["end"] > mark["start"]))


def text_key(text: Column) -> Column:
    """Identity of a text: two independent hashes."""
    return F.struct(F.xxhash64(F.lit(1), text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"))


def scan_texts(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, key, ``known`` marks and the ``loose`` ones apart from them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = docs.select("doc_id", text_key(text).alias("key"), text.alias("text"),
                          known_marks(text).alias("known"))
    loose = F.concat(*(_marks_of_kind(F.col("text"), k, False) for k in KINDS))
    scanned = scanned.select("doc_id", "key", "known", loose.alias("loose"))
    return scanned.select("doc_id", "key", "known", F.filter(
        "loose", lambda m: _apart(m, F.col("known"))).alias("loose")).checkpoint()


def discovered_marks(scanned: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                     min_score: float = MIN_SCORE) -> DataFrame:
    """Spans of identifiers that good patterns surround: key, ``found`` (array of marks).

    ``min_seeds`` identifiers of one kind, known or found in an earlier round, must stand in a pattern
    before it counts; strings that reach ``min_score`` after the last round are accepted.
    """
    marks = scanned.select("key", F.explode(F.concat("known", "loose")).alias("m")).select("key", "m.*")
    edges = (marks.select("kind", "value", "known", F.explode(F.array(
                 F.concat(F.lit("< "), "left"), F.concat(F.lit("> "), "right"))).alias("pattern"))
             .where(F.length("pattern") > 2)
             .groupBy("pattern", "kind", "value").agg(F.max("known").alias("known"))
             .checkpoint())
    support = edges.groupBy("pattern").agg(
        F.count("*").alias("strings"), *(F.sum(F.when(F.col("known") & (F.col("kind") == k), 1)
                                               .otherwise(0)).alias(f"seeds{k}") for k in range(len(KINDS))))
    unknown = edges.where("not known")
    # Only patterns that hold an unknown string can discover one.
    open_patterns = support.join(unknown.select("pattern").distinct(), "pattern", "left_semi")
    seeds = F.element_at(F.array(*(f"seeds{k}" for k in range(len(KINDS)))), F.col("kind") + 1)
    links = (unknown.join(open_patterns, "pattern")
             .select("pattern", "kind", "value", "strings", seeds.alias("seeds"))
             .where(F.col("strings") >= min_seeds))

    def scored(gained: Column | None, rows: DataFrame) -> DataFrame:
        support = F.col("seeds") + (gained if gained is not None else F.lit(0.0))
        miss = F.log(F.greatest(F.lit(1e-9), 1 - support / (F.col("strings") + 1)))
        return rows.where(support >= min_seeds).groupBy("kind", "value").agg((1 - F.exp(F.sum(miss))).alias("score"))

    scores = scored(None, links)
    for _ in range(rounds - 1):
        gains = (links.join(scores, ["kind", "value"]).groupBy("pattern", "kind")
                 .agg(F.sum(F.when(F.col("score") >= min_score, F.col("score")).otherwise(0.0)).alias("gain")))
        scores = scored(F.coalesce("gain", F.lit(0.0)), links.join(gains, ["pattern", "kind"], "left"))
    good = scores.where(F.col("score") >= min_score).select("kind", "value")
    return (marks.where("not known").join(good, ["kind", "value"], "left_semi")
            .groupBy("key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("found")))


def private_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``known`` and ``spans`` (arrays of start, kind, end).

    ``spans`` holds the known ones and those found by context, in order of place.
    """
    scanned = scan_texts(docs)
    found = discovered_marks(scanned)
    plain = F.transform("known", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"),
                                                    m["end"].alias("end")))
    rows = scanned.select("doc_id", "key", plain.alias("known")).join(found, "key", "left")
    return rows.select("doc_id", "known", F.array_sort(
        F.when(F.col("found").isNull(), F.col("known")).otherwise(F.concat("known", "found"))).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlaps merge."""
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))

    def put(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        more = F.concat(done["out"], F.array(gap, F.element_at(names, s["kind"] + 1)))
        inside = s["start"] < done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(inside, done["out"]).otherwise(more).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
    return F.aggregate(spans, start, put, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def redact_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as ``<email>``.

    Columns and rows stay as they are; a null text stays null.
    """
    found = discovered_marks(scan_texts(docs))
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    keyed = docs.select(F.struct("*").alias("doc")).select("doc", text_key(text).alias("key"))
    plain = F.transform(known_marks(text), lambda m: F.struct(
        m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    nothing = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    rows = keyed.join(found, "key", "left").select("doc", F.array_sort(
        F.concat(plain, F.coalesce("found", nothing))).alias("spans"))
    clean = F.when(F.size("spans") > 0, _without(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text"))
    return rows.select(*((clean if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def private_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of validated identifiers per document, a digest of them, and all spans as text."""
    spans = private_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def number_of(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
