"""Personal data: known formats, and identifiers found by the words that introduce them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format. With long runs that look like generated keys they are the seeds of a
bootstrap: the words just before and after them become patterns, a pattern is
trusted by the share of its identifiers that are known, an identifier by the
patterns it stands in, and trusted patterns mark further identifiers, of kind `id`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.sources.tables import read_table

#: Format of each kind, in the order of the results. Possessive repetition and the
#: look-behinds only save time: no other match would start or end elsewhere.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match has; texts without it need no further search.
_MARKS = {"email": "@", "ip": ".", "phone": "+"}
#: Something that may be an identifier: a run of these characters with a digit in it.
CANDIDATE = r"(?:\G|(?<![A-Za-z0-9@._%+-]))[A-Za-z@._%+-]*+[0-9][A-Za-z0-9@._%+-]*+"
SHORTEST_ID = 8
#: What is taken for a generated key: letters and digits in one long run.
KEY = r"^(?=.*[A-Za-z])(?=.*[0-9])[A-Za-z0-9_-]{20,}$"

_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS = "array<struct<start: int, end: int>>"


def _luhn(digits: Column) -> Column:
    """Whether the last digit of a card number is right."""
    backwards = F.reverse(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(backwards, at + 1, F.lit(1)).cast("int")
        doubled = F.when(at % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_totals(numbers: Column, block: int = 512) -> Column:
    """Sums of the first 1, 2, ... numbers; blocks keep the copying small in long arrays."""
    def last(sums: Column) -> Column:
        return F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0))

    def within(at: Column) -> Column:
        return F.aggregate(F.slice(numbers, at, F.lit(block)), F.array().cast("array<int>"),
                           lambda sums, x: F.concat(sums, F.array(last(sums) + x)))

    blocks = F.transform(F.sequence(F.lit(1), F.size(numbers), F.lit(block)), within)
    return F.aggregate(blocks, F.array().cast("array<int>"), lambda sums, own: F.concat(
        sums, _with(last(sums), lambda before: F.transform(own, lambda x: x + before))))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches of a pattern: array of found, before and after (the text since the last
    match and up to the next), start and end."""
    def place(found: Column, between: Column) -> Column:
        # each match ends where the one before did, plus the text between the two, plus its own length
        steps = F.zip_with(between, found, lambda gap, own: F.length(gap) + F.coalesce(F.length(own), F.lit(0)))
        ends = _with(steps, lambda numbers: _running_totals(numbers))
        after = F.slice(between, F.lit(2), F.size(between))
        zipped = F.arrays_zip(found.alias("found"), between.alias("before"), after.alias("after"), ends.alias("end"))
        return F.transform(F.filter(zipped, lambda x: x["found"].isNotNull()), lambda x: F.struct(
            x["found"].alias("found"), x["before"].alias("before"), x["after"].alias("after"),
            (x["end"] - F.length(x["found"])).alias("start"), x["end"].alias("end")))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda found: _with(F.split(text, pattern, -1), lambda between: place(found, between)))


def _in_context(matches: Column) -> Column:
    """Matches as start, end, id (their text) and patterns: the words around them, as `word _` and `_ word`."""
    def patterns(x: Column) -> Column:
        before = F.regexp_extract(F.right(x["before"], F.lit(60)), r"([\p{L}_]+)[^\p{L}_]*$", 1)
        after = F.regexp_extract(F.left(x["after"], F.lit(60)), r"^[^\p{L}_]*([\p{L}_]+)", 1)
        return F.concat(F.when(before != "", F.array(F.concat(F.lower(before), F.lit(" _")))).otherwise(F.array().cast("array<string>")),
                        F.when(after != "", F.array(F.concat(F.lit("_ "), F.lower(after)))).otherwise(F.array().cast("array<string>")))

    return F.transform(matches, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["found"].alias("id"), patterns(x).alias("patterns")))


def _base(text: Column, kind: str) -> Column:
    """Matches of a kind of personal data, in context; null if there are none."""
    valid = F.filter(_matches(text, FORMATS[kind]), lambda x: _valid(kind, x["found"]))
    return F.when(text.contains(_MARKS.get(kind, "")) & text.rlike(FORMATS[kind]), _in_context(valid))


def _spans(found: Column) -> Column:
    return F.coalesce(F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))), F.array().cast(_SPANS))


def _candidates(text: Column) -> Column:
    """Possible identifiers, in context."""
    long_enough = F.filter(_matches(text, CANDIDATE), lambda x: F.length(x["found"]) >= SHORTEST_ID)
    return F.when(text.rlike("[0-9]"), _in_context(long_enough))


def trusted_patterns(seen: DataFrame, rounds: int = 3, trust_from: float = 0.8, least_known: int = 3) -> DataFrame:
    """Patterns that introduce identifiers, by scores passed between patterns and identifiers.

    `seen` has columns pattern, id and known (a seed). A known identifier scores 1;
    any other the mean of its patterns' scores; a pattern the mean of its
    identifiers'. Trusted patterns reach `trust_from` and have at least
    `least_known` different seeds.
    """
    edges = seen.groupBy("pattern", "id").agg(F.max(F.col("known").cast("int")).alias("known"))
    seeds = edges.groupBy("id").agg(F.max("known").cast("double").alias("score"))
    edges = edges.join(seeds, "id").select("pattern", "id", (F.col("score") == 1).alias("known"), "score").checkpoint()
    for step in range(rounds):
        patterns = edges.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count_if("known").alias("seeds"))
        if step + 1 < rounds:
            scores = edges.join(patterns, "pattern").groupBy("id").agg(F.avg("trust").alias("mean"))
            edges = edges.join(scores, "id").select(
                "pattern", "id", "known", F.when(F.col("known"), 1.0).otherwise(F.col("mean")).alias("score"))
    return patterns.filter((F.col("trust") >= trust_from) & (F.col("seeds") >= least_known)).select("pattern")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, an array of spans for each kind of
    FORMATS, and `id`, the spans that trusted patterns add.

    Null texts count as empty. Spans count characters, end exclusive; those of one
    kind never overlap, and `id` leaves out what another kind covers. Repeated rows
    get the same spans; they lend a pattern no more weight, as each identifier counts
    once. An empty table gives no rows.
    """
    sess.ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), *(_base(F.col("text"), kind).alias(kind) for kind in FORMATS),
        _candidates(F.col("text")).alias("candidates")).checkpoint()
    base = F.flatten(F.array_compact(F.array(*FORMATS)))
    covered = F.exists(base, lambda s: (s["start"] < F.col("c.end")) & (F.col("c.start") < s["end"]))
    others = (found.select("row", *FORMATS, F.explode("candidates").alias("c")).filter(~covered)
              .select("row", "c.*", F.col("c.id").rlike(KEY).alias("known")))
    seeds = found.select("row", F.explode(base).alias("c")).select("row", "c.*", F.lit(True).alias("known"))
    seen = seeds.unionByName(others).select("id", "known", F.explode("patterns").alias("pattern"))
    added = (others.withColumn("pattern", F.explode("patterns")).join(trusted_patterns(seen), "pattern", "left_semi")
             .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("id")))
    return found.select("doc_id", "row", *(_spans(F.col(kind)).alias(kind) for kind in FORMATS)).join(
        added, "row", "left").drop("row").withColumn("id", F.coalesce("id", F.array().cast(_SPANS)))


def _listed(kind: str) -> Column:
    return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))


def listed_spans(*kinds: str) -> Column:
    """Spans of the given columns as text: kind:start:end, comma-joined."""
    return F.array_join(F.concat(*map(_listed, kinds)), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(listed_spans(*FORMATS), 256).alias("base_sha256"), listed_spans(*FORMATS, "id").alias("spans"))
