"""Find personal data in texts, by format and by learnt context.

Method.  Strict formats find e-mail and IP addresses, payment cards and phone numbers.
These seeds, and looser candidates that only resemble such data, are linked to the two words
before them.  Scores then pass to and fro: a context is as good as the share of its
occurrences that lead to likely identifiers, and a value as likely as its best context.
Candidates behind a high-scoring context are added to what the formats found.

Everything is Spark SQL functions, so the texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.llm.tables import Workspace, read_table

KINDS = ("email", "ip", "card", "phone")
# Strict formats.  Possessive repeats and the checks before a match keep the search linear
# in the text's length; they find what the plain patterns would.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What may be such data when its context says so: unusual addresses, IPv6, grouped or
# mistyped card numbers, phone numbers without a country code.
CANDIDATES = {
    "email": r"(?<!\S)[^\s@]{1,64}(?:@| ?[(\[]at[)\]] ?)[^\s@]{1,255}",
    "ip": r"(?<!\S)[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?!\S)",
    "card": r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9])",
}
BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
CONTEXT_CHARS = 60
ROUNDS = 3
MIN_VALUES = 3
MIN_SCORE = 0.6
PRUNING_SHARE = 16
SPAN = "array<struct<kind: string, start: int, end: int, value: string, context: string>>"


def luhn_valid(digits: Column) -> Column:
    """Whether up to 20 digits pass the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    doubled = [F.substring(padded, i, 1).cast("int") * 2 for i in range(1, 20, 2)]
    plain = [F.substring(padded, i, 1).cast("int") for i in range(2, 21, 2)]
    return reduce(Column.__add__, [*(d - F.when(d > 9, 9).otherwise(0) for d in doubled), *plain]) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's strict format is such data."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def context_of(before: Column) -> Column:
    """The two words at the end of the text before a value, in lower case."""
    tail = F.regexp_extract(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS), r"(?:^|\s)(\S+\s+\S+)\s*$", 1)
    return F.lower(F.regexp_replace(tail, r"\s+", " "))


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right, with their places in characters.

    The text between matches gives the places: each match starts where all gaps and
    matches before it end."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
                       lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value"),
                                                   context_of(gap).alias("context")))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.char_length(match["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        match["value"].alias("value"), match["context"].alias("context"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, first, add, lambda s: s["spans"])).otherwise(
        F.array().cast(SPAN))


def of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_valid(text: Column, kind: str) -> Column:
    """Spans in the kind's strict format that are such data."""
    return F.filter(find_spans(text, kind, FORMATS[kind]), lambda s: is_valid(kind, s["value"]))


def scan_texts(docs: DataFrame, also: list[str]) -> DataFrame:
    """Per document the spans found by format and the further candidates that overlap none."""
    text = F.coalesce("text", F.lit(""))
    strict = F.concat(*(find_valid(text, k) for k in KINDS))
    loose = F.concat(*(find_spans(text, k, CANDIDATES[k]) for k in KINDS))
    found = docs.select("doc_id", *also, strict.alias("found"), loose.alias("loose"))
    apart = F.filter("loose", lambda c: ~F.exists("found", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    return found.select("doc_id", *also, "found", F.when(F.size("loose") > 0, apart).otherwise(F.col("loose")).alias("maybe"))


def context_counts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of ``contexts`` occurs in all texts, whatever follows it."""
    words = F.split(F.lower("text"), r"\s+")
    pairs = docs.select(words.alias("w")).select(F.explode(F.zip_with(
        F.slice("w", F.lit(1), F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", F.lit(2), F.size("w")),
        lambda a, b: F.concat(a, F.lit(" "), b))).alias("context"))
    return pairs.join(contexts, "context").groupBy("context").agg(F.count("*").alias("occurrences"))


def score_contexts(work: Workspace, docs: DataFrame, scanned: DataFrame, rounds: int = ROUNDS,
                   min_values: int = MIN_VALUES, min_score: float = MIN_SCORE) -> DataFrame:
    """Score from 0 to 1 of each context (kind, context) that leads to ``min_values`` values or more.

    A context that occurs too often in all texts to reach ``min_score`` takes no part.  Most such
    phrases already do in one of every ``PRUNING_SHARE`` texts; as they can only occur more often
    in all texts, they are left out of the full count, which doesn't change the result."""
    def mentions(column: str, seed: float) -> DataFrame:
        return scanned.select(F.explode(column).alias("s")).select("s.kind", "s.context", "s.value",
                                                                   F.lit(seed).alias("seed"))

    links = (mentions("found", 1.0).union(mentions("maybe", 0.0)).where("context <> ''")
             .groupBy("kind", "context", "value").agg(F.count("*").alias("n"), F.max("seed").alias("seed")))
    wide = links.groupBy("kind", "context").count().where(F.col("count") >= min_values).drop("count")
    links = work.store(links.join(wide, ["kind", "context"]), "links")
    uses = work.store(links.groupBy("context").agg(F.sum("n").alias("uses")), "contexts")
    part = docs.where(F.pmod(F.xxhash64("text"), PRUNING_SHARE) == 0)
    common = context_counts(part, uses.select("context")).join(uses, "context").where(
        F.col("occurrences") * min_score > F.col("uses")).select("context")
    rest = work.store(uses.join(common, "context", "left_anti"), "rest")
    counted = rest.join(context_counts(docs, rest.select("context")), "context", "left").fillna(0, ["occurrences"])
    occurrences = work.store(counted.where(F.col("occurrences") * min_score <= F.col("uses")).drop("uses"), "occurrences")
    links = work.store(links.join(occurrences.select("context"), "context"), "specific-links")
    values = links.groupBy("kind", "value").agg(F.max("seed").alias("score"))
    scores = None
    for _ in range(rounds):
        led = links.join(values, ["kind", "value"]).groupBy("kind", "context").agg(
            F.sum(F.col("n") * F.col("score")).alias("good"), F.sum("n").alias("n"))
        scores = work.store(led.join(occurrences, "context").select(
            "kind", "context", (F.col("good") / F.greatest("n", "occurrences")).alias("score")), "scores")
        values = links.join(scores.withColumnRenamed("score", "by"), ["kind", "context"]).groupBy(
            "kind", "value").agg(F.max(F.greatest("seed", "by")).alias("score"))
    return scores


def find_personal_data(work: Workspace, docs: DataFrame, min_score: float = MIN_SCORE,
                       also: list[str] | None = None) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, the columns named in ``also``, found (by format) and spans (these and those found by context); each is
    an array of kind, start, end (characters, end exclusive), value and context, ordered by
    kind and start.  A null or empty text has none.  Repeated rows are handled one by one;
    other columns are ignored; an empty table gives no rows.
    """
    also = also or []
    scanned = work.store(scan_texts(docs, also).withColumn("row", F.monotonically_increasing_id()), "scanned")
    trusted = score_contexts(work, docs, scanned, min_score=min_score).where(F.col("score") >= min_score).select("kind", "context")
    added = (scanned.select("row", F.explode("maybe").alias("s"))
             .select("row", "s", "s.kind", "s.context").join(trusted, ["kind", "context"])
             .groupBy("row").agg(F.collect_list("s").alias("added")))
    order = F.create_map(*(x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))))
    ranked = F.array_sort(F.transform("added", lambda s: F.struct(order[s["kind"]].alias("i"), s["start"].alias("a"), s.alias("s"))))
    # of candidates that overlap each other, the first kind's leftmost one counts
    apart = F.aggregate(ranked, F.array().cast(SPAN), lambda kept, x: F.when(
        F.exists(kept, lambda s: (s["start"] < x["s"]["end"]) & (x["s"]["start"] < s["end"])), kept).otherwise(
        F.concat(kept, F.array(x["s"]))))
    every = F.concat("found", F.coalesce("added", F.array().cast(SPAN)))
    sorted_all = F.concat(*(F.array_sort(of_kind(every, k)) for k in KINDS))
    return scanned.join(added.select("row", apart.alias("added")), "row", "left").select(
        "doc_id", *also, "found", F.when(F.col("added").isNull(), F.col("found")).otherwise(sorted_all).alias("spans"))


def redact(work: Workspace, docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, as in ``[email]``, and
    ``n_chars``, if there, counted again.  Rows and other columns stay as they are."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    spans = find_personal_data(work, keyed, also=["text_hash"]).where(F.size("spans") > 0)
    spans = spans.select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_hash"), "spans").dropDuplicates(
        ["in_doc", "in_hash"])
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_hash"))
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    text = F.col("text")

    def replace(state: Column, span: Column) -> Column:
        fresh = span["end"] > state["at"]
        gap = text.substr(state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, mark)).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                        lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.char_length(text))))
    row = F.col("row").withField("text", clean)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length(clean).cast(docs.schema["n_chars"].dataType))
    changed = F.when(F.col("spans").isNull(), F.col("row")).otherwise(row)
    return keyed.join(spans, same, "left").select(changed.alias("row")).select("row.*")


def places(spans: str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts, places, and a digest of what the formats found."""
    found = find_personal_data(Workspace(spark, "personal-data"), read_table(spark, folder, "documents"))
    counts = [F.size(of_kind("spans", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(places("found"), 256).alias("base_sha256"),
                        places("spans").alias("spans"))
