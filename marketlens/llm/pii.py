"""Personal data: fixed patterns, and identifiers found by bootstrapping from their contexts.

Matches of the fixed patterns are the seeds. The words before them become lexical patterns, which
also stand before other identifier-like strings. Scores pass between patterns and strings a few
times: a pattern is as trustworthy as the strings it precedes, a string as its best pattern.
Strings that trusted patterns point to are reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, stage, with_row_key

# Matches as [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and the like do, but in linear time
# and without recursion: possessive, and starting only where a run of characters starts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CONTEXT = "context"
# A word with a digit, and the groups of digits that single spaces or brackets join to it, up to a
# match of another kind. The third line is for the bank code in an account number.
IDENTIFIER = (
    r"(?<![A-Za-z0-9._+-])(?=\(?[A-Za-z._+-]*+[0-9])(?=[A-Za-z0-9._+()\x20-]{7})"
    r"(?:\([0-9]++\)\x20?(?=[0-9]))?+[._+-]*+[A-Za-z0-9]++(?:[._+-]++[A-Za-z0-9]++)*+"
    r"(?:(?<=\b[A-Z]{2}[0-9]{2})\x20[A-Z]{4}\x20[0-9]++)?+"
    r"(?:(?<=[0-9])(?:\x20?\([0-9]++\)\x20?|\x20)(?![A-Za-z0-9._%+-]*+@|[0-9]++(?:\.[0-9]++){3})"
    r"[0-9][A-Z0-9]*+(?:[.-][A-Z0-9]++)*+(?![A-Za-z]))*+"
)
LEAST_CHARS = 7
CONTEXT_CHARS = 80
LEAST_SUPPORT = 5
TRUSTED = 0.8
PASSES = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""

    def weight(digit: Column, at: Column) -> Column:
        n = digit.cast("int") * (1 + at % 2)
        return n - F.when(n > 9, 9).otherwise(0)

    values = F.transform(F.split(F.reverse(digits), ""), weight)
    return F.aggregate(values, F.lit(0), lambda total, n: total + n) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == CONTEXT:
        return F.length(value) >= LEAST_CHARS
    return F.lit(True)


def _found(text: Column, kind: str, pattern: str, rank: int) -> Column:
    """Valid matches of a pattern as (start, rank, end, kind, value), in code points from 0.

    The text between matches gives their positions.
    """
    empty = F.array().cast("array<struct<start:long,rank:int,end:long,kind:string,value:string>>")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("value")
        )
        spans = F.when(_valid(kind, x["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))
    spans = F.aggregate(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), start, add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(empty)


def base_spans(text: Column) -> Column:
    """Matches of the fixed patterns, each kind on its own, by start and then kind."""
    return F.array_sort(F.concat(*[_found(text, k, p, i) for i, (k, p) in enumerate(PATTERNS.items())]))


def _contexts(text: Column, start: Column) -> Column:
    """The word and the two words before a position, in lower case."""
    begin = F.greatest(start - CONTEXT_CHARS, F.lit(0))
    before = F.lower(F.substring(text, (begin + 1).cast("int"), (start - begin).cast("int")))
    words = [F.regexp_extract(before, rf"((?:\S+\s+){{{n}}}\S+)\s*$", 1) for n in (0, 1)]
    return F.filter(F.array_distinct(F.array(*words)), lambda w: w != "")


def _discovered(mentions: DataFrame) -> DataFrame:
    """Strings (value) that trusted patterns point to, from mentions (value, seed, contexts).

    Strings found in one pass support further patterns in the next, as seeds do.
    """
    edges = stage(
        mentions.select(F.explode("contexts").alias("pattern"), "value", "seed").groupBy("pattern", "value").agg(F.max("seed").alias("seed")),
        "pattern-graph",
    )
    scores = None
    for _ in range(PASSES):
        scored = edges.withColumn("score", F.col("seed").cast("double"))
        if scores is not None:
            scored = edges.join(scores, "value", "left").withColumn(
                "score", F.greatest(F.col("seed").cast("double"), F.coalesce("score", F.lit(0.0)))
            )
        patterns = stage(
            scored.groupBy("pattern")
            .agg(F.avg("score").alias("trust"), F.count_if(F.col("score") >= TRUSTED).alias("support"))
            .where((F.col("support") >= LEAST_SUPPORT) & (F.col("trust") >= TRUSTED)),
            "patterns",
        )
        scores = stage(edges.where("NOT seed").join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("score")), "scores")
    return scores.select("value")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``base`` (matches of the fixed patterns) and ``spans`` (these and
    the ones found by context), arrays of (start, rank, end, kind, value) in order of start.

    Positions count code points from 0, the end is exclusive. A NULL text counts as empty. Strings
    found by context have the kind ``context`` and never overlap a match of a fixed pattern.
    """
    docs, row = with_row_key(docs, id_col)
    text = F.col("text")
    inside = lambda x: F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    rows = (
        docs.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .withColumn("base", base_spans(text))
        .withColumn("others", F.filter(_found(text, CONTEXT, IDENTIFIER, len(PATTERNS)), lambda x: ~inside(x)))
        .withColumn("contexts", F.transform(F.concat("base", "others"), lambda x: _contexts(text, x["start"])))
        .drop("text")
    )
    rows = stage(rows, "personal-data")
    mentions = rows.select("row", F.explode(F.arrays_zip(F.concat("base", "others").alias("span"), "contexts")).alias("x")).select(
        "row", "x.span", "x.span.value", (F.col("x.span.kind") != CONTEXT).alias("seed"), "x.contexts"
    )
    values = _discovered(mentions)
    more = mentions.where("NOT seed").join(values, "value").groupBy("row").agg(F.collect_list("span").alias("more"))
    return rows.join(more, "row", "left").select(
        F.col("id").alias(id_col),
        "base",
        F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more"))).alias("spans"),
    )


def written(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping ones merge."""

    def cut(state: Column, x: Column) -> Column:
        fresh = x["start"] >= state["at"]
        kept = F.substring(text, (state["at"] + 1).cast("int"), (x["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], x["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], F.array(kept, F.concat(F.lit("<"), x["kind"], F.lit(">"))))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, as counts of the fixed kinds and positions of all."""
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(documents(spark, tables_dir)).select(
        "doc_id", *[count(k) for k in PATTERNS], F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans")
    )
