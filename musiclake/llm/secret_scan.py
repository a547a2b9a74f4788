"""Find credentials in texts with regular expressions behind a trigram index.

Each pattern says which strings every match must contain. Their trigrams form
a Boolean query: any of the alternatives, each with all of its trigrams. An
inverted index of the texts answers it by intersecting postings, and only the
candidates are searched with the pattern itself. A pattern without mandatory
trigrams is run on every text. All of it is Spark SQL expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as tokens
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake.llm.frames import keyed, read_table, saved, sized, without


@dataclass(frozen=True)
class Rule:
    """A kind of secret. `pattern` has no named groups; matches whose group `value` is shorter than `least` are dropped."""

    kind: str
    pattern: str
    least: int
    value: int = 0


#: Order matters: spans that start together are listed in this order.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
)
BASE_KINDS = ("assign", "access", "hex")


def required_strings(pattern: str) -> list[set[str]]:
    """Alternatives of a pattern, each the lower-case strings that its matches contain."""

    def walk(parts) -> list[list[str]]:
        # Each way through the parts is a list of strings; "" parts what need not touch.
        ways = [[""]]
        for kind, value in parts:
            if kind is tokens.LITERAL:
                ways = [[*way[:-1], way[-1] + chr(value).lower()] for way in ways]
                continue
            if kind is tokens.SUBPATTERN:
                inner = walk(value[3])
            elif kind is tokens.BRANCH:
                inner = [way for branch in value[1] for way in walk(branch)]
            elif kind is tokens.IN and len(value) <= 8 and all(each is tokens.LITERAL for each, _ in value):
                inner = [[chr(code).lower()] for _, code in value]
            elif kind is tokens.MAX_REPEAT and value[:2] == (0, 1):
                inner = [[""], *walk(value[2])]
            elif kind is tokens.MAX_REPEAT and value[0]:
                inner = [[*way, ""] for way in walk(value[2])]
            else:
                inner = [["", ""]]
            ways = [[*way[:-1], way[-1] + then[0], *then[1:]] for way in ways for then in inner]
        return ways

    return [set(filter(None, way)) for way in walk(parser.parse(pattern))]


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of trigrams of which a match contains at least one set whole; empty if nothing is certain."""
    sets = {frozenset(text[i : i + 3] for text in way for i in range(len(text) - 2)) for way in required_strings(pattern)}
    smallest = [grams for grams in sets if not any(other < grams for other in sets)]
    return sorted(map(sorted, smallest)) if all(sets) else []


def candidates(docs: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """(id, kinds): texts whose trigrams satisfy the query of some kind, from an index of the queried trigrams."""
    wanted = sorted({gram for sets in queries.values() for grams in sets for gram in grams})
    folded = docs.select("id", F.lower("text").alias("text"))
    held = F.filter(F.array(*map(F.lit, wanted)).cast("array<string>"), lambda gram: F.contains("text", gram))
    postings = folded.select("id", F.explode(held).alias("trigram"))
    clauses = [(kind, number, len(grams), gram) for kind, sets in queries.items() for number, grams in enumerate(sets) for gram in grams]
    clauses = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, size int, trigram string")
    whole = postings.distinct().join(F.broadcast(clauses), "trigram").groupBy("id", "kind", "clause", "size").count().filter("count = size")
    return whole.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule) -> Column:
    """Leftmost matches of a rule in `text` as (start, kind number, end), by code points."""
    # Each match is taken with the text before it, so that lengths add up to places.
    whole = F.lit(rf"\G([\s\S]*?)({rule.pattern})")
    number = RULES.index(rule)
    part = lambda group: F.regexp_extract_all("text", whole, F.lit(group))
    sizes = F.zip_with(part(1), part(2), lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
    if rule.value:
        sizes = F.zip_with(sizes, part(2 + rule.value), lambda size, value: F.struct(size.gap.alias("gap"), size.size.alias("size"), F.length(value).alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state.at + match.gap
        end = begin + match.size
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        enough = (match.value if rule.value else match.size) >= rule.least
        return F.struct(end.alias("at"), F.when(enough, F.array_append(state.spans, span)).otherwise(state.spans).alias("spans"))

    return F.aggregate(sizes, start, step, lambda state: state.spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """(id, spans) per row of docs (id, text): array of (start, kind, end), by start and then order of rules.

    Places count code points, ends are exclusive. Null and empty texts have no
    spans. Rows with a null or repeated id are each searched on their own.
    """
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in RULES}
    found = saved(candidates(docs, {kind: sets for kind, sets in queries.items() if sets}))
    found = sized(found.select(F.col("id").alias("_id"), "kinds"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    parts = []
    for rule in RULES:
        # Without trigrams to go by, a plain search for a long enough run comes before places are worked out.
        run = re.sub(r"^(\[[^]]+\])\+$", rf"\1{{{rule.least}}}", rule.pattern)
        likely = F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.col("text").rlike(run)
        parts.append(F.when(likely, _spans(rule)).otherwise(none))
    return docs.join(found, docs["id"].eqNullSafe(found["_id"]), "left").select("id", F.array_sort(F.concat(*parts)).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(rule.kind) for rule in RULES])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span.kind), span.start, span.end)), ",")


def _count(number: int) -> Column:
    # A second parameter of the lambda would receive the element's index.
    return F.size(F.filter("spans", lambda span: span.kind == number))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and all spans."""
    found = secret_spans(read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"))
    basic = F.filter("spans", lambda span: span.kind < len(BASE_KINDS))
    counts = [_count(number).cast("long").alias(f"n_{kind}") for number, kind in enumerate(BASE_KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def drop_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without secrets; each row is judged by its own text, whatever its doc_id."""
    rows, key = keyed(docs)
    return without(rows, secret_spans(rows.select(F.col(key).alias("id"), "text")).filter(F.size("spans") > 0), key)
