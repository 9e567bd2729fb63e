"""Find credentials in texts with an inverted index of trigrams in front of the patterns."""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned passwords and keys, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Tokens of code hosts and chat services, and private keys.
MORE_RULES = (
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def literals(parsed) -> set[str] | None:
    """All strings that a parsed pattern can match, if they are few."""
    found = {""}
    for kind, value in parsed:
        if kind is regex_parser.LITERAL:
            more = {chr(value).lower()}
        elif kind is regex_parser.IN and all(member[0] is regex_parser.LITERAL for member in value):
            more = {chr(code).lower() for _, code in value}
        elif kind is regex_parser.SUBPATTERN:
            more = literals(value[-1])
        elif kind is regex_parser.BRANCH:
            parts = [literals(part) for part in value[1]]
            more = None if None in parts else set().union(*parts)
        elif kind is regex_parser.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] is not regex_parser.IN:
            more = literals(value[2])
            more = more and more | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > 100:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What any match must contain: an AND of ORs of ANDs of lower-case trigrams; empty if nothing is sure."""
    clauses, run = [], {""}
    for part in [*regex_parser.parse(pattern), None]:
        more = part and literals([part])
        if more and len(run) * len(more) <= 100:
            run = {a + b for a in run for b in more}
            continue
        if all(len(text) >= 3 for text in run):
            clauses.append([sorted({text[i:i + 3] for i in range(len(text) - 2)}) for text in sorted(run)])
        run = more or {""}
    return clauses


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(key, kinds)``: which rules a document can match, from the postings of the rules' trigrams.

    The index holds a posting for each document and each trigram that some rule
    asks for.  An alternative is met by the documents in the postings of all its
    trigrams, and a rule by those that meet an alternative of each clause.
    """
    needs = [(rule.kind, c, a, trigram, len(trigrams), len(query)) for rule in rules for query in [trigram_query(rule.pattern)]
             for c, clause in enumerate(query) for a, trigrams in enumerate(clause) for trigram in trigrams]
    wanted = docs.sparkSession.createDataFrame(needs, "kind string, clause int, choice int, trigram string, trigrams int, clauses int")
    folded = docs.select("key", F.lower("text").alias("text"))
    asked = sorted({need[3] for need in needs})
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in asked]))
    postings = folded.select("key", F.explode(held).alias("trigram")).distinct()
    met = (postings.join(F.broadcast(wanted), "trigram").groupBy("key", "kind", "clause", "choice", "trigrams", "clauses")
           .count().where("count = trigrams").select("key", "kind", "clause", "clauses").distinct())
    return (met.groupBy("key", "kind", "clauses").count().where("count = clauses")
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as ``(start, order, end, kind)``, in code points.

    Starts follow from the lengths of the matches and of the text between them.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"))
    none = F.expr("cast(array() as array<struct<start int, rank int, end int, kind string>>)")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), (start + m["size"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(F.coalesce(start + m["size"], start).alias("at"),
                        F.when(m["value"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id",
                 text_col: str = "text", out: str = "spans") -> DataFrame:
    """Add ``out``: all matches in the whole text as ``array<struct<start, rank, end, kind>>`` by start, then rule order.

    Only documents that the trigram index names are searched for a rule; a rule
    whose pattern has no sure trigram is tried on every document.  A null text
    has no matches.  Rows that share an id share index entries, which can only
    add searches.  An existing column ``out`` is replaced.
    """
    keyed = docs.withColumn("_key", F.xxhash64(id_col))
    named = candidates(keyed.select(F.col("_key").alias("key"), F.col(text_col).alias("text")), rules).withColumnsRenamed({"key": "_key", "kinds": "_kinds"})
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.expr("cast(array() as array<struct<start int, rank int, end int, kind string>>)")
    found = []
    for order, rule in enumerate(rules):
        possible = text.rlike(rule.pattern)
        if trigram_query(rule.pattern):
            possible = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False)) & possible
        found.append(F.when(possible, matches(text, rule, order)).otherwise(none))
    return keyed.join(named, "_key", "left").withColumn(out, F.array_sort(F.concat(*found))).drop("_key", "_kinds")
