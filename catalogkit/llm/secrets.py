"""Secret scans over an inverted index of trigrams.

Every rule is a regular expression. A text can match it only if it holds
certain runs of three characters, so the parse tree of the expression gives a
Boolean query over trigrams. One scan
lists, for the trigrams that any rule needs, the texts that hold them; the
postings are intersected within a clause and united over the clauses; only the
texts left are matched against the expression. A rule without mandatory
trigrams, such as a run of hexadecimal digits, is matched against every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm.corpus import LOWER, ascii_lower, table, unused_name
from catalogkit.operators.common import materialize


# Spans of secrets that are sent to every task, with their texts' keys about 150 bytes
# each; more of them are joined by a shuffle.
SENT_SPANS = 500_000
# Stands for anything in the texts that an expression may match.
GAP = "\0"
# Alternatives of an expression that are told apart; more of them become a gap.
MAX_ALTERNATIVES = 64


def matched_words(tree: regex_parser.SubPattern) -> set[str]:
    """What a parsed expression matches: alternatives made of literal words and gaps."""
    found = {""}
    for kind, value in tree:
        match str(kind):
            case "LITERAL":
                words = {chr(value)}
            case "SUBPATTERN":
                words = matched_words(value[-1])
            case "ATOMIC_GROUP":
                words = matched_words(value)
            case "BRANCH":
                words = set().union(*map(matched_words, value[1]))
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
                least, most, repeated = value
                once = matched_words(repeated)
                words = once if least == 1 == most else {""} | once if most == 1 else {w + GAP for w in once} if least else {GAP}
            case "AT" | "ASSERT" | "ASSERT_NOT":
                words = {""}
            case _:
                words = {GAP}
        longer = {a + b for a in found for b in words}
        found = longer if len(longer) <= MAX_ALTERNATIVES else {a + GAP for a in found}
    return found


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.

    ``pattern`` finds candidates from left to right without overlap. Those
    whose group number ``group`` (0: the whole match) has fewer than
    ``min_chars`` characters are dropped.
    """

    kind: str
    pattern: str
    group: int
    min_chars: int

    def trigram_query(self) -> list[list[str]]:
        """An OR of ANDs: the trigrams, in lower case, that each alternative demands; empty if one demands none."""
        clauses = {tuple(sorted({w[i:i + 3].translate(LOWER) for w in words.split(GAP) for i in range(len(w) - 2)}))
                   for words in matched_words(regex_parser.parse(self.pattern))}
        return sorted(map(list, clauses)) if all(clauses) else []


RULES = (
    SecretRule("assign",
               r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs would be dropped anyway; asking for 16 finds the same spans.
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in as many passes as the array's length has bits."""
    def double(state: Column, step: Column) -> Column:
        earlier = F.slice(state, 1, F.size(state) - step)
        later = F.slice(state, step + 1, F.size(state))
        return F.when(F.size(state) > step, F.concat(F.slice(state, 1, step), F.zip_with(later, earlier, combine))).otherwise(state)

    return F.aggregate(F.lit([1 << i for i in range(31)]), values, double)


def spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Array of (start, rank, end, kind) of a rule's matches, in code points.

    The pieces between the matches and the matches themselves alternate, so
    running sums of their lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(found))
    ends = running(F.zip_with(gaps, found, lambda gap, hit: F.char_length(gap) + F.char_length(hit)), lambda a, b: a + b)
    places = F.arrays_zip(ends.alias("end"), found.alias("hit"), judged.alias("value"))
    kept = F.transform(
        F.filter(places, lambda p: F.char_length(p["value"]) >= rule.min_chars),
        lambda p: F.struct((p["end"] - F.char_length(p["hit"])).alias("start"), F.lit(rank).alias("rank"),
                           p["end"].alias("end"), F.lit(rule.kind).alias("kind")))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), kept).otherwise(empty)


def trigram_candidates(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Rows (key, kinds): the texts that satisfy each rule's trigram query.

    ``index`` has a text's key and the array of needed trigrams that it holds;
    exploded, it is the posting table (trigram, key). A clause is satisfied
    where a text stands in the postings of all of its trigrams.
    """
    clauses = [(r.kind, f"{r.kind} {i}", t, len(c)) for r in rules
               for i, c in enumerate(r.trigram_query()) for t in c]
    if not clauses:
        return index.select("key", F.array().cast("array<string>").alias("kinds")).limit(0)
    terms = index.sparkSession.createDataFrame(clauses, "kind string, clause string, trigram string, needed long")
    postings = index.select("key", F.explode("trigrams").alias("trigram"))
    return (postings.join(F.broadcast(terms), "trigram")
            .groupBy("key", "kind", "clause").agg(F.countDistinct("trigram").alias("held"), F.first("needed").alias("needed"))
            .where("held = needed")
            .groupBy("key").agg(F.collect_set("kind").alias("kinds"))
            # Stored, so that Spark can split a join task that a frequent text fills.
            .transform(materialize, "secret_candidates"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: id, text_key, and the array ``secrets``.

    ``secrets`` has (start, rank, end, kind) ordered by start, then by the
    rule's place in ``rules``; start and end count code points, end excluded.
    ``text_key`` is the MD5 of the text. Null texts count as empty and hold no
    secret. Rows that repeat an id or a text, or lack an id, are scanned like
    any other. Other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = rows.withColumn("key", F.md5(F.col("body").cast("binary")))
    needed = sorted({t for r in rules for clause in r.trigram_query() for t in clause})
    indexed = [r for r in rules if r.trigram_query()]
    ranks = {r.kind: i for i, r in enumerate(rules)}
    low = ascii_lower(F.col("body"))
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("low"), F.lit(t)), F.lit(t)) for t in needed])) \
        if needed else F.array().cast("array<string>")
    everywhere = F.flatten(F.array(*[spans(F.col("body"), r, ranks[r.kind]) for r in rules if r not in indexed])) \
        if len(indexed) < len(rules) else F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    index = (rows.withColumn("low", low).select("id", "key", held.alias("trigrams"), everywhere.alias("scanned"))
             .transform(materialize, "trigram_index"))
    if not indexed:
        return index.select(F.col("id").alias(id_col), F.col("key").alias("text_key"), F.array_sort("scanned").alias("secrets"))
    candidates = trigram_candidates(index, rules)
    checked = F.flatten(F.array(*[
        F.when(F.array_contains("kinds", r.kind), spans(F.col("body"), r, ranks[r.kind]))
        .otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")) for r in indexed]))
    verified = (rows.select("key", "body").join(candidates, "key")
                .select("key", checked.alias("checked")).where(F.size("checked") > 0)
                .dropDuplicates(["key"]).transform(materialize, "verified_secrets"))
    return (index.join(verified, "key", "left")
            .select(F.col("id").alias(id_col), F.col("key").alias("text_key"),
                    F.array_sort(F.concat("scanned", F.coalesce("checked", F.array()))).alias("secrets")))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets.

    Where spans overlap, the earlier one is replaced and the later one only
    from where the earlier ends.
    """
    # Four bytes for each character, so that a piece is found without reading all before it.
    # The letter before each piece keeps a byte order mark at its start from being dropped.
    def piece(wide: Column, start: Column, end: Column) -> Column:
        return F.substring(F.decode(F.concat(F.encode(F.lit("x"), "UTF-32"), F.substring(wide, start * 4 + 1, (end - start) * 4)), "UTF-32"),
                           F.lit(2), end - start)

    done = running(F.transform(secrets, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    before = F.concat(F.array(F.lit(0)), done)

    def masked(known: Column) -> Column:
        """``known`` holds what all pieces need, worked out once."""
        parts = F.transform(F.arrays_zip(secrets.alias("span"), F.slice(known["before"], 1, F.size(secrets)).alias("at")), lambda p: F.when(
            p["span"]["end"] > p["at"],
            F.concat(piece(known["wide"], p["at"], F.greatest(p["at"], p["span"]["start"])), F.lit("<"), p["span"]["kind"], F.lit(">"))))
        return F.concat(F.array_join(parts, ""), piece(known["wide"], F.element_at(known["before"], -1), known["length"]))

    known = F.struct(F.encode(text, "UTF-32").alias("wide"), before.alias("before"), F.char_length(text).alias("length"))
    return F.when(F.size(secrets) > 0, F.transform(F.array(known), masked)[0]).otherwise(text)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, and their places."""
    found = find_secrets(table(spark, sf_dir, "documents"))
    as_text = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(r.kind) for r in RULES]
    return found.select("doc_id", *counts, F.sha2(as_text.cast("binary"), 256).alias("base_sha256"), as_text.alias("spans"))


def mask_documents(docs: DataFrame, text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in its texts replaced by its kind; null texts stay null."""
    name = unused_name(docs, "found_secrets")
    found = (find_secrets(docs.select(F.lit(None).alias("id"), F.col(f"`{text_col}`").alias("body")), "id", "body", rules)
             .where(F.size("secrets") > 0).dropDuplicates(["text_key"]).select(F.struct("text_key", "secrets").alias(name))
             .transform(materialize, "found_secrets"))
    # Few texts hold secrets. Sent to every task, they leave all texts where they are.
    if (found.agg(F.sum(F.size(f"{name}.secrets"))).first()[0] or 0) <= SENT_SPANS:
        found = F.broadcast(found)
    text = F.col(f"`{text_col}`")
    masked = F.when(F.col(name).isNull(), text).otherwise(mask_secrets(text, F.col(f"{name}.secrets")))
    return (docs.join(found, F.md5(text.cast("binary")) == F.col(f"{name}.text_key"), "left")
            .select(*[masked.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]))
