r"""Finds personal data, and the terms that would give it away once it is taken out.

Addresses, phone and card numbers are found by their form. Each found value is a protected
entity, and so are all addresses of one mail domain together. How strongly a term reveals one is estimated from the corpus. What lies around entity
e counts by its differing contexts, all else by differing texts: with n(e) the contexts of e,
n(t, e) those that hold term t, n(t) these and the texts that hold t elsewhere only, and N the
contexts of e and the texts without e,

    disclosure = 1 + log(n(t, e) / n(t)) / log(N / n(e))

is 1 for a term that occurs with the entity only and falls to 0 for one that occurs with it
by chance. Copies of a text or of a context change none of these counts. In documents
that mention the entity, terms from the lower threshold on are generalised, and those from
the upper one on are removed.

All of it is DataFrame expressions. A null text reads as empty and has no spans; repeated
rows are searched each on its own; spans are in code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.corpus import saved, table

KINDS = ("email", "ip", "card", "phone", "generalised", "removed")
#: Possessive loops and the look at the character before a match keep long runs of digits or letters cheap.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"\p{L}{3,}+"
SPAN = "struct<start:int,end:int,value:string>"
#: Matches that are placed together, and characters of text that are looked up together.
PIECE, BLOCK = 512, 4096
#: Stands for what lies outside a text; no character has this code.
OUTSIDE = "\uffff"


@dataclass(frozen=True)
class Disclosure:
    """``support``: in how many differing contexts of an entity a term must occur. ``reach``: characters of context on either side."""

    support: int = 3
    reach: int = 80
    generalise: float = 0.8
    remove: float = 0.95


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often and deep ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str) -> Column:
    """Start, end and value of each match: the texts between matches tell where they lie.

    Matches are placed in pieces, so that no long list is copied at each of very many matches.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.zip_with(F.split(text, pattern), hits, lambda gap, hit: F.struct(F.char_length(gap).alias("gap"), hit.alias("hit"))), lambda s: s.hit.isNotNull())

    def start(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(kind).alias("spans"))

    def add(sofar: Column, step: Column) -> Column:
        begin = sofar.at + step.gap
        end = begin + F.char_length(step.hit)
        return F.struct(end.alias("at"), F.concat(sofar.spans, F.array(F.struct(begin.alias("start"), end.alias("end"), step.hit.alias("value")))).alias("spans"))

    def add_piece(sofar: Column, piece: Column) -> Column:
        return F.aggregate(
            piece, start(sofar.at, f"array<{SPAN}>"), add,
            lambda done: F.struct(done.at.alias("at"), F.concat(sofar.spans, F.array(done.spans)).alias("spans")),
        )

    def placed(steps: Column) -> Column:
        pieces = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / PIECE).cast("int")), lambda k: F.slice(steps, k * PIECE + 1, PIECE))
        return F.aggregate(pieces, start(F.lit(0), f"array<array<{SPAN}>>"), add_piece, lambda done: F.flatten(done.spans))

    return bound(steps, placed)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the check sum of card numbers."""

    def weighed(sign: Column, place: Column) -> Column:
        doubled = sign.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.split(F.reverse(number), ""), weighed), F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def personal_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind of personal data that show by their form."""
    none = F.array().cast(f"array<{SPAN}>")
    has_digit = text.rlike("[0-9]")
    count = lambda s: F.length(digits(s.value))
    return {
        "email": F.when(text.contains("@"), located(text, EMAIL)).otherwise(none),
        "ip": F.when(has_digit, F.filter(located(text, IP), lambda s: s.value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))).otherwise(none),
        "card": F.when(has_digit, F.filter(located(text, CARD), lambda s: F.when(count(s).between(14, 19), passes_luhn(digits(s.value))).otherwise(False))).otherwise(none),
        "phone": F.when(text.contains("+"), F.filter(located(text, PHONE), lambda s: count(s).between(10, 15))).otherwise(none),
    }


def marked(spans: dict[str, Column]) -> Column:
    """All spans as one array of (start, kind, end, value), ordered by start and then by kind."""

    def of_kind(found: Column, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(s.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s.end.alias("end"), s.value.alias("value")))

    each = [of_kind(found, kind) for kind, found in spans.items()]
    return F.array_sort(F.concat(*each))


def contexts(text: Column, spans: Column, reach: int) -> Column:
    """(entity, context) of each span: the words within ``reach`` characters on either side, in lower case.

    A long text is cut into overlapping blocks first, so that no span is searched for from its beginning.
    """
    # one character more on either side tells whether a word is cut there; such words are left out
    edge = reach + 1
    whole = F.concat(F.lit(OUTSIDE * reach + " "), text, F.lit(" " + OUTSIDE * reach))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.char_length(text) / BLOCK).cast("int")), lambda k: F.substring(whole, k * BLOCK + 1, F.lit(BLOCK + 2 * edge)))

    def near(blocks: Column, span: Column) -> Column:
        # in its block, a place lies ``edge`` characters further on
        before = F.substring(F.get(blocks, F.floor(span.start / BLOCK).cast("int")), span.start % BLOCK + 1, F.lit(edge))
        after = F.substring(F.get(blocks, F.floor(span.end / BLOCK).cast("int")), span.end % BLOCK + edge + 1, F.lit(edge))
        words = F.lower(F.regexp_replace(F.translate(F.concat(before, span.value, after), OUTSIDE, ""), r"^\p{L}++|(?<!\p{L})\p{L}++$", ""))
        return F.struct(F.lower(span.value).alias("entity"), F.regexp_replace(words, r"[^\s\p{L}]++\S*+", " ").alias("context"))

    return bound(blocks, lambda cut: F.transform(spans, lambda span: near(cut, span)))


def disclosing_terms(docs: DataFrame, found: DataFrame, rule: Disclosure) -> DataFrame:
    """(doc_id, terms) of the documents that mention an entity: each term with its disclosure."""
    with_spans = docs.join(found.where(F.size("spans") > 0), "doc_id")
    mentions = with_spans.select("doc_id", F.explode(contexts(F.col("text"), F.col("spans"), rule.reach)).alias("near")).select("doc_id", "near.*")
    # addresses of one mail domain are an entity together, so that a rare address has contexts to learn from
    domain = F.regexp_extract("entity", "@.*", 0)
    mentions = mentions.select("doc_id", F.explode(F.when(domain == "", F.array("entity")).otherwise(F.array("entity", domain))).alias("entity"), "context")
    mentions = saved(mentions, "disclosure")
    firsts = saved(docs.groupBy(F.md5("text").alias("print")).agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "disclosure")
    differing = mentions.join(firsts, "doc_id", "left_semi")
    entities = differing.groupBy("entity").agg(F.count_distinct("context").alias("n_entity"), F.count_distinct("doc_id").alias("texts_entity"))
    entities = saved(entities.where(F.col("n_entity") >= rule.support), "disclosure")
    terms = F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(TERM), F.lit(0))))
    pairs = (
        differing.join(entities, "entity").select("entity", "doc_id", F.xxhash64("context").alias("context"), terms.alias("term"))
        .groupBy("entity", "term").agg(F.count_distinct("context").alias("n_both"), F.count_distinct("doc_id").alias("texts_both"))
        .where(F.col("n_both") >= rule.support).join(entities, "entity")
    )
    pairs = saved(pairs, "disclosure")
    words = docs.join(firsts, "doc_id", "left_semi").select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    spread = words.groupBy("term").agg(F.count("*").alias("texts_term"))
    n_term = F.col("texts_term") - F.col("texts_both") + F.col("n_both")
    n_all = F.lit(firsts.count()) - F.col("texts_entity") + F.col("n_entity")
    told = 1 + F.log(F.col("n_both") / n_term) / F.log(F.greatest(n_all / F.col("n_entity"), F.lit(2.0)))
    strong = pairs.join(spread, "term").select("entity", "term", told.alias("told")).where(F.col("told") >= rule.generalise)
    return (
        mentions.select("doc_id", "entity").distinct().join(strong, "entity")
        .groupBy("doc_id", "term").agg(F.max("told").alias("told"))
        .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("term", "told"))).alias("terms"))
    )


def find_personal_data(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """(doc_id, base, spans): the spans that show by their form, and these with the disclosing terms'."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = saved(docs.select("doc_id", marked(personal_spans(F.col("text"))).alias("spans")), "personal")
    terms = disclosing_terms(docs, found, rule)
    told = lambda span: F.col("terms")[F.lower(span.value)]
    words = located(F.col("text"), TERM)
    added = docs.join(terms, "doc_id").select(
        "doc_id",
        marked({
            "generalised": F.filter(words, lambda s: told(s) < rule.remove),
            "removed": F.filter(words, lambda s: told(s) >= rule.remove),
        }).alias("added"),
    )
    inside = lambda span: F.exists("spans", lambda base: (base.start < span.end) & (span.start < base.end))
    more = F.coalesce(F.filter("added", lambda s: ~inside(s)), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))
    return found.join(added, "doc_id", "left").select("doc_id", F.col("spans").alias("base"), F.array_sort(F.concat("spans", more)).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, and removed terms left out."""
    names = F.array(*(F.lit("" if kind == "removed" else f"[{kind}]") for kind in KINDS))

    def cut(sofar: Column, span: Column) -> Column:
        kept = F.substring(text, sofar.at + 1, span.start - sofar.at)
        step = F.struct(span.end.alias("at"), F.concat(sofar.out, kept, F.get(names, span.kind)).alias("out"))
        return F.when(span.start >= sofar.at, step).otherwise(F.struct(F.greatest(sofar.at, span.end).alias("at"), sofar.out.alias("out")))

    whole = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, whole, cut, lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.char_length(text))))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def run_find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = find_personal_data(table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s.kind == k)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:4])),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
