"""Personal data in texts, and the terms that give it away.

Addresses of mail and networks, card and phone numbers are found by their form.
A term can reveal one of them just as well, such as a name that never stands
far from the same mail address. The corpus tells which terms do: information
theory measures what a term says about a value as their pointwise mutual
information, and what there is to say as the value's own information. A
term that gives away too large a share is generalised to its beginning, if
that says little enough, and else removed, wherever it occurs.

Everything is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.workspace import cut_lineage

#: A value's term is revealing from this share of the value's information on ...
DISCLOSURE = 0.9
#: ... if they stand together in at least this many different contexts.
LEAST_CONTEXTS = 3
#: ... that share at most this part of their terms on average; those of near copies share more.
MOST_SHARED = 0.5
#: Characters on both sides of a value that are its context.
CONTEXT_CHARS = 80
#: Letters that a generalised term keeps.
KEPT_LETTERS = 3
#: Tables with more rows than this are joined by shuffling them.
MOST_SENT_ROWS = 200_000

# Possessive repeats and look-behinds keep long runs of one character linear.
_MAIL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: A term: three letters or more between blanks, brackets, quotes and punctuation.
_BEFORE, _LETTERS, _AFTER = r"""(?<![^\s("'\[])""", r"[^\x00-@\[-`{-\x7F]{3,}+", r"""(?=[.,;:!?)"'\]]*+(?:\s|$))"""
TERM = _BEFORE + _LETTERS + _AFTER

_POWERS = [2**k for k in range(31)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array: element i becomes the sum of elements 0 to i, in log n passes.

    ``add(later, earlier)`` is an associative sum of two elements.
    """

    def one_pass(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda x, i: F.when(i >= step, add(x, F.get(sums, i - step))).otherwise(x))

    steps = F.array(*map(F.lit, _POWERS))
    return _let(values, lambda v: F.aggregate(F.filter(steps, lambda step: step < F.size(v)), v, one_pass))


def located(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern`` with their places in code points: array of (value, start, end)."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    length = F.char_length
    steps = F.zip_with(
        gaps,
        values,
        lambda gap, value: F.struct(value.alias("value"), (length(gap) + F.coalesce(length(value), F.lit(0))).alias("end")),
    )
    ends = running(steps, lambda x, before: F.struct(x["value"].alias("value"), (x["end"] + before["end"]).alias("end")))
    return F.transform(
        F.filter(ends, lambda x: x["value"].isNotNull()),
        lambda x: F.struct(x["value"].alias("value"), (x["end"] - length(x["value"])).alias("start"), x["end"].alias("end")),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


#: The pattern of each kind of personal data, what a match must fulfil, and a quick test
#: that every text with such a match passes. It spares most texts the slow patterns.
KINDS: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda value: F.lit(True), lambda text: text.contains("@")),
    "ip": (IP, lambda value: value.rlike(rf"^(?:{_PART}\.){{3}}{_PART}$"), lambda text: text.rlike(r"\.[0-9]++\.[0-9]++\.")),
    "card": (
        CARD,
        lambda value: F.char_length(_digits(value)).between(13, 19) & _passes_luhn(_digits(value)),
        lambda text: text.rlike("[0-9](?:[ -]?[0-9]){12}"),
    ),
    "phone": (PHONE, lambda value: F.char_length(_digits(value)).between(9, 15), lambda text: text.contains("+")),
}


def _spans(kind: str, found: Column, replacement: Callable[[Column], Column]) -> Column:
    def span(x: Column) -> Column:
        fields = [F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")]
        return F.struct(*fields, x["value"].alias("value"), replacement(x["value"]).alias("replacement"))

    return F.transform(found, span)


def personal_data(text: Column) -> Column:
    """Spans (kind, start, end, value, replacement) by kind, then start, as KINDS lists them."""

    def spans(kind: str) -> Column:
        pattern, valid, possible = KINDS[kind]
        found = F.filter(located(text, F.lit(pattern)), lambda x: valid(x["value"]))
        return F.when(~possible(text), F.array()).otherwise(_spans(kind, found, lambda _: F.lit(f"[{kind}]")))

    return F.concat(*map(spans, KINDS))


def _forms(text: Column) -> Column:
    """The distinct terms of a text, and the beginnings that they can be generalised to."""
    terms = F.regexp_extract_all(text, F.lit(TERM), F.lit(0))
    return _let(terms, lambda t: F.array_distinct(F.concat(t, F.transform(t, _beginning))))


def _beginning(term: Column) -> Column:
    return F.concat(F.substring(term, 1, KEPT_LETTERS), F.lit("*"))


def revealing_terms(docs: DataFrame, limit: float = DISCLOSURE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """Terms of ``docs`` (text, spans) that reveal a value in ``spans``: term and replacement.

    A value's context that occurs again, as in copies of a text, counts once. A
    value whose contexts are mostly alike, as in near copies, tells nothing.
    """
    spans = docs.select("text", F.explode("spans").alias("span")).select("text", "span.*")
    start = F.greatest(F.col("start") - CONTEXT_CHARS, F.lit(0))
    # Words that the context's ends may cut are left out.
    left = F.regexp_replace(F.substring("text", start + 1, F.col("start") - start), r"^\S+", "")
    right = F.regexp_replace(F.substring("text", F.col("end") + 1, F.lit(CONTEXT_CHARS)), r"\S+$", "")
    contexts = (
        spans.select(F.concat("kind", F.lit(":"), "value").alias("value"), F.concat(left, F.lit(" "), right).alias("context"))
        .distinct()
        .select("value", _forms(F.col("context")).alias("forms"))
    )
    contexts = cut_lineage(contexts)
    pairs = contexts.select("value", F.explode("forms").alias("form")).groupBy("value", "form").agg(F.count("*").alias("n_both"))
    pairs = cut_lineage(pairs)
    # Of how many contexts an average term of them is part.
    shared = F.sum(F.col("n_both") * F.col("n_both")) / F.sum("n_both")
    values = (
        contexts.groupBy("value")
        .agg(F.count("*").alias("n_value"))
        .where(F.col("n_value") >= least_contexts)
        .join(pairs.where(~F.endswith("form", F.lit("*"))).groupBy("value").agg(shared.alias("shared")), "value")
        .where(F.col("shared") <= MOST_SHARED * F.col("n_value"))
        .drop("shared")
    )
    together = pairs.where(F.col("n_both") >= least_contexts).join(values, "value")
    together = cut_lineage(together)
    wanted = cut_lineage(together.select("form").distinct())
    n_wanted = wanted.count()
    if not n_wanted:
        return wanted.select(F.col("form").alias("term"), F.col("form").alias("replacement"))
    every = docs.select(F.explode(_forms(F.col("text"))).alias("form"))
    if n_wanted <= MOST_SENT_ROWS:
        every = every.join(F.broadcast(wanted), "form", "left_semi")
    n_docs = docs.count()
    told = F.log(n_docs * F.col("n_both") / (F.col("n_value") * F.col("n_form")))
    shares = (
        together.join(every.groupBy("form").agg(F.count("*").alias("n_form")), "form")
        .where(F.col("n_value") < n_docs)
        .select("value", "form", (told >= limit * F.log(n_docs / F.col("n_value"))).alias("reveals"))
    )
    shares = cut_lineage(shares)
    beginnings = shares.select("value", F.col("form").alias("beginning"), F.col("reveals").alias("too_much"))
    terms = shares.where(F.col("reveals") & ~F.endswith("form", F.lit("*"))).withColumn("beginning", _beginning(F.col("form")))
    return (
        terms.join(beginnings, ["value", "beginning"])
        .groupBy(F.col("form").alias("term"), "beginning")
        .agg(F.bool_or("too_much").alias("too_much"))
        .select("term", F.when(F.col("too_much"), "[removed]").otherwise(F.col("beginning")).alias("replacement"))
    )


def _with_terms(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """``docs`` (text, spans) with a span of kind ``term`` added for each revealing term in a text."""
    revealing = cut_lineage(revealing)
    count = revealing.count()
    if not count:
        return docs
    key = F.md5("text")
    terms = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))
    hits = (
        docs.select(key.alias("key"), F.explode(terms).alias("term"))
        .join(F.broadcast(revealing) if count <= MOST_SENT_ROWS else revealing, "term")
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_set(F.struct("term", "replacement"))).alias("terms"))
    )
    hits = cut_lineage(hits)
    if hits.count() <= MOST_SENT_ROWS:
        hits = F.broadcast(hits)
    pattern = F.concat(F.lit(f"{_BEFORE}(?:"), F.array_join(F.map_keys("terms"), "|"), F.lit(f"){_AFTER}"))
    more = _spans("term", located(F.col("text"), pattern), lambda value: F.col("terms")[value])
    joined = docs.withColumn("key", key).join(hits, "key", "left")
    return joined.select(*docs.columns[:-1], F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", more)).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced; of spans that overlap, the first one's replacement stays."""

    def joined(ordered: Column, reach: Column) -> Column:
        def piece(x: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reach, i - 1), F.lit(0))
            kept = F.substring(text, before + 1, F.greatest(x["start"] - before, F.lit(0)))
            return F.concat(kept, F.when(x["start"] >= before, x["replacement"]).otherwise(""))

        rest = F.substring(text, F.coalesce(F.get(reach, F.size(reach) - 1), F.lit(0)) + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(ordered, piece), ""), rest)

    by_start = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    return _let(by_start, lambda s: _let(running(s["end"], F.greatest), lambda reach: joined(s, reach)))


def sanitise(docs: DataFrame, limit: float = DISCLOSURE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """Find personal data and revealing terms in every row of ``docs`` (doc_id, text).

    Returns doc_id, ``spans`` (kind, start, end, value and replacement; places
    in code points, kinds in the order email, ip, card, phone, term) and
    ``sanitised``, the text with all spans replaced. A null text is an empty
    one, without spans. Repeated rows and null doc_ids are kept as they are; other
    columns are ignored. No documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).withColumn("spans", personal_data(F.col("text")))
    found = _with_terms(found, revealing_terms(found, limit, least_contexts))
    return found.select("doc_id", "spans", sanitised(F.col("text"), F.col("spans")).alias("sanitised"))
