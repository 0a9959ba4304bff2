"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  The words
of texts that hold them are then weighed by what the corpus says: a word that occurs almost only
together with one address or number reveals it even when that itself is removed,
wherever it stands in a text that holds the value.
How strongly is measured as the pointwise mutual information of the two, as a share
of the information in the protected value.  Everything is built from column
functions; positions are counted in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sizes import sent_if_small

# Possessive quantifiers and look-behinds only keep the search linear in long runs; the matches are those of the plain
# patterns [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and so on, leftmost first and without overlaps.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
KINDS = ("email", "ip", "card", "phone", "term")  # in the order of reports
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
WORD = r"\p{L}{4,}+"


def matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """Every match of ``pattern`` in ``text`` with its place, from the lengths of the matches and of what lies between."""
    found = F.arrays_zip(F.slice(F.split(text, pattern), 1, F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPAN})").alias("spans"))

    def add(state: Column, match: Column) -> Column:
        first = state["at"] + F.length(match["gap"])
        last = first + F.length(match["value"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"), match["value"].alias("value"))
        return F.struct(last.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

    return F.aggregate(found, start, add, lambda state: state["spans"])


def base_spans(text: Column) -> Column:
    """Spans of addresses and numbers in ``text``, by kind and place; null and empty texts have none.

    IP parts are at most 255, cards have 13 to 19 digits that pass the Luhn check, and
    phones 9 to 15 digits.  A match that fails this is dropped and not searched again.
    """
    digits = lambda span: F.regexp_replace(span["value"], "[^0-9]", "")
    none = F.expr(f"cast(array() as {SPAN})")
    has_digit = text.rlike("[0-9]")
    card = lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s))
    return F.concat(
        F.when(F.contains(text, F.lit("@")), matches(text, EMAIL, "email")).otherwise(none),
        F.when(has_digit, F.filter(matches(text, IP, "ip"), lambda s: s["value"].rlike(IP_PARTS))).otherwise(none),
        F.when(has_digit, F.filter(matches(text, CARD, "card"), card)).otherwise(none),
        F.when(F.contains(text, F.lit("+")), F.filter(
            matches(text, PHONE, "phone"), lambda s: F.length(digits(s)).between(9, 15))).otherwise(none))


def beside(text: Column, spans: Column, reach: int) -> Column:
    """For each span the text up to ``reach`` code points before and after it, and where that begins."""
    def around(span: Column) -> Column:
        first = F.greatest(span["start"] - reach, F.lit(0))
        return F.struct(F.lower(span["value"]).alias("value"), first.alias("start"),
                        F.concat(F.substring(text, first + 1, span["start"] - first), F.repeat(F.lit(" "), span["end"] - span["start"]),
                                 F.substring(text, span["end"] + 1, F.lit(reach))).alias("context"))
    return F.transform(spans, around)


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with blanks in place of all ``spans``; every other character stays where it is."""
    def blank(state: Column, span: Column) -> Column:
        first = F.greatest(span["start"], state["at"])
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"),
                        F.concat(state["out"], F.substring(text, state["at"] + 1, first - state["at"]),
                                 F.repeat(F.lit(" "), F.greatest(span["end"] - first, F.lit(0)))).alias("out"))

    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), blank,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def places_of(text: Column, terms: Column) -> Column:
    """Every place in ``text`` of the words that are in ``terms`` when written in small letters."""
    written = F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), lambda word: F.array_contains(terms, F.lower(word)))
    return matches(text, F.concat(F.lit(r"(?<!\p{L})(?=\p{L})(?:"), F.array_join(written, "|"), F.lit(r")(?!\p{L})")), "term")


def information_share(both: Column, with_term: Column, with_entity: Column, total: int) -> Column:
    """What a word says about a value, as a share of the value's information: 1 - log p(value | word) / log p(value)."""
    given_term = F.ln(F.least(both / with_term, F.lit(1.0)))
    return 1 - F.try_divide(given_term, F.ln(with_entity / F.lit(float(total or 1))))


def sketch(text: Column) -> Column:
    """A number that copies of a text share, and near-copies mostly: the least hash of any three words in a row."""
    triples = F.regexp_extract_all(text, F.lit(r"(?<!\p{L})(?=(\p{L}++\P{L}++\p{L}++\P{L}++\p{L}++))\p{L}++"), F.lit(1))
    return F.coalesce(F.array_min(F.transform(triples, lambda t: F.xxhash64(t))), F.xxhash64(text))


def distinct_words(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def revealing_terms(texts: DataFrame, found: DataFrame, threshold: float, support: int, broadcast_terms: int) -> DataFrame:
    """``(row, terms)``: for texts that hold protected values, the words that reveal these.

    ``texts`` is (text) of the whole corpus, ``found`` (row, contexts, rest, sketch).
    A word qualifies when it stands beside the value in at least ``support`` different
    contexts, or anywhere in as many different texts, so copies of one text prove
    nothing, and its information about the value is at least ``threshold`` of the
    value's own.
    """
    contexts = found.select("row", F.explode("contexts").alias("c")).select("row", "c.*")
    held = contexts.select("row", F.col("value").alias("entity")).distinct().checkpoint()
    with_entity = held.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")).checkpoint()
    total, most = texts.count(), with_entity.agg(F.coalesce(F.max("with_entity"), F.lit(0))).first()[0]

    def may_reveal(with_value: Column) -> Column:  # even if every text with the rarer of the two had both
        return information_share(F.least("with_term", with_value), F.col("with_term"), with_value, total) >= threshold

    with_term = texts.select(F.explode(distinct_words(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("with_term")).filter(may_reveal(F.lit(most))).checkpoint()
    near = contexts.select("row", F.col("value").alias("entity"), F.xxhash64("context").alias("context"),
                           F.explode(distinct_words(F.col("context"))).alias("term"))
    beside = near.groupBy("entity", "term").agg(F.count_distinct("context").alias("seen"), F.count_distinct("row").alias("both"))
    several = held.join(with_entity.filter(F.col("with_entity") >= support), "entity").checkpoint()
    words = found.join(several.select("row").distinct(), "row", "left_semi").select("row", "sketch", F.explode(distinct_words(F.col("rest"))).alias("term"))
    anywhere = words.join(with_term.filter(F.col("with_term") >= support), "term").join(several, "row").filter(
        may_reveal(F.col("with_entity"))).groupBy("entity", "term").agg(F.count_distinct("sketch").alias("seen"), F.count(F.lit(1)).alias("both"))
    pairs = beside.unionByName(anywhere).filter(F.col("seen") >= support).groupBy("entity", "term").agg(F.max("both").alias("both"))
    revealing = pairs.join(with_entity, "entity").join(with_term, "term").filter(
        information_share(F.col("both"), F.col("with_term"), F.col("with_entity"), total) >= threshold)
    of_entity = revealing.groupBy("entity").agg(F.collect_set("term").alias("terms")).checkpoint()
    return held.join(sent_if_small(of_entity, broadcast_terms // 10), "entity").groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 80, threshold: float = 0.9,
                       support: int = 3, broadcast_terms: int = 1_000_000) -> DataFrame:
    """``(id_col, spans)`` of every row of ``docs``: its personal data and revealing words, by kind and then place.

    Spans are code points, the end exclusive.  Null and empty texts have an empty
    list; repeated rows each keep their own result row; other columns are ignored.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = texts.withColumn("spans", base_spans(F.col("text"))).select(
        "id", "spans", beside(F.col("text"), F.col("spans"), reach).alias("contexts"),
        F.when(F.size("spans") > 0, blanked(F.col("text"), F.col("spans"))).alias("rest")).withColumn(
        "row", F.monotonically_increasing_id()).withColumn("sketch", F.when(F.col("rest").isNotNull(), sketch(F.col("rest")))).checkpoint()
    terms = revealing_terms(texts, found, threshold, support, broadcast_terms).checkpoint()
    places = F.transform(places_of(F.col("rest"), F.col("terms")), lambda t: F.struct(
        t["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end"), F.lower(t["value"]).alias("value")))
    more = F.when(F.col("terms").isNotNull(), places)
    return found.drop("contexts", "sketch").join(sent_if_small(terms, broadcast_terms // 10), "row", "left").select(
        F.col("id").alias(id_col), F.concat("spans", F.coalesce(more, F.expr(f"cast(array() as {SPAN})"))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; spans that overlap count as the first of them."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), label))
                        .otherwise(state["out"]).alias("out"))

    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_place, state, replace, rest)).otherwise(text)
