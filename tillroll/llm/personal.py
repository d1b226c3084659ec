"""Personal data in texts: patterns for known forms, and identifiers learnt from where those occur.

Emails, ip addresses, card and phone numbers have a form of their own.  Other
identifiers (customer numbers, card numbers with a typing error) are told by
the words before them.  Starting from the known forms, the pairs of words that
precede them are scored by how often an identifier follows, and identifiers by
the pairs they follow; good pairs then vouch for identifiers of any form, which
in turn speak for further pairs.

Everything is built-in column expressions, joins and aggregations.  All patterns
take what they match at once and never give it back, so that they stay linear on
texts of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_EMAIL = rf"{_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
PATTERNS = {
    # Starts where a run of its characters starts, or where the last email ended.
    "email": rf"(?:\G|(?<!{_LOCAL})){_EMAIL}",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "other"]
#: What every find of a kind holds; texts without it are not searched.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Words with a digit, tried after all known forms.
_ANY = "|".join([rf"(?<!{_LOCAL}){_EMAIL}", *(PATTERNS[k] for k in ("phone", "ip", "card")), r"(?<![A-Za-z0-9_/.-])[A-Za-z_/.-]*+[0-9][A-Za-z0-9_/.-]*+"])
_SPAN = "struct<start:int,kind:int,end:int>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of card numbers."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    # Every second digit from the right counts twice, less 9 if that has two digits.
    counted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _running_sums(values: Column) -> Column:
    """Sums of all elements up to each one, by doubling the distance that has been added up."""
    add = lambda sums, k: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0)))
    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int")), values, add)


def _with_finds(texts: DataFrame, name: str, pattern: str, sign: str | None = None) -> DataFrame:
    """Adds an array of all finds of a pattern, in order: start and end in code points, value, and the text since the last one."""
    seen = F.col("text").contains(sign) if sign else F.lit(True)
    texts = texts.withColumn("_values", F.when(seen, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")))
    texts = texts.withColumn("_gaps", F.when(F.size("_values") > 0, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>")))
    lengths = F.transform("_values", lambda v, i: F.length(F.get("_gaps", i)) + F.length(v))
    texts = texts.withColumn("_ends", F.when(F.size("_values") > 0, _running_sums(lengths)).otherwise(F.array().cast("array<int>")))
    finds = F.transform("_values", lambda v, i: F.struct((F.get("_ends", i) - F.length(v)).alias("start"), F.get("_ends", i).alias("end"), v.alias("value"), F.get("_gaps", i).alias("gap")))
    return texts.withColumn(name, finds).drop("_values", "_gaps", "_ends")


def _pair_before(gap: Column) -> Column:
    """A hash of the two words before a find; missing if there are none or the find is part of a word."""
    words = F.split(F.lower(F.right(gap, F.lit(80))), r"\s+")
    last = F.size(words) - 1
    opened = F.get(words, last).rlike(r"\A[(\[<\"']?\z")
    return F.when(opened & (last >= 2) & (F.get(words, last - 2) != ""), F.xxhash64(F.get(words, last - 2), F.get(words, last - 1)))


def _pair_counts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """How often each of the word pairs occurs in all texts.

    All pairs are counted first, so that the join meets each of them once, however often it occurs.
    """
    words = texts.select(F.split(F.lower("text"), r"\s+").alias("words"))
    found = words.select(F.explode(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))).alias("pair"))
    return found.groupBy("pair").agg(F.count("*").alias("times")).join(pairs, "pair")


def discover(texts: DataFrame, finds: DataFrame, *, rounds: int, least_values: int, least_share: float) -> DataFrame:
    """Values of unknown form that follow pairs of words which identifiers usually follow.

    ``finds`` has ``pair``, ``value`` and ``known``.  A pair's score is the share
    of all its occurrences that an identifier follows, each counted with its own
    score: 1 for a known form, else the chance that at least one of its pairs is
    right.  Pairs need ``least_values`` different identifiers and a score of
    ``least_share``, as values do.
    """
    edges = stored(finds.filter("pair IS NOT NULL").groupBy("pair", "value").agg(F.max("known").alias("known"), F.count("*").alias("n")), "identifier-pairs")
    pairs = stored(edges.groupBy("pair").agg(F.count("*").alias("values"), F.sum("n").alias("followed")).filter(F.col("values") >= least_values), "word-pairs")
    # Pairs that something else follows more often can't reach the least score.
    likely = _pair_counts(texts, pairs).filter(F.col("followed") >= least_share * F.col("times"))
    graph = stored(edges.join(likely.select("pair", "times"), "pair").withColumn("score", F.col("known").cast("double")), "pattern-graph")
    for _ in range(rounds):
        share = (F.sum(F.col("n") * F.col("score")) / F.max("times")).alias("share")
        trusted = graph.groupBy("pair").agg(share, F.sum((F.col("score") >= least_share).cast("int")).alias("values"))
        trusted = trusted.filter((F.col("share") >= least_share) & (F.col("values") >= least_values)).select("pair", F.least("share", F.lit(1.0)).alias("share"))
        wrong = F.product(1 - F.coalesce("share", F.lit(0.0)))
        values = graph.join(trusted, "pair", "left").groupBy("value").agg(F.when(F.max("known"), 1.0).otherwise(1 - wrong).alias("score"))
        graph = stored(graph.drop("score").join(values, "value"), "pattern-graph")
    return graph.filter(~F.col("known") & (F.col("score") >= least_share)).select("value").distinct()


def scan(
    docs: DataFrame, *, rounds: int = 3, least_values: int = 3, least_share: float = 0.5, least_digits: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Personal data of every text: ``base`` spans of the known forms, and ``spans`` with the discovered ones too.

    A span has ``start`` and ``end`` in code points and the number of its kind
    in ``KINDS``; spans are in that order.  Discovered identifiers have at least
    ``least_digits`` digits, are reported wherever they occur, and may overlap a
    span of a known form.  ``rounds``, ``least_values`` and ``least_share`` are
    those of ``discover``.  Missing and empty texts have no spans; repeated rows
    are reported as often as they occur.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    searched = texts
    for kind, pattern in PATTERNS.items():
        searched = _with_finds(searched, kind, pattern, _SIGNS.get(kind))
    searched = _with_finds(searched, "any", _ANY)

    def spans(kind: str) -> Column:
        valid = F.filter(kind, lambda f: _valid(kind, f["value"]))
        return F.transform(valid, lambda f: F.struct(f["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), f["end"].alias("end"))).cast(f"array<{_SPAN}>")

    def known(value: Column) -> Column:
        forms = [value.rlike(rf"\A(?:{p})\z") & _valid(kind, value) for kind, p in PATTERNS.items()]
        return forms[0] | forms[1] | forms[2] | forms[3]

    enough = F.filter("any", lambda f: (F.length(_digits(f["value"])) >= least_digits) | f["value"].contains("@"))
    finds = F.transform(enough, lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), f["value"].alias("value"), known(f["value"]).alias("known"), _pair_before(f["gap"]).alias("pair")))
    rows = stored(
        searched.select(F.monotonically_increasing_id().alias("row"), "id", F.array_sort(F.concat(*map(spans, PATTERNS))).alias("base"), finds.alias("finds")), "personal-data"
    )
    single = rows.select("row", F.explode("finds").alias("find")).select("row", "find.*")
    values = discover(texts, single, rounds=rounds, least_values=least_values, least_share=least_share)
    other = F.struct("start", F.lit(KINDS.index("other")).alias("kind"), "end").cast(_SPAN)
    added = single.filter("NOT known").join(values, "value").groupBy("row").agg(F.collect_list(other).alias("added"))
    both = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))))
    return rows.join(added, "row", "left").select(F.col("id").alias(key), "base", both.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind, start and end of each."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(kind: str, spans: Column) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
