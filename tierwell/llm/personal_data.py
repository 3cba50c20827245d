"""Personal data in texts: fixed patterns, and a span classifier trained without labels.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
patterns. Other sensitive strings (access tokens, account numbers and the like)
are found among all strings with digits. Three labelers vote on each: its form,
words from a gazetteer in front of it, and the signs around it.
Expectation-maximisation estimates from the counts of vote patterns how reliable
each labeler is, and a naive Bayes classifier over the features of a span learns
from the resulting probabilities.

All work on rows is done by DataFrame expressions. What reaches the driver are
counts of vote patterns and feature values, a few hundred rows at any input size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.llm.batches import stored
from tierwell.sources.tables import read_table

# Possessive quantifiers and the conditions in front keep each search linear in the
# length of the text; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = r"(?<![A-Za-z0-9_@.+/-])[A-Za-z_@.+/-]*+[0-9][A-Za-z0-9_@.+/-]*+"
# Words that announce a sensitive string, and words that announce a harmless number.
ANNOUNCING = ["account", "api", "auth", "bearer", "credential", "iban", "key", "login", "passport", "passwd", "password",
              "pin", "pwd", "secret", "session", "ssn", "token"]
HARMLESS = ["cc", "chapter", "figure", "license", "page", "section", "table", "version", "volume"]
FEATURES = ["size", "form", "before", "after"]
_BEFORE = 24
_PIECE = 1000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into about as many blocks as a block has items.

    Arrays only grow by being copied, and can only be searched from the start. By
    blocks, either takes far less than the square of their length.
    """
    size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(items))).cast("int"))
    return F.when(F.size(items) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(items) - 1) / size).cast("int")), lambda b: F.slice(items, b * size + 1, size))
    ).otherwise(F.array())


def _running(lengths: Column) -> Column:
    """The sum of an array of numbers up to and with each of them."""
    def summed(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))

    return _once(F.transform(_blocks(lengths), summed), lambda blocks: _once(
        summed(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda before: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(F.slice(b, 2, F.size(b)), lambda n: n + F.get(before, i))))))


def matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of the leftmost matches that don't overlap, in code points."""
    def placed(values: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(values)), values, lambda gap, v: F.length(gap) + F.length(v))
        return F.zip_with(_running(lengths), values, lambda end, v: F.struct(
            (end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        twice = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _small(part: Column) -> Column:
    part = F.ltrim(part, F.lit("0"))
    return (F.length(part) <= 3) & (F.when(F.length(part).between(1, 3), part.cast("int")).otherwise(0) <= 255)


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), _small),
    "card": lambda v: F.length(_digits(v)).between(16, 19) & F.when(
        F.length(_digits(v)).between(16, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _candidates(text: Column, base: list[Column]) -> Column:
    """Strings with digits outside the base spans: place, votes and features."""
    def free(found: Column, spans: Column) -> Column:
        """Those that touch none of the spans, which are in order and don't overlap."""
        touches = lambda x, first, last: (first["start"] < x["end"]) & (last["end"] > x["start"])
        return F.when(F.size(spans) == 0, found).otherwise(_once(_blocks(spans), lambda blocks: F.filter(found, lambda x: ~F.exists(
            blocks, lambda b: touches(x, F.get(b, F.lit(0)), F.element_at(b, -1)) & F.exists(b, lambda s: touches(x, s, s))))))

    # Places in a long text are counted from its start, so each is looked up in a short piece.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    return F.when(text.rlike("[0-9]"), _once(pieces, lambda p: F.transform(
        reduce(free, base, matches(text, SECRET)), lambda x: _described(p, x)))).otherwise(F.array())


def _described(pieces: Column, x: Column) -> Column:
    """A string with its votes and features; ``pieces`` are those of its text."""
    piece = lambda i: F.coalesce(F.get(pieces, i), F.lit(""))
    at = F.floor(x["start"] / _PIECE).cast("int")
    place = x["start"] - F.greatest(at - 1, F.lit(0)) * _PIECE
    around = F.when(at > 0, F.concat(piece(at - 1), piece(at))).otherwise(piece(at))
    near = F.lower(F.substring(around, F.greatest(place - _BEFORE, F.lit(0)) + 1, F.least(place, F.lit(_BEFORE))))
    before, after = F.substring(near, -1, 1), F.substring(piece(F.floor(x["end"] / _PIECE).cast("int")), x["end"] % _PIECE + 1, F.lit(1))
    value, size = x["value"], x["end"] - x["start"]
    mixed = value.rlike("[A-Za-z]")
    words = lambda known: near.rlike(r"\b(" + "|".join(known) + r")\b[^\n]*$")
    enclosed = before.rlike("[\"'=:]") | near.rlike("[=:] ?$")
    return F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        F.when((size >= 16) & mixed, 1).when(size <= 6, -1).otherwise(0).alias("shape"),
        F.when(words(HARMLESS), -1).when(words(ANNOUNCING), 1).otherwise(0).alias("gazetteer"),
        F.when(enclosed, 1).when(before.rlike("[a-z ]"), -1).otherwise(0).alias("context"),
        F.least(size / 8, F.lit(6)).cast("int").alias("size"),
        F.when(value.rlike("^[0-9a-f]+$") & mixed, "hex").when(~mixed, "digits")
        .when(value.rlike("[@/+]"), "signs").otherwise("letters").alias("form"),
        F.when(before.rlike("[\"']"), "quote").when(enclosed, "equals").otherwise("other").alias("before"),
        F.when(after.rlike("[\"']"), "quote").otherwise("other").alias("after"))


LABELERS = ["shape", "gazetteer", "context"]


def reliabilities(patterns: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a span with each pattern of votes is sensitive.

    Expectation-maximisation for a hidden truth and labelers that err on their own.
    It starts from the view that a labeler is right in three of four votes.
    """
    n = len(next(iter(patterns), ()))
    start = {(truth, vote): 0.4 if vote == 0 else 0.45 if (vote > 0) == truth else 0.15
             for truth in (True, False) for vote in (-1, 0, 1)}
    share, vote_given = 0.3, [dict(start) for _ in range(n)]
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in patterns:
            yes, no = (p * math.prod(vote_given[i][truth, v] for i, v in enumerate(votes))
                       for truth, p in ((True, share), (False, 1 - share)))
            chance[votes] = yes / (yes + no)
        total = sum(patterns.values())
        weight = {True: sum(c * chance[v] for v, c in patterns.items())}
        weight[False] = total - weight[True]
        share = (weight[True] + 1) / (total + 2)
        for i in range(n):
            for truth in (True, False):
                for vote in (-1, 0, 1):
                    seen = sum(c * (chance[v] if truth else 1 - chance[v]) for v, c in patterns.items() if v[i] == vote)
                    vote_given[i][truth, vote] = (seen + 10 * start[truth, vote]) / (weight[truth] + 10)
    return chance


def train(candidates: DataFrame) -> tuple[float, dict[str, dict[str, float]]]:
    """Log odds of a sensitive span: the constant part, and what each feature value adds.

    ``candidates`` has a column for each labeler and feature.
    """
    rows = candidates.groupBy(*LABELERS, *FEATURES).count().collect()
    patterns: dict[tuple[int, ...], float] = defaultdict(float)
    for row in rows:
        patterns[tuple(row[x] for x in LABELERS)] += row["count"]
    chance = reliabilities(patterns)
    weight, seen = [1.0, 1.0], defaultdict(lambda: [0.5, 0.5])
    for row in rows:
        yes = chance[tuple(row[x] for x in LABELERS)]
        for truth, part in enumerate((1 - yes, yes)):
            weight[truth] += part * row["count"]
            for name in FEATURES:
                seen[name, str(row[name])][truth] += part * row["count"]
    odds: dict[str, dict[str, float]] = {name: {} for name in FEATURES}
    for (name, value), (no, yes) in seen.items():
        odds[name][value] = math.log(yes / weight[1]) - math.log(no / weight[0])
    return math.log(weight[1] / weight[0]), odds


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(document, email, ip, card, phone, secret): arrays of (start, end) for each whole text.

    Places are code points, ends exclusive. Null and empty texts have no spans, and
    repeated rows are searched like any other. Texts are read once; the classifier
    is trained on the strings found in all of them.
    """
    value = F.coalesce(text, F.lit(""))
    found = docs.select(F.col(doc_id), value.alias("__text"))
    for kind, pattern in PATTERNS.items():
        found = found.withColumn(f"__{kind}", F.transform(
            F.filter(matches(F.col("__text"), pattern), lambda x: CHECKS[kind](x["value"])),
            lambda x: F.struct(x["start"], x["end"])))
    base = [f"__{kind}" for kind in PATTERNS]
    found = found.withColumn("__rest", _candidates(F.col("__text"), [F.col(c) for c in base])).drop("__text")
    found = stored(docs.sparkSession, found, "spans")
    constant, odds = train(found.select(F.explode("__rest").alias("x")).select("x.*"))

    def sensitive(x: Column) -> Column:
        total = F.lit(constant)
        for name, values in odds.items():
            part = reduce(lambda case, v: case.when(x[name].cast("string") == v[0], v[1]), values.items(), F.when(F.lit(False), 0.0))
            total = total + part.otherwise(0.0)
        return total > 0

    secrets = F.transform(F.filter("__rest", sensitive), lambda x: F.struct(x["start"], x["end"]))
    return found.select(doc_id, *(F.col(f"__{kind}").alias(kind) for kind in PATTERNS), secrets.alias("secret"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document of a folder."""
    found = find_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]))

    def listed(kinds: list[str]) -> Column:
        return F.array_join(F.concat(*(F.transform(kind, lambda s: F.concat_ws(
            ":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))) for kind in kinds)), ",")

    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(listed([*PATTERNS]).cast("binary"), 256).alias("base_sha256"),
                        listed([*PATTERNS, "secret"]).alias("spans"))
