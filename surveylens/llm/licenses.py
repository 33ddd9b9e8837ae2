"""License notices in text, found by ordered signature rules.

A text is reduced to lower-cased words. The words that it shares with the rules'
gate words decide which regular expressions run at all. Where found notices
overlap, one that holds another suppresses it, and of two that overlap in part
the earlier rule stays; what a suppressed notice had suppressed comes back. Everything is a column expression, so it runs inside
the scan of the table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylens.llm.license_rules import BASE_PHRASES, RULES


def _none() -> Column:
    """No places."""
    return F.array().cast("array<struct<first:int,last:int,rank:int,label:string>>")


def plain_words(text: Column) -> Column:
    """The words of ``text`` in order with one space between: runs of a-z, 0-9 and characters beyond ASCII, in lower case."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x7F&&[^a-z0-9]]+", " "))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _places(words: Column, rule: Column) -> Column:
    """Every place where ``rule`` matches: its first and last word, counted from 0.

    The matches are marked in the text, so one look at each word finds where they begin and end.
    """
    def marked(pieces: Column, test: Callable[[Column], Column]) -> Column:
        return F.array_compact(F.transform(pieces, lambda w, i: F.when(test(w), i)))

    def found(text: Column) -> Column:
        return _with(F.split(text, " ", -1), lambda pieces: F.zip_with(
            marked(pieces, lambda w: w.startswith("\x01")), marked(pieces, lambda w: w.endswith("\x02")),
            lambda first, last: F.struct(first.alias("first"), last.alias("last"), rule["rank"].alias("rank"), rule["label"].alias("label"))))

    return _with(F.regexp_replace(words, rule["pattern"], F.lit("\x01$0\x02")),
                 lambda text: F.when(text == words, _none()).otherwise(found(text)))


def _strongest_first(crowd: Column) -> Column:
    """Resolve places that overlap each other: see ``_standing``."""
    def step(state: Column, _: Column) -> Column:
        def held(p: Column) -> Column:
            return F.exists(state["left"], lambda q: (q["first"] <= p["first"]) & (q["last"] >= p["last"]) & (q["last"] - q["first"] > p["last"] - p["first"]))

        def take(p: Column) -> Column:
            return F.struct(F.filter(state["left"], lambda q: (q["last"] < p["first"]) | (q["first"] > p["last"])).alias("left"),
                            F.concat(state["stand"], F.array(p)).alias("stand"))

        free = F.transform(F.filter(state["left"], lambda p: ~held(p)), lambda p: F.struct(p["rank"].alias("order"), p.alias("place")))
        return F.when(F.size(state["left"]) == 0, state).otherwise(_with(F.array_min(free)["place"], take))

    return F.aggregate(crowd, F.struct(crowd.alias("left"), _none().alias("stand")), step)["stand"]


def _standing(places: Column) -> Column:
    """Resolve overlaps: a place stands once no longer one that holds it is left, the lowest rank first; what overlaps it goes.

    So a place only goes if it overlaps one that stands. Places are resolved in crowds
    that overlap each other; most are alone. A crowd ends where as many places have
    ended as have begun, which sorted beginnings and ends tell.
    """
    def crowds(s: Column) -> Column:
        size = F.size(s["ordered"])
        cuts = F.filter(F.sequence(F.lit(1), size), lambda i: (i == size) | (F.get(s["ends"], i - 1) < F.get(s["ordered"], i)["first"]))
        return _with(F.concat(F.array(F.lit(0)), cuts), lambda at: F.flatten(F.transform(
            F.filter(at, lambda to: to > 0),
            lambda to, n: _with(F.slice(s["ordered"], F.get(at, n) + 1, to - F.get(at, n)), lambda c: F.when(F.size(c) == 1, c).otherwise(_strongest_first(c))))))

    sorted_places = F.struct(F.array_sort(places).alias("ordered"), F.array_sort(F.transform(places, lambda p: p["last"])).alias("ends"))
    return F.when(F.size(places) < 2, places).otherwise(_with(sorted_places, crowds))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  base: Sequence[tuple[str, str]] = BASE_PHRASES,
                  rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per document: its license notices, with places counted in words.

    ``base_places`` holds every place of the ``base`` phrases, which nothing
    suppresses; ``notices`` holds the places of ``rules`` that stand after overlaps
    are resolved. ``score`` is 0 without any and nears 1 with the length of the
    longest wording found. A null or empty text has no words and no notices;
    repeated rows are scanned alike; other columns of ``docs`` are not read.
    """
    signatures = [(label, phrase.split(" ")[0], phrase) for label, phrase in base] + list(rules)
    table = F.array(*[
        F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(gate).alias("gate"),
                 F.lit(f"(?<![^ ])(?:{pattern})(?![^ ])").alias("pattern"))
        for rank, (label, gate, pattern) in enumerate(signatures)])
    gates = F.array(*[F.lit(g) for g in dict.fromkeys(gate for _, gate, _ in signatures)])
    n_base = len(base)
    words = docs.select(key, plain_words(F.col(text)).alias("_words"))
    split = words.withColumn("_split", F.when(F.col("_words") == "", F.array().cast("array<string>")).otherwise(F.split("_words", " ", -1)))
    gated = split.select(key, "_words", F.size("_split").cast("long").alias("n_words"),
                         F.array_intersect(gates, F.col("_split")).alias("_gates"))
    due = F.filter(table, lambda r: F.array_contains(F.col("_gates"), r["gate"]))
    found = gated.withColumn("_places", F.when(F.size("_gates") > 0, F.flatten(F.transform(due, lambda r: _places(F.col("_words"), r))))
                             .otherwise(_none()))
    sorted_out = (found.withColumn("base_places", F.filter("_places", lambda p: p["rank"] < n_base))
                  .withColumn("notices", _standing(F.filter("_places", lambda p: p["rank"] >= n_base))))
    lengths = F.transform(F.concat("base_places", "notices"), lambda p: p["last"] - p["first"] + 1)
    return sorted_out.select(key, "n_words", "base_places", "notices",
                             F.coalesce(1 - F.pow(F.lit(0.5), F.array_max(lengths)), F.lit(0.0)).alias("score"))
