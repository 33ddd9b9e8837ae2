"""Language identification with interpolated Kneser-Ney models over characters.

Every language gets a model of the characters of its words, four at a time,
counted over all labelled texts. The models share sorted arrays of packed
n-grams, split into hash ranges of bounded size, and a text's log-probability is
added up over the ranges, so no n-gram is left out however many there are.
A text is given the language with the lowest cross-entropy per character, and is
marked unreliable when even that one explains it much worse than it explains
its own training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm import words
from surveylens.session import checkpoint_dir

ORDER = 4
#: Rows of the models that are collected and held in memory at once; larger models are split into more ranges.
RANGE_ROWS = 4_000_000
_UNIT = np.uint64(16)
_SPACE = 32


def _windows(vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Packed 4-grams that end at each character of a word or at the blank after it, and the word of each."""
    blank = " " * (ORDER - 1)
    text = blank + blank.join(pc.utf8_lower(vocabulary).to_pylist()) + blank
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    packed = np.zeros(max(0, len(units) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        packed = (packed << _UNIT) | units[i:len(packed) + i].astype(np.uint64)
    last, before = units[ORDER - 1:], units[ORDER - 2:-1]
    ends = (last != _SPACE) | (before != _SPACE)
    word = np.cumsum((last != _SPACE) & (before == _SPACE)) - 1
    return packed[ends], word[ends]


def count_grams(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """How often each packed 4-gram occurs in each language, over the whole texts of all rows with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pc.dictionary_encode(batch.column(1))
            at = 0
            for part in words.slices(batch.column(0)):
                split = words.split(part)
                own = named.indices.slice(at, len(part)).to_numpy(zero_copy_only=False)
                at += len(part)
                packed, word = _windows(split.vocabulary)
                grams, place = np.unique(packed, return_inverse=True)
                spoken = own[split.document]
                for code in np.unique(own):
                    uses = np.bincount(split.codes[spoken == code], minlength=len(split.vocabulary))
                    counts = np.bincount(place, uses[word], len(grams)).astype(np.int64)
                    seen = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([named.dictionary[int(code)].as_py()] * len(seen), pa.string()),
                         pa.array(grams[seen].view(np.int64)), pa.array(counts[seen])], ["language", "gram", "n"])

    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(F.col(text), F.col(language))
    return known.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))


@dataclass
class GramRange:
    """What the n-grams of one hash range add to log-probabilities: by table, sorted keys, where the entries of each start, and the entries."""

    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: pa.Table) -> GramRange:
        """From rows of place (see ``_keys``), key, language number and value."""
        place, language = rows["place"].to_numpy(), rows["code"].to_numpy()
        key, value = rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy()
        tables = []
        for table in range(2 * ORDER):
            own = np.flatnonzero(place == table)
            own = own[np.argsort(key[own], kind="stable")]
            keys, starts = np.unique(key[own], return_index=True)
            tables.append((keys, np.append(starts, len(own)), language[own], value[own]))
        return cls(tables)

    def add_to(self, total: np.ndarray, packed: np.ndarray) -> None:
        """Add to each row of ``total``, by language, what this range knows of the 4-gram in ``packed``."""
        for wanted, (keys, starts, language, value) in zip(_keys(packed), self.tables):
            if not len(keys):
                continue
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            rows = np.flatnonzero(keys[at] == wanted)
            low = starts[at[rows]]
            n = starts[at[rows] + 1] - low
            entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            total[np.repeat(rows, n), language[entry]] += value[entry]


def _keys(packed: np.ndarray) -> Iterator[np.ndarray]:
    """Of each 4-gram, for the orders 1 to 4 in turn: its last characters, and those without the last one (the context)."""
    for order in range(1, ORDER + 1):
        gram = packed & np.uint64((1 << (16 * order)) - 1)
        yield gram
        yield gram >> _UNIT


@dataclass
class LanguageModels:
    """All languages with the ranges of their n-grams, and the mean and deviation of a character's cross-entropy in their own text.

    A 4-gram's log-probability is ``floor`` plus, for each order, the back-off weight
    of its context and what having seen the n-gram itself adds to that. So every range
    adds its share on its own, and a task needs only one range in memory at a time.
    """

    languages: list[str]
    floor: float
    mean: np.ndarray
    deviation: np.ndarray
    ranges: list[Broadcast]

    def log_probability(self, packed: np.ndarray) -> np.ndarray:
        """The log-probability of the last character of each 4-gram after the others, in each language."""
        total = np.full((len(packed), len(self.languages)), self.floor)
        for shared in self.ranges:
            shared.value.add_to(total, packed)
            if len(self.ranges) > 1 and shared._path:
                vars(shared).pop("_value", None)  # read from its file again when needed
        return total

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Language, score, cross-entropy per character and reliability of each text; ``und`` without any letter."""
        names, scores, entropies, reliable = [], [], [], []
        for part in words.slices(texts):
            split = words.split(part)
            packed, word = _windows(split.vocabulary)
            distinct, place = np.unique(packed, return_inverse=True)
            logs = self.log_probability(distinct).astype(np.float32)[place]
            size = len(split.vocabulary)
            per_word = np.stack([np.bincount(word, logs[:, k], size) for k in range(len(self.languages))], axis=1) if self.languages else np.zeros((size, 1))
            length = words.sums(np.bincount(word, minlength=size)[split.codes], split.starts)
            letters = pc.match_substring_regex(split.vocabulary, r"\pL").to_numpy(zero_copy_only=False)
            lettered = words.sums(letters[split.codes], split.starts) > 0
            entropy = -words.sums(per_word[split.codes], split.starts) / np.maximum(length, 1)[:, None]
            best = entropy.argmin(axis=1)
            least = entropy.min(axis=1)
            share = 1 / np.exp(np.clip(8 * (least[:, None] - entropy), -60, 0)).sum(axis=1)
            named = lettered & bool(self.languages)
            names += [self.languages[b] if ok else "und" for b, ok in zip(best, named)]
            scores.append(np.where(named, share, 0.0))
            entropies.append(np.where(named, least, np.nan))
            limit = self.mean[best] + 0.5 + 6 * self.deviation[best] / np.sqrt(np.maximum(length, 1)) if self.languages else least
            reliable.append(named & (least <= limit))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(join(scores, float)), pa.array(join(entropies, float)), pa.array(join(reliable, bool))],
            ["language", "score", "entropy", "reliable"])


def _levels(counts: DataFrame) -> list[DataFrame]:
    """For the orders 1 to 4, how often each n-gram counts in each language: below order 4, after how many different characters it stands."""
    levels = [counts.checkpoint()]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << (16 * order)) - 1))
        levels.append(levels[-1].groupBy("language", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    return levels[::-1]


def fit(counts: DataFrame, range_rows: int = RANGE_ROWS) -> LanguageModels:
    """Kneser-Ney models from all rows of the table of ``count_grams``.

    Discounts, back-off weights and probabilities are computed in Spark. The driver
    collects them in hash ranges of about ``range_rows`` rows, one after the other.
    """
    spark = counts.sparkSession
    checkpoint_dir(spark)
    levels = _levels(counts)
    seen = reduce(DataFrame.union, [level.select(F.lit(order).alias("order"), "language", "n") for order, level in enumerate(levels, 1)])
    rare = seen.groupBy("order", "language").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
    languages = sorted({r["language"] for r in rare})
    if not languages:
        return LanguageModels([], 0.0, np.zeros(0), np.zeros(0), [])
    number = {name: i for i, name in enumerate(languages)}
    discounts = spark.createDataFrame(
        [(r["order"], r["language"], number[r["language"]], r["once"] / (r["once"] + 2 * r["twice"]) if r["once"] else 0.5) for r in rare],
        "order int, language string, code int, discount double")
    floor = -float(np.log(levels[0].select("gram").distinct().count() + 1))

    entries, lower = [], None
    for order, level in enumerate(levels, 1):
        own = level.join(F.broadcast(discounts.where(F.col("order") == order).drop("order")), "language").select(
            "code", "gram", "n", "discount", F.shiftrightunsigned("gram", 16).alias("context"))
        contexts = own.groupBy("code", "context").agg(
            F.sum("n").alias("total"), (F.first("discount") * F.count(F.lit(1)) / F.sum("n")).alias("away"))
        # All n-grams of order 1 share the empty context.
        known = own.join(F.broadcast(contexts) if order == 1 else contexts, ["code", "context"])
        if lower is None:
            known = known.withColumn("lower", F.lit(float(np.exp(floor))))
        else:
            known = known.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << (16 * (order - 1))) - 1))).join(lower, ["code", "shorter"])
        backed = F.col("away") * F.col("lower")
        known = known.select("code", "gram", "n", backed.alias("backed"), (
            F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total") + backed).alias("probability")).checkpoint()
        lower = known.select("code", F.col("gram").alias("shorter"), F.col("probability").alias("lower"))
        for place, table, key, value in ((2 * order - 2, known, "gram", F.log(F.col("probability") / F.col("backed"))),
                                         (2 * order - 1, contexts, "context", F.log("away"))):
            entries.append(table.select(F.lit(place).alias("place"), F.col(key).alias("key"), "code", value.cast("float").alias("value")))

    log = F.log("probability")
    spread = known.groupBy("code").agg(F.sum("n").alias("n"), F.sum(F.col("n") * log).alias("sum"), F.sum(F.col("n") * log * log).alias("squares"))
    n, total, squares = np.array([tuple(r)[1:] for r in spread.orderBy("code").collect()], float).T
    table = reduce(DataFrame.union, entries).checkpoint()
    ranges = -(-table.count() // range_rows)
    held = (table.where(F.pmod(F.xxhash64("key"), F.lit(ranges)) == part).toArrow() for part in range(ranges))
    return LanguageModels(languages, floor, -total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0)),
                          [spark.sparkContext.broadcast(GramRange.of(rows)) for rows in held])


def language_column(spark: SparkSession, models: LanguageModels, text: Column) -> Column:
    """A struct of language, score (0 to 1), entropy and reliable for each whole text."""
    @F.arrow_udf("language string, score double, entropy double, reliable boolean")
    def judge(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield models.judge(part)

    return judge(text)
