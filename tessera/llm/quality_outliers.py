"""Documents whose statistics lie far from what is usual for their language and source.

What is usual is a minimum-covariance-determinant estimate per group: mean and
covariance of the three quarters of the documents that lie closest together, so
junk cannot widen what counts as normal. It is found by concentration steps
from several starts, each step a grouped aggregate over all documents; per
group, the estimate with the smallest determinant counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_n_per_group
from tessera.session import pinned

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Transformed statistics, each with the standard deviation below which a group is not trusted to be that uniform.
FEATURES = {"x0": 0.1, "x1": 0.025, "x2": 0.08, "x3": 0.08}
CORE = 0.75
#: Estimates of groups are sent to all tasks up to this many bytes.
MOST_BROADCAST = 32 * 2**20


def text_statistics(docs: DataFrame, window: int = 5) -> DataFrame:
    """Counts over each whole text: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Lines count if they hold a word; a duplicate line equals an earlier one. A
    repeated word lies in a window of ``window`` words that occurs twice or
    more in the text. A null text has no words. lang and source are carried
    along, other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), text.alias("text"))
    words = base.select(
        "doc_id", "lang", "source",
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.array_remove(F.split("text", SPACES), "").alias("words"),
    )
    hashed = words.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    windows = hashed.withColumn(
        "windows",
        F.when(
            F.size("words") >= window,
            F.transform(F.sequence(F.lit(0), F.size("words") - window), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(window)])),
        ).otherwise(F.array().cast("array<bigint>")),
    ).drop("words")
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")

    def same(e: Column, i: Column) -> Column:
        return F.coalesce(F.get("ordered", i)["h"] == e["h"], F.lit(False))

    starts = ordered.withColumn(
        "starts", F.sort_array(F.transform(F.filter("ordered", lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["i"]))
    ).drop("ordered")
    covered = F.aggregate(
        F.transform("starts", lambda x, i: F.least(F.lit(window), F.coalesce(F.get("starts", i + 1) - x, F.lit(window))).cast("long")),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("starts")


def base_failed() -> Column:
    """Too few words, or more than a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def transformed() -> dict[str, Column]:
    """Log word length and the shares of symbols, duplicate lines and repeated words."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "x0": F.ln(F.greatest(F.coalesce(F.try_divide(F.col("word_chars"), F.col("n_words")), F.lit(1.0)), F.lit(1.0))),
        "x1": share("n_symbols", "word_chars"),
        "x2": share("n_dup_lines", "n_lines"),
        "x3": share("n_repeat_words", "n_words"),
    }


def chi_square_cdf(x: float, even_df: int) -> float:
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(even_df // 2))


def chi_square_quantile(p: float, even_df: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle, even_df) < p else (low, middle)
    return low


def factorised(moments: DataFrame) -> DataFrame:
    """Per group the mean m0.. and the Cholesky factor l00.. of the covariance c00.., widened by the least deviations."""
    n = len(FEATURES)
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return moments.select("group", *[f"m{i}" for i in range(n)], *[f"l{i}{j}" for i in range(n) for j in range(i + 1)])


def beside_group(rows: DataFrame, groups: DataFrame, small: bool, parts: int = 64) -> DataFrame:
    """``rows`` joined to the one row of their group, so that a group of any size is dealt to many tasks."""
    if small:
        return rows.join(F.broadcast(groups), "group", "left")
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*FEATURES), F.lit(parts)).cast("int"))
    return dealt.join(copies, ["group", "part"], "left").drop("part")


def with_distance(rows: DataFrame, estimate: DataFrame, small: bool) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their group's estimate."""
    names = rows.columns
    rows = beside_group(rows, estimate, small)
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"y{j}")
        rows = rows.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return rows.select(*names, sum((F.col(f"y{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0)).alias("distance"))


def first_estimate(rows: DataFrame) -> DataFrame:
    """Coordinatewise median, and the deviation that the quartiles of a normal distribution would have."""
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 10_000).alias(x) for x in FEATURES])
    moments = [F.col(x)[1].alias(f"m{i}") for i, x in enumerate(FEATURES)]
    for i, (x, least) in enumerate(FEATURES.items()):
        moments += [F.lit(0.0).alias(f"c{i}{j}") for j in range(i)]
        moments.append((((F.col(x)[2] - F.col(x)[0]) / 1.349) ** 2 + least**2).alias(f"c{i}{i}"))
    return factorised(quartiles.select("group", *moments))


def spread(rows: DataFrame, widen: float = 1.0) -> DataFrame:
    """Mean and covariance of each group's rows as an estimate."""
    names, moments = list(FEATURES), []
    for i, x in enumerate(names):
        moments.append(F.avg(x).alias(f"m{i}"))
        for j, y in enumerate(names[: i + 1]):
            moments.append((F.covar_pop(x, y) * widen + (FEATURES[x] ** 2 if i == j else 0.0)).alias(f"c{i}{j}"))
    return factorised(rows.groupBy("group").agg(*moments))


def concentrated(rows: DataFrame, estimate: DataFrame, small: bool) -> DataFrame:
    """One concentration step: mean and covariance of each group's ``CORE`` closest rows."""
    far = with_distance(rows, estimate, small)
    limit = far.groupBy("group").agg(F.percentile_approx("distance", CORE, 10_000).alias("limit"))
    core = beside_group(far, limit, small).where(F.col("distance") <= F.col("limit"))
    # the core of a normal distribution has less variance than the whole
    n = len(FEATURES)
    return spread(core, CORE / chi_square_cdf(chi_square_quantile(CORE, n), n + 2))


def log_determinant() -> Column:
    return sum((2 * F.ln(f"l{i}{i}") for i in range(len(FEATURES))), F.lit(0.0))


def few_rows(rows: DataFrame, seed: int) -> DataFrame:
    """As many rows of each group as an estimate needs at least, chosen by a hash of their values."""
    return top_n_per_group(rows, ["group"], [F.xxhash64(F.lit(seed), *FEATURES)], len(FEATURES) + 1).drop("rank")


def smallest_determinant(rows: DataFrame, random_starts: int = 2, steps: int = 10) -> tuple[DataFrame, bool]:
    """Per group, the estimate whose core has the smallest determinant, and whether all fit into a broadcast.

    Starts are the median with the quartiles, and a few rows each. Every start
    takes steps until no determinant falls by more than a hundredth, at most ``steps``.
    """

    def of_start(frame: DataFrame, start: int) -> DataFrame:
        return frame.withColumn("group", F.concat(F.lit(f"{start} "), "group"))

    starts = of_start(first_estimate(rows), 0)
    for seed in range(1, random_starts + 1):
        starts = starts.union(of_start(spread(few_rows(rows, seed)), seed))
    estimate = pinned(starts)
    small = (estimate.agg(F.sum(F.octet_length("group") + 200)).first()[0] or 0) <= MOST_BROADCAST
    tagged = F.explode(F.array(*[F.concat(F.lit(f"{start} "), "group") for start in range(random_starts + 1)]))
    all_rows = rows.select(tagged.alias("group"), *FEATURES)
    before = None
    for _ in range(steps):
        estimate = pinned(concentrated(all_rows, estimate, small))
        after = estimate.select("group", log_determinant().alias("now"))
        if before is not None and before.join(after, "group").where("now < before - 0.01").isEmpty():
            break
        before = after.withColumnRenamed("now", "before")
    names = [c for c in estimate.columns if c != "group"]
    best = estimate.withColumn("start", F.substring_index("group", " ", 1)).withColumn("group", F.expr("substring(group, instr(group, ' ') + 1)"))
    best = best.groupBy("group").agg(F.min_by(F.struct(*names), F.struct(log_determinant(), "start")).alias("e"))
    return pinned(best.select("group", "e.*")), small


def judge(docs: DataFrame, false_alarms: float = 1e-3) -> DataFrame:
    """Whether each document is kept, and how far it lies from its group.

    Returns one row per input row: doc_id, the counts of ``text_statistics``,
    base_failed, distance (squared Mahalanobis; null if base_failed) and
    kept. A document is rejected beyond the distance that a share of
    ``false_alarms`` of normally distributed ones would reach. A null lang or
    source is a group of its own. Estimates use every row that passes the
    base rules; rows are counted where they lie before groups are shuffled, so
    a source may hold any share of them.
    """
    statistics = text_statistics(docs).withColumn("base_failed", base_failed()).withColumns(transformed())
    rows = pinned(statistics.withColumn("group", F.to_json(F.struct("lang", "source"))).drop("lang", "source"))
    fit_on = rows.where(~F.col("base_failed")).select("group", *FEATURES)
    estimate, small = smallest_determinant(fit_on)
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    limit = chi_square_quantile(1 - false_alarms, len(FEATURES))
    return (
        with_distance(rows, estimate, small)
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
        .drop("group", *FEATURES)
        .withColumn("kept", F.coalesce("kept", F.lit(False)))
    )
