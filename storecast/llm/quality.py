"""Quality rules: text statistics, and documents that stand out from their language and source.

Four statistics of each text (word length, share of symbols, of repeated lines
and of repeated word triples) are transformed to a common scale.  For every pair
of language and source their centre and covariance are estimated robustly, by
the minimum covariance determinant: concentration steps re-estimate both from the
three quarters of the documents that are closest to the last estimate, so that
junk doesn't widen the norm that it is judged by.  The fewer documents a pair has,
the more its estimate is drawn towards that of the language, and that towards the
estimate of all documents; there is no size at which the norm changes at once.

A document is rejected if its squared Mahalanobis distance from its pair's norm is
over the chi-square quantile ``QUANTILE``, or if that from its language's norm is
over ``WIDE_MARGIN`` times as much, so that a source of nothing but junk doesn't
pass for being alike.

All of it is DataFrame expressions and grouped aggregates.  A group's estimate is
a handful of sums, and its quantiles are read off counts by value, so a source
with a large share of the documents needs no task of its own.

Defined results: null and empty texts have no words and fail the base rules;
every document that passes them has a distance; null languages and sources are
groups like others; every row gives a row.
"""

from __future__ import annotations

from math import exp, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.session import sized_broadcast

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
RUN = 3
MIN_WORDS = 50
MAX_REPEATED = 0.5
FEATURES = ("word_length", "symbol_share", "line_share", "repeat_share")
# Least standard deviation of each feature.  Most clean texts have none of the
# last three, and then any trace would be infinitely far from the norm.  Each is a
# third of how far labelled clean texts stray from the median of their language,
# so that rare but clean ones pass.  Those have no symbols at all; 0.01 lets
# through a text with one symbol for every twenty letters.
LEAST_SPREAD = (0.07, 0.01, 0.1, 0.08)
SUBSET = 0.75
STEPS = 5
QUANTILE = 0.99999
# How many documents of its own weigh as much as the wider group's estimate.
SHRINKAGE = 50
WIDE_MARGIN = 2
# Values are counted in steps of this size, distances in steps of a 32nd of a doubling.
VALUE_STEP = 0.001
MAX_BROADCAST_GROUPS = 100_000


def text_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts over each whole text.

    Returns the id, the group columns as ``group_0`` and so on, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words
    in runs of three that occur more than once).  Runs are compared by 64-bit hash.
    """
    groups = [F.col(c).alias(f"group_{i}") for i, c in enumerate(group_cols)]
    kept = [F.col(id_col).alias("id"), *(f"group_{i}" for i in range(len(groups)))]
    texts = documents.select(F.col(id_col), *groups, F.coalesce(F.col(text_col), F.lit("")).alias("body"),
                              F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(" \t\n\v\f\r")).alias("trimmed"))
    cut = texts.select(
        F.col(id_col), *kept[1:], F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", SPACE)).alias("words"),
        F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length("body") - F.length(F.regexp_replace("body", SYMBOLS, ""))).alias("n_symbols"))
    counted = cut.select(
        *kept, "n_symbols", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    pairs = F.zip_with("h", _rest("h"), lambda a, b: F.xxhash64(a, b))
    runs = F.slice(F.zip_with(pairs, F.slice("h", RUN, F.size("h")), lambda a, b: F.xxhash64(a, b)),
                   1, F.greatest(F.size("h") - (RUN - 1), F.lit(0)))
    hashed = counted.withColumn("runs", runs).drop("h")
    # Only texts that repeat a run need the positions sorted by run.
    placed = F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))
    ordered = hashed.withColumn("placed", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(placed))).drop("runs")
    same = ordered.withColumn("same", F.zip_with(
        "placed", _rest("placed"), lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))))
    either = F.zip_with("same", F.concat(F.array(F.lit(False)), F.slice("same", 1, F.size("same") - 1)), lambda a, b: a | b)
    repeated = same.withColumn("at", F.sort_array(F.filter(
        F.zip_with("placed", either, lambda p, r: F.when(r, p["at"])), lambda x: x.isNotNull())))
    # A run adds its words, less those that the next repeated run has too.
    added = F.zip_with("at", _rest("at"), lambda a, b: F.least(F.lit(RUN), F.coalesce(b - a, F.lit(RUN))))
    covered = F.aggregate(added, F.lit(0), lambda total, n: total + n)
    return repeated.select(
        *kept[1:], "id", *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _rest(array: str) -> Column:
    """All elements after the first."""
    return F.slice(array, 2, F.size(array))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def features() -> list[Column]:
    """The transformed statistics, in the order of FEATURES."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.log(chars / words), F.log1p(F.col("n_symbols") / chars),
            F.log1p(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), F.log1p(F.col("n_repeat_words") / words)]


def chi_square_share(x: float, degrees: int) -> float:
    """Share of a chi-square distribution up to ``x``, for an even number of degrees."""
    return 1 - exp(-x / 2) * sum((x / 2) ** j / factorial(j) for j in range(degrees // 2))


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value up to which ``share`` of the distribution lies."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return high


def _factors(groups: DataFrame, scale: float) -> DataFrame:
    """Add the Cholesky factor ``l_i_j`` of each group's covariance, floored on its diagonal."""
    p = len(FEATURES)
    for j in range(p):
        inner = sum((F.col(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        # The floor also covers what rounding leaves of a feature that follows from others.
        least = F.lit(LEAST_SPREAD[j] ** 2)
        groups = groups.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(scale * F.col(f"c_{j}_{j}") + least - inner, least)))
        for i in range(j + 1, p):
            inner = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{j}", (scale * F.col(f"c_{i}_{j}") - inner) / F.col(f"l_{j}_{j}"))
    return groups


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined to its group's centre and factor."""
    solved: list[Column] = []
    for i in range(len(FEATURES)):
        inner = sum((F.col(f"l_{i}_{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append((F.col(f"x_{i}") - F.col(f"m_{i}") - inner) / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _with_distance(rows: DataFrame, groups: DataFrame, keys: list[str], name: str = "distance") -> DataFrame:
    """Add each row's distance from the norm of its group; null if the group has none."""
    small = sized_broadcast(groups.select(*(F.col(k).alias(f"of_{k}") for k in keys), *(
        c for c in groups.columns if c[:2] in ("m_", "l_"))), MAX_BROADCAST_GROUPS)
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys] or F.lit(True)
    return rows.join(small, same, "left").select(*rows.columns, _distance().alias(name))


def _quantiles(rows: DataFrame, keys: list[str], steps: list[Column], share: float) -> DataFrame:
    """For each group, ``step_0`` and so on: the least of the values ``steps`` that ``share`` of the rows don't pass.

    Values are whole numbers.  They are counted first, so no task sees a group's rows.
    """
    counts = rows.select(*keys, F.posexplode(F.array(*steps)).alias("at", "step")).groupBy(*keys, "at", "step").count()
    group = Window.partitionBy(*keys, "at")
    reached = F.sum("count").over(group.orderBy("step")) >= share * F.sum("count").over(group)
    return counts.withColumn("reached", reached).where("reached").groupBy(*keys).agg(
        *(F.min(F.when(F.col("at") == i, F.col("step"))).alias(f"step_{i}") for i in range(len(steps))))


def _in_all_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The features of each row, once for its group and once for every wider one.

    ``level`` is the number of keys that a wider group leaves out, from the last; they are null.
    """
    groups = [F.struct(F.lit(level).alias("level"), *(
        F.when(F.lit(i < len(keys) - level), F.col(k)).alias(k) for i, k in enumerate(keys))) for level in range(len(keys) + 1)]
    return rows.select(F.explode(F.array(*groups)).alias("group"), *(f"x_{i}" for i in range(len(FEATURES)))).select(
        "group.*", *(f"x_{i}" for i in range(len(FEATURES))))


def _drawn_to_wider(groups: DataFrame, group_keys: list[str]) -> DataFrame:
    """Mix each group's centre and covariance with those of the group that leaves out its last key."""
    values = [f"m_{i}" for i in range(len(FEATURES))] + [f"c_{i}_{j}" for i in range(len(FEATURES)) for j in range(i + 1)]
    wider = groups.where(F.col("level") == len(group_keys)).select("level", *group_keys, *values)
    found = wider
    for level in reversed(range(len(group_keys))):
        shared = group_keys[:len(group_keys) - level - 1]
        around = wider.select(*(F.col(k).alias(f"of_{k}") for k in shared), *(F.col(v).alias(f"w_{v}") for v in values))
        same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in shared] or F.lit(True)
        own = F.col("members") / (F.col("members") + SHRINKAGE)
        mixed = {v: own * F.col(v) + (1 - own) * F.col(f"w_{v}") for v in values}
        wider = groups.where(F.col("level") == level).join(sized_broadcast(around, MAX_BROADCAST_GROUPS), same).select(
            "level", *group_keys, *(c.alias(v) for v, c in mixed.items()))
        found = found.union(wider)
    return found


def robust_estimates(documents: DataFrame, group_keys: list[str]) -> DataFrame:
    """Centre ``m_i`` and factor ``l_i_j`` of the features ``x_i`` in every group.

    Wider groups have estimates too, told apart by ``level``, the number of keys
    that they leave out.
    """
    p = range(len(FEATURES))
    rows, keys = _in_all_groups(documents, group_keys), ["level", *group_keys]
    medians = _quantiles(rows, keys, [F.floor(F.col(f"x_{i}") / VALUE_STEP).cast("int") for i in p], 0.5)
    groups = _factors(medians.select(*keys, *(((F.col(f"step_{i}") + 0.5) * VALUE_STEP).alias(f"m_{i}") for i in p),
                                     *(F.lit(0.0).alias(f"c_{i}_{j}") for i in p for j in range(i + 1))), 1.0).checkpoint()
    scale = SUBSET / chi_square_share(chi_square_quantile(SUBSET, len(FEATURES)), len(FEATURES) + 2)
    moments = [F.count("*").alias("members")] + [F.avg(f"x_{i}").alias(f"m_{i}") for i in p] + [
        F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i in p for j in range(i + 1)]
    step = F.floor(F.log2(F.col("distance") + 1e-9) * 32).cast("int")
    for _ in range(STEPS):
        near = _with_distance(rows, groups, keys).withColumn("step", step)
        limits = _quantiles(near, keys, [F.col("step")], SUBSET).select(*(F.col(k).alias(f"of_{k}") for k in keys), "step_0")
        same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
        closest = near.join(sized_broadcast(limits, MAX_BROADCAST_GROUPS), same).where("step <= step_0")
        groups = _factors(closest.groupBy(*keys).agg(*moments), scale).checkpoint()
    return _factors(_drawn_to_wider(groups, group_keys), scale).checkpoint()


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Statistics of every document, ``base_failed``, ``distance`` and ``kept``.

    Estimates come from all documents that pass the base rules.  ``distance`` is
    null for those that fail them.
    """
    keys = [f"group_{i}" for i in range(len(group_cols))]
    counted = text_statistics(documents, id_col, text_col, group_cols).withColumn("base_failed", base_failed())
    measured = counted.select("*", *(x.alias(f"x_{i}") for i, x in enumerate(features()))).checkpoint()
    groups = robust_estimates(measured.where("not base_failed"), keys)
    own = _with_distance(measured, groups.where("level = 0"), keys)
    known = _with_distance(own, groups.where("level = 1"), keys[:-1], "wide_distance")
    limit = chi_square_quantile(QUANTILE, len(FEATURES))
    normal = (F.col("distance") <= limit) & (F.col("wide_distance") <= WIDE_MARGIN * limit)
    return known.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
        (~F.col("base_failed") & F.coalesce(normal, F.lit(False))).alias("kept"))
