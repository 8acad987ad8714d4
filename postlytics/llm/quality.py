"""Quality rules whose thresholds adapt to each language and source.

Every ratio in ``RULES`` is sketched over all documents of a language and source. Its allowed range
is Tukey's outer fence, three interquartile ranges beyond the quartiles. Unlike a fixed percentile,
a fence rejects nothing from a clean source, and a minority of junk hardly moves it.

A null language or source is a value like any other. A text without words, null included, has no
ratios and fails the base rule. Repeated rows count as often as they occur and get the same
verdict, a ratio exactly on a fence passes, and an empty table gives an empty result.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.joins import broadcast_if_small
from postlytics.llm.quantiles import merge_sketches, sketch_quantiles, sketch_values
from postlytics.llm.text_statistics import STATISTICS, text_statistics
from postlytics.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCS = 50


class QualityRule(NamedTuple):
    """A ratio of two text statistics that must not be unusually ``high``, ``low``, or either.

    ``least_spread`` stands in for a smaller interquartile range, so that a source in which nearly
    all documents have the same value still tolerates some difference.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    sides: tuple[str, ...] = ("high",)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.75, ("low", "high")),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_upper_words", "n_words", 0.08),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.2),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.15),
    QualityRule("letters", "n_lettered_words", "n_words", 0.1, ("low",)),
    QualityRule("stop_words", "n_stop_words", "n_words", 0.06, ("low",)),
)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the text statistics of every row."""
    return _select_with_statistics(docs, F.col("doc_id"))


def sketch_ratios(
    measured: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """A quantile sketch per ``lang, source, rule``. Those of several corpora may be united."""
    ratios = [_ratio(rule).alias(rule.name) for rule in rules]
    values = measured.unpivot(["lang", "source"], ratios, "rule", "ratio")
    return sketch_values(values, ["lang", "source", "rule"], "ratio")


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """``lang, source`` and ``fences``, a map from rule to ``low`` and ``high``. This runs jobs.

    A group of fewer than ``min_docs`` documents takes the merged sketch of its language, and if
    that is too small as well, the one of the whole corpus.
    """
    sketches = materialize(sketches, "sketches")
    scopes = F.posexplode(
        F.array(F.array("lang", "source"), F.array("lang"), F.array())
    )
    scopes = scopes.alias("breadth", "scope")
    merged = merge_sketches(sketches.select("*", scopes), ["scope", "rule"])
    quartiles = sketch_quantiles(
        merged, ["scope", "rule"], {"lower": 0.25, "upper": 0.75}
    )
    fence = F.coalesce(
        *(
            F.when(F.col("rule") == rule.name, _compute_outlier_bounds(rule))
            for rule in rules
        )
    )
    usable = (
        quartiles.filter((F.col("n") >= min_docs) | (F.size("scope") == 0))
        .groupBy("scope")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", fence))).alias("fences")
        )
    )
    groups = sketches.select("lang", "source").distinct().select("*", scopes)
    offers = groups.join(materialize(usable, "fences"), "scope")
    narrowest = F.min_by("fences", "breadth").alias("fences")
    return materialize(offers.groupBy("lang", "source").agg(narrowest), "thresholds")


def evaluate_quality(
    docs: DataFrame,
    thresholds: DataFrame | None = None,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """For every row: ``doc_id``, its statistics, ``base_failed``, ``kept`` and ``broken_rules``.

    The base rule fails texts of fewer than ``MIN_WORDS`` words, or with more than
    ``MAX_REPEAT_PERCENT`` of them in repeated windows. Without stored ``thresholds``, they are
    fitted on ``docs``; a group that they lack has the base rule only. This runs jobs.
    """
    measured = compute_document_statistics(docs)
    if thresholds is None:
        measured = materialize(measured, "statistics")
        thresholds = fit_thresholds(sketch_ratios(measured, rules), rules)
    verdicts = _with_quality_flags(measured, thresholds, rules)
    return verdicts.select("doc_id", *STATISTICS, "base_failed", "kept", "broken_rules")


def filter_documents_by_quality(
    docs: DataFrame,
    thresholds: DataFrame | None = None,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns. This runs jobs.

    Texts are measured again where they lie, so they need neither a shuffle nor a unique id.
    """
    if thresholds is None:
        thresholds = fit_thresholds(
            sketch_ratios(compute_document_statistics(docs), rules), rules
        )
    measured = _select_with_statistics(docs, F.struct("*").alias("row"))
    return (
        _with_quality_flags(measured, thresholds, rules).filter("kept").select("row.*")
    )


def _select_with_statistics(docs: DataFrame, carried: Column) -> DataFrame:
    group = [F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    # Filters are not pushed through a generator, so no rule measures the text a second time.
    return docs.select(carried, *group, F.inline(F.array(text_statistics("text"))))


def _ratio(rule: QualityRule) -> Column:
    return F.try_divide(rule.numerator, rule.denominator)


def _compute_outlier_bounds(rule: QualityRule) -> Column:
    lower, upper = F.col("lower"), F.col("upper")
    reach = IQR_MULTIPLIER * F.greatest(upper - lower, F.lit(rule.least_spread))
    low = lower - reach if "low" in rule.sides else F.lit(-math.inf)
    high = upper + reach if "high" in rule.sides else F.lit(math.inf)
    return F.struct(low.alias("low"), high.alias("high"))


def _with_quality_flags(
    measured: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    def if_broken(rule: QualityRule) -> Column:
        fence = F.try_element_at("fences", F.lit(rule.name))
        return F.when(~_ratio(rule).between(fence["low"], fence["high"]), rule.name)

    # Structs are equal even where both hold a null.
    group = F.struct("lang", "source").alias("group")
    fences = broadcast_if_small(thresholds.select(group, "fences"))
    n_words = F.col("n_words")
    repeats_itself = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        measured.select("*", group)
        .join(fences, "group", "left")
        .withColumn("base_failed", (n_words < MIN_WORDS) | repeats_itself)
        .withColumn("broken_rules", F.array_compact(F.array(*map(if_broken, rules))))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )
