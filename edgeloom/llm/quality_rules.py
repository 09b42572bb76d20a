"""Rule-based quality filters with cutoffs calibrated to bound the false rejection rate.

Each combination of candidate cutoffs defines a null hypothesis: "its false rejection rate in this
stratum exceeds the limit". Each is tested on a labelled holdout set with an exact binomial test,
with Bonferroni correction over all combinations and strata. The most accurate combination that
passes is selected; the correction is what makes that selection valid (Angelopoulos et al., "Learn
then Test", 2021). Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_entries,
    map_from_entries,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from edgeloom.functions.constants import constant
from edgeloom.llm.columns import (
    WORD_PATTERN,
    add_fields,
    let,
    pack,
    positions,
    unpack,
    words,
)
from edgeloom.operators.joins import lookup_join
from edgeloom.runtime.scratch import store

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WIDTH = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Beyond this multiple of sqrt(n) from the mean, binomial probabilities underflow a double.
_TAIL_WIDTH = 20


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a text if ``signal / per`` exceeds the cutoff chosen from ``cutoffs``."""

    name: str
    signal: str
    per: str
    cutoffs: tuple[float, ...]

    def value(self) -> Column:
        return coalesce(try_divide(self.signal, self.per), lit(0.0))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0.05, 0.1, 0.3)),
    QualityRule("capitals", "n_capitals", "word_chars", (0.15, 0.3, 0.5)),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", (0.3, 0.5)),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0.2, 0.35)),
    QualityRule("word_length", "word_chars", "n_words", (10.0, 20.0)),
)


def text_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signals used by the rules, computed on the full text without a shuffle.

    The signals are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (those that duplicate an earlier
    line) and ``n_repeat_words`` (words in a trigram that occurs more than once). ``base_failed`` is
    true if a text has fewer than 50 words or more than half of them are repeated. Null or empty
    text has all counts at 0, so it fails.
    """
    text = coalesce("text", lit(""))

    def build_signals(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    with_signals = add_fields(
        docs,
        let(
            words(text), lambda w: let(nonblank_lines, lambda ls: build_signals(w, ls))
        ),
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_signals.withColumn("base_failed", failed)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting so that duplicates are adjacent."""

    def get_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WIDTH))
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        starts = F.filter(sorted_ngrams, has_duplicate)["start"]
        spans = transform(
            starts, lambda start: array(*(start + n for n in range(REPEAT_WIDTH)))
        )
        return size(array_distinct(flatten(spans)))

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(sort_array(indexed), count_covered_words)
        )

    return let(
        transform(positions(size(tokens) - REPEAT_WIDTH + 1), get_ngram), count_repeats
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Select ``cutoffs`` for each ``stratum``, as a map from enabled rule name to cutoff.

    ``labels`` gives the ``quality`` (1 or 0) of a random holdout set by ``doc_id``. With
    probability ``confidence``, simultaneously across all strata, the cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the base rules. Each row also has the
    holdout counts ``n_good``, ``n_bad``, ``good_rejected`` and ``bad_rejected``.

    Strata with too few good documents to reach significance are omitted. Null is its own stratum.
    Null labels are ignored, a document with both labels counts as good, and duplicate rows count
    once. Ties are broken by fewer false rejections, then by more rules and stricter cutoffs.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the tolerated share and the confidence must lie between 0 and 1"
        )
    grid = [[*sorted(rule.cutoffs), None] for rule in rules]
    candidates = [
        {
            rule.name: cutoff
            for rule, cutoff in zip(rules, combination, strict=True)
            if cutoff is not None
        }
        for combination in product(*grid)
    ]
    histogram = store(_holdout_histogram(signals, labels, stratum, rules))
    sizes = histogram.groupBy("stratum").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad")
    )
    alpha = (1 - confidence) / (len(candidates) * max(sizes.count(), 1))
    critical_values = add_max_allowed_failures(
        sizes, "n_good", max_false_rejection, alpha
    )

    candidates_col = constant(candidates, "array<map<string, double>>")
    exploded = histogram.select(
        "*", posexplode(candidates_col).alias("candidate", "cutoffs")
    )
    is_rejected = size(_failed_rules(col("values"), col("cutoffs"), rules)) > 0
    rejection_counts = exploded.groupBy("stratum", "candidate").agg(
        *(
            F.sum(is_rejected.cast("int") * col(k)).alias(f"{k}_rejected")
            for k in ("good", "bad")
        )
    )
    good_rejected = col("good_rejected")
    bad_rejected = col("bad_rejected")
    valid_candidates = rejection_counts.join(critical_values, "stratum").filter(
        good_rejected <= col("allowed")
    )
    best = F.min(
        struct(
            good_rejected - bad_rejected, "good_rejected", "candidate", "bad_rejected"
        )
    )
    return (
        valid_candidates.groupBy(*sizes.columns)
        .agg(best.alias("best"))
        .select(
            col("stratum")[0].alias("stratum"),
            candidates_col[col("best.candidate")].alias("cutoffs"),
            *("n_good", "n_bad", "best.good_rejected", "best.bad_rejected"),
        )
    )


def apply_rules(
    signals: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add ``failed_rules``, and a ``kept`` flag for rows that pass the calibrated and base rules.

    Strata without ``cutoffs`` use only the base rules. A value equal to its cutoff passes.
    """
    working_cols = {
        "stratum": _stratum_key(stratum),
        "values": array(*(rule.value() for rule in rules)),
        "base_failed": col("base_failed"),
    }
    cutoff_lookup = cutoffs.select(
        _stratum_key("stratum"), map_entries("cutoffs").alias("cutoffs")
    )
    with_cutoffs = lookup_join(pack(signals, working_cols), cutoff_lookup, "stratum")
    failed = _failed_rules(col("values"), map_from_entries("cutoffs"), rules)
    passes_all = ~col("base_failed") & (size(failed) == 0)
    return unpack(with_cutoffs, {"kept": passes_all, "failed_rules": failed})


def add_max_allowed_failures(
    df: DataFrame, trials_col: str, rate: float, alpha: float
) -> DataFrame:
    """Add ``allowed``, the largest k with P(Binomial(n, rate) <= k) <= ``alpha``.

    ``trials_col`` holds n. Rows must be distinct, and those with no such k are dropped. The PMF is
    computed by recurrence in log space, so it is stable for any number of trials.
    """
    n, k = col(trials_col), col("k")
    low = greatest(floor(n * rate - _TAIL_WIDTH * sqrt(n)), lit(0))
    high = least(ceil(n * rate + _TAIL_WIDTH * sqrt(n)), n)
    full_window = Window.partitionBy(*df.columns)
    running_window = full_window.orderBy(k).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_ratio = when(
        k > low, log((n - k + 1) / k) + math.log(rate / (1 - rate))
    ).otherwise(0.0)
    cdf = (
        df.withColumn("k", explode(sequence(low, high)))
        .withColumn("mass", F.sum(log_ratio).over(running_window))
        .withColumn("mass", exp(col("mass") - F.max("mass").over(full_window)))
        .withColumn(
            "tail", F.sum("mass").over(running_window) / F.sum("mass").over(full_window)
        )
    )
    critical_region = cdf.filter(col("tail") <= alpha)
    return critical_region.groupBy(*df.columns).agg(F.max(k).alias("allowed"))


def _holdout_histogram(
    signals: DataFrame, labels: DataFrame, stratum: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count ``good`` and ``bad`` documents by ``stratum`` and ``values`` rounded up to a cutoff."""

    def round_up_to_cutoff(rule: QualityRule) -> Column:
        upper_bounds = [
            when(rule.value() <= cutoff, float(cutoff))
            for cutoff in sorted(rule.cutoffs)
        ]
        return coalesce(*upper_bounds, lit(math.inf))

    valid_labels = labels.filter(col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("is_good")
    )
    values = array(*map(round_up_to_cutoff, rules)).alias("values")
    eligible = signals.filter(~col("base_failed")).select(
        "doc_id", _stratum_key(stratum), values
    )
    return (
        eligible.join(doc_labels, "doc_id")
        .distinct()
        .groupBy("stratum", "values")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )


def _stratum_key(column: str) -> Column:
    """Wrap the column in an array to make a null-safe join key."""
    return array(column).alias("stratum")


def _failed_rules(
    values: Column, cutoffs: Column, rules: Sequence[QualityRule]
) -> Column:
    names = [
        when(values[index] > try_element_at(cutoffs, lit(rule.name)), rule.name)
        for index, rule in enumerate(rules)
    ]
    return array_compact(array(*names))
