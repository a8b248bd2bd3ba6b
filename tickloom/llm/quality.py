"""Quality filtering rules with a statistical guarantee on the false rejection rate.

Implements "learn then test" (Angelopoulos et al., 2021). A third of the labelled texts is used to
fit a sequence of increasingly strict candidate cutoffs. The rest is a holdout, on which each
candidate is tested per stratum with an exact binomial test of the null hypothesis that its false
rejection rate exceeds the limit. A Bonferroni correction is applied across strata. The candidates
are nested and tested in a fixed sequence, so they need no further correction.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.binomial import binomial_cdf
from tickloom.llm.hot_keys import salted_join
from tickloom.llm.workers import decode_utf8, map_groups, make_row_udf, encode_utf8
from tickloom.sources.scratch import materialise

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_non_letters",
)
# Each rule is a 0-1 ratio, as (numerator, denominator) in SQL. Higher means lower quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "upper_case": ("n_upper_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_NON_LETTERS = bytes(
    c for c in range(128) if not chr(c).isalpha() and c not in _WHITESPACE
)
# Ratios are binned in steps of 0.001.
_HISTOGRAM_STEPS = 1000
# For each candidate, how many bad documents a cutoff must reject per good document rejected.
_FALSE_REJECTION_COSTS = (1024, 256, 64, 16, 4)


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """With probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`.

    Applies to texts that pass the base rules, assuming the labelled sample is representative.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def text_counts(text: bytes) -> tuple[int, ...]:
    """Compute `COUNT_COLUMNS` for UTF-8 text. Words split on ASCII whitespace, lines on LF."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    non_whitespace = text.translate(None, _WHITESPACE)
    return (
        len(words),
        len(decode_utf8(non_whitespace)),
        len(non_whitespace) - len(non_whitespace.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_ngrams(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        len(non_whitespace) - len(non_whitespace.translate(None, _NON_LETTERS)),
    )


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    """Count words in repeated 8-grams, deriving 2-, 4- and 8-gram ids from those of their halves."""
    ngram_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    for half_width in (1, 2, 4):
        pair_keys = ngram_ids[:-half_width] * len(words) + ngram_ids[half_width:]
        _, ngram_ids, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        if len(counts) == len(pair_keys):
            return 0
    return np.count_nonzero(np.convolve(counts[ngram_ids] > 1, np.ones(8)))


def measure_quality(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return (doc_id, stratum, text_hash, `COUNT_COLUMNS`, base_failed) for each row.

    The base rules need no labels. A text fails them if it has fewer than 20 words, or if more
    than 30% of its words are in 8-grams that repeat within the text.
    """
    counts_udf = make_row_udf(
        text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return docs.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        F.xxhash64(encode_utf8()).alias("text_hash"),
        counts_udf(encode_utf8()).alias("counts"),
    ).selectExpr(
        "doc_id",
        "stratum",
        "text_hash",
        "counts.*",
        "counts.n_words < 20 OR 100 * counts.n_repeat_words > 30 * counts.n_words AS base_failed",
    )


def certify_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return (stratum, cutoffs, good, rejected, p_value) for each stratum with certified cutoffs.

    `cutoffs` maps each rule to the ratio above which it rejects. `good` and `rejected` count the
    holdout's good texts and false rejections. Each stratum uses its certified candidate with the
    fewest errors. `labels` has doc_id and quality (1 for good, 0 for bad); other values are
    ignored. Identical texts are deduplicated and count as good if any copy is labelled good.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    examples = materialise(
        metrics.filter(~F.col("base_failed"))
        .join(valid_labels, "doc_id")
        .groupBy(
            "stratum", "text_hash", *(_rule_ratio(rule).alias(rule) for rule in RULES)
        )
        .agg((F.max("quality") == 1).alias("good"))
    )
    is_train = F.pmod("text_hash", F.lit(3)) == 0
    candidates = _propose_candidate_cutoffs(examples.filter(is_train))
    holdout = examples.filter(~is_train)
    alpha = (1 - guarantee.confidence) / max(
        holdout.select("stratum").distinct().count(), 1
    )

    def count_rejected(cutoffs: dict[str, float], condition: Column) -> Column:
        return F.count_if(
            condition & F.greatest(*(F.col(rule) > cutoffs[rule] for rule in RULES))
        )

    holdout_counts = holdout.groupBy("stratum").agg(
        F.count_if("good").alias("n_good"),
        F.array(
            *(count_rejected(cutoffs, F.col("good")) for cutoffs in candidates)
        ).alias("lost"),
        F.array(
            *(count_rejected(cutoffs, ~F.col("good")) for cutoffs in candidates)
        ).alias("caught"),
    )
    return map_groups(
        holdout_counts,
        ["stratum"],
        ["n_good", "lost", "caught"],
        partial(
            _select_certified_cutoffs, candidates, guarantee.false_rejection, alpha
        ),
        "stratum string, cutoffs map<string, double>, good long, rejected long, p_value double",
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return (doc_id, `COUNT_COLUMNS`, base_failed, kept, broken_rules) for each row.

    A row is kept if it passes the base rules and its stratum's certified cutoffs. With too few
    labels to certify any, only the base rules apply. Null text is treated as empty, and a null
    stratum forms its own group. Duplicate rows are preserved, and other columns are ignored.
    """
    metrics = materialise(measure_quality(docs, stratum))
    certified = certify_cutoffs(metrics, labels, guarantee)
    # Wrap the stratum in an array to make the join null-safe.
    join_key = {"stratum": F.array("stratum")}
    metrics = metrics.withColumns(join_key)
    certified = certified.withColumns(join_key)
    strata = materialise(
        metrics.groupBy("stratum").count().join(certified, "stratum", "left")
    )
    violations = [
        F.when(_rule_ratio(rule) > F.col("cutoffs")[rule], rule) for rule in RULES
    ]
    return (
        salted_join(
            metrics, strata, ["stratum"], "count", ["doc_id", "text_hash"], "left"
        )
        .withColumn("broken_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules")
    )


def _rule_ratio(rule: str) -> Column:
    return F.coalesce(F.try_divide(*map(F.expr, RULES[rule])), F.lit(0.0))


def _propose_candidate_cutoffs(examples: DataFrame) -> list[dict[str, float]]:
    """Derive candidate cutoffs, lenient to strict, from a histogram of up to 1001 bins per rule."""
    histogram = (
        examples.unpivot("good", list(RULES), "rule", "share")
        .groupBy(
            "rule", F.col("good").cast("int"), F.ceil(F.col("share") * _HISTOGRAM_STEPS)
        )
        .count()
    )
    counts = {rule: np.zeros((2, _HISTOGRAM_STEPS + 1)) for rule in RULES}
    for rule, label, bin_index, n_texts in histogram.collect():
        counts[rule][label, np.clip(bin_index, 0, _HISTOGRAM_STEPS)] += n_texts
    candidates = [{} for _ in _FALSE_REJECTION_COSTS]
    for rule, bin_counts in counts.items():
        true_rejections, false_rejections = bin_counts.sum(
            axis=1, keepdims=True
        ) - bin_counts.cumsum(axis=1)
        cutoff = 1.0
        for candidate, cost in zip(candidates, _FALSE_REJECTION_COSTS):
            # Add a 0.5 pseudocount so that one or two chance true rejections cannot enable a rule.
            gain = true_rejections - cost * (false_rejections + 0.5)
            if gain.max() > 0:
                # Use the median of tied cutoffs to leave a margin on both sides.
                cutoff = min(
                    cutoff,
                    float(np.median(np.flatnonzero(gain == gain.max())))
                    / _HISTOGRAM_STEPS,
                )
            candidate[rule] = cutoff
    return candidates


def _select_certified_cutoffs(
    ladder: list[dict], risk: float, level: float, stratum: tuple, tallies: list[tuple]
) -> Iterator[tuple]:
    ((n_good, false_rejections, true_rejections),) = tallies
    p_values = [binomial_cdf(errors, n_good, risk) for errors in false_rejections]
    certified_indices = list(
        takewhile(lambda i: p_values[i] <= level, range(len(ladder)))
    )
    if certified_indices:
        best_index = max(
            certified_indices, key=lambda i: true_rejections[i] - false_rejections[i]
        )
        yield *stratum, ladder[best_index], n_good, false_rejections[
            best_index
        ], p_values[best_index]
