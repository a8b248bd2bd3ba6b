"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalised text.

Normalisation handles case, accents, homoglyphs and leetspeak. A term is a word, a phrase or a stem
such as `imbecil*`. Each text position contributes the highest-weighted term starting there, unless
it is inside an exception phrase. The score rises with the total weight and falls with text length.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.homoglyphs import LazyTranslationTable, plain_form
from tickloom.llm.sampling import bounded_sample
from tickloom.llm.shingles import hash_shingles
from tickloom.llm.workers import (
    decode_utf8,
    map_rows,
    broadcast_model,
    make_row_udf,
    encode_utf8,
)
from tickloom.sources.scratch import Workspace

# A seed lexicon of common English insults, and harmless phrases that contain an insult.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dickhead*",
    "dimwit*",
    "dumbass*",
    "halfwit*",
    "idiot*",
    "imbecil*",
    "jackass*",
    "kill yourself",
    "moron",
    "moronic",
    "morons",
    "nitwit*",
    "piece of shit",
    "scumbag*",
    "shithead*",
    "stupid",
)
HARMLESS_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Digits and symbols substituted for letters. "1" may be "i" or "l", so the matcher resolves it.
_LEETSPEAK_MAP = dict(zip("0345789@$!", "oeastbgasi"))
# "@" and "$" count as letters only before a letter, and "!" only between two letters.
# Elsewhere they are punctuation.
_SYMBOL_PATTERN = re.compile(r"([@$](?<![@$!].)[@$]?(?=\w)|!(?<=\w!)(?=\w))|[@$!]+")

_STEM_LENGTHS = (5, 6, 7)
# A term is learned if the Wilson lower bound of its toxic document rate (at `_Z` standard errors)
# has a lift of at least `_LEAST_LIFT`, scaled so that 0 is the base rate and 1 is always toxic.
_Z, _LEAST_LIFT = 2.0, 0.4
_MAX_BUFFERED_TERMS = 500_000
# Additive smoothing for weight and length, to avoid extreme ratios for unmatched or short texts.
_WEIGHT_FLOOR, _LENGTH_FLOOR = 0.1, 100


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the calibration that converts its matches to a score.

    With `calibration` (a, b, c), the score's log odds are a + b log(weight) - c log(word count).
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    exceptions: tuple[str, ...] = HARMLESS_PHRASES
    calibration: tuple[float, float, float] = (7.5, 3.0, 1.5)


def _normalise_character(character: str) -> str:
    normalised = []
    for part in unicodedata.normalize("NFKD", character):
        for letter in (
            "" if unicodedata.category(part) == "Mn" else plain_form(part).lower()
        ):
            if letter.isalnum():
                normalised.append(_LEETSPEAK_MAP.get(letter, letter))
            else:
                normalised.append(letter if letter in _LEETSPEAK_MAP else " ")
    return "".join(normalised)


_NORMALISATION_TABLE = LazyTranslationTable(_normalise_character)


def extract_normalised_words(text: str) -> list[str]:
    """Normalise a text and split it into words for lexicon matching."""
    text = text.translate(_NORMALISATION_TABLE)
    if "@" in text or "$" in text or "!" in text:
        text = _SYMBOL_PATTERN.sub(
            lambda m: "".join(map(_LEETSPEAK_MAP.get, m[1])) if m[1] else " ", text
        )
    return text.split()


def _collapse_ambiguous_letters(normalised: str) -> str:
    """Map "l" and "1" to "i", since "1" can represent either letter."""
    return normalised.replace("l", "i").replace("1", "i")


class LexiconMatcher:
    """Matches all terms and exceptions in a single pass, using one Aho-Corasick automaton."""

    def __init__(self, lexicon: tuple[Mapping[str, float], Iterable[str]]) -> None:
        weights, exceptions = lexicon
        terms_by_pattern: dict[str, dict[str, float | None]] = defaultdict(dict)
        for term, weight in [
            *weights.items(),
            *((phrase, None) for phrase in exceptions),
        ]:
            if words := extract_normalised_words(term):
                key = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                terms_by_pattern[_collapse_ambiguous_letters(key)][key] = weight
        self._automaton = ahocorasick.Automaton()
        for pattern, terms in terms_by_pattern.items():
            self._automaton.add_word(pattern, tuple(terms.items()))
        self._automaton.make_automaton()

    def _matches(self, normalised: str) -> Iterator[tuple[int, int, float | None]]:
        """Yield (first index, last index, weight) for each match. Exceptions have weight None."""
        for last, terms in (
            self._automaton.iter(_collapse_ambiguous_letters(normalised))
            if len(self._automaton)
            else ()
        ):
            for term, weight in terms:
                first = last - len(term) + 1
                matched = normalised[first : last + 1]
                if matched == term or all(
                    a == b or "1" in (a, b) for a, b in zip(matched, term)
                ):
                    yield first, last, weight

    def measure(self, text: str) -> tuple[float, int]:
        """Return the total match weight and word count of a text."""
        words = extract_normalised_words(text)
        max_weights: dict[int, float] = {}
        excluded_positions: set[int] = set()
        for first, last, weight in self._matches(f" {' '.join(words)} "):
            if weight is None:
                excluded_positions.update(range(first, last))
            else:
                max_weights[first] = max(weight, max_weights.get(first, 0.0))
        return math.fsum(
            w for first, w in max_weights.items() if first not in excluded_positions
        ), len(words)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add `toxicity`, a score from 0 to 1 computed from each row's `text` alone.

    Null text is treated as empty. Rows are processed independently, so duplicates are preserved.
    An existing `toxicity` column is overwritten, and all other columns pass through.
    """
    return docs.withColumn("toxicity", _build_score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `threshold`, unchanged."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_labels: int = 1_000_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Extend a model's lexicon from `labels` (doc_id, toxic), and calibrate its scores on them.

    To bound broadcast size, at most `max_labels` hash-sampled labels and the top `max_terms` terms
    are used. Labels other than 0 and 1 are ignored, and a document with conflicting labels is
    treated as toxic. Return `base_model` unless both classes are present.
    """
    valid_labels = labels.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    texts = docs.select("doc_id", encode_utf8().alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        sampled_labels = workspace.store(
            bounded_sample(valid_labels, "doc_id", max_labels)
        )
        deduped_labels = workspace.store(
            _deduplicate_by_minhash(texts.join(F.broadcast(sampled_labels), "doc_id"))
        )
        doc_count, toxic_count = deduped_labels.agg(F.count("*"), F.sum("toxic")).head()
        if not doc_count or toxic_count in (0, doc_count):
            return base_model
        examples = texts.join(F.broadcast(deduped_labels), "doc_id").select(
            "toxic", "text"
        )
        terms = _select_predictive_terms(examples, toxic_count / doc_count, max_terms)
        model, *leave_one_out_models = (
            replace(
                base_model,
                weights={
                    **base_model.weights,
                    **{t.term: t[weight_col] for t in terms if t[weight_col]},
                },
            )
            for weight_col in ("weight", "less_one_clean", "less_one_toxic")
        )
        return replace(
            model,
            calibration=_fit_calibration(
                examples, leave_one_out_models, base_model.calibration
            ),
        )


def _make_matcher_loader(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[], LexiconMatcher]:
    return broadcast_model(
        spark, LexiconMatcher, (dict(model.weights), model.exceptions)
    )


def _calibration_features(weight: float, word_count: int) -> tuple[float, float, float]:
    return 1.0, math.log(weight + _WEIGHT_FLOOR), -math.log(word_count + _LENGTH_FLOOR)


def _logistic(log_odds):
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    get_matcher = _make_matcher_loader(spark, model)
    calibration = np.array(model.calibration)

    def score_text(text: bytes) -> float:
        weight, word_count = get_matcher().measure(decode_utf8(text))
        return (
            _logistic(calibration @ _calibration_features(weight, word_count))
            if weight
            else 0.0
        )

    return make_row_udf(score_text, "double")(encode_utf8())


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one document per label and minimum 5-gram hash.

    Near-duplicates usually share that hash, so this stops them from being counted repeatedly.
    """
    minhash_udf = make_row_udf(
        lambda text: hash_shingles(decode_utf8(text), 5).view(np.int64).min(), "long"
    )
    return (
        examples.select("doc_id", "toxic", minhash_udf("text").alias("family"))
        .groupBy("family", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("family")
    )


def _count_terms(examples: Iterable[tuple]) -> Iterator[tuple]:
    """Yield (term, document count, toxic count), pre-aggregated in a bounded per-task buffer."""
    doc_counts, toxic_counts = Counter(), Counter()
    for is_toxic, text in examples:
        words = set(extract_normalised_words(decode_utf8(text).replace("1", "i")))
        stems = {
            word[:size] for size in _STEM_LENGTHS for word in words if len(word) >= size
        }
        terms = [*words, *(f"{stem}*" for stem in stems)]
        doc_counts.update(terms)
        if is_toxic:
            toxic_counts.update(terms)
        if len(doc_counts) > _MAX_BUFFERED_TERMS:
            yield from (
                (term, count, toxic_counts.get(term, 0))
                for term, count in doc_counts.items()
            )
            doc_counts, toxic_counts = Counter(), Counter()
    yield from (
        (term, count, toxic_counts.get(term, 0)) for term, count in doc_counts.items()
    )


def _select_predictive_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[Row]:
    """Return the top terms, weighted by a lower bound on their lift over the base toxicity rate.

    Alongside `weight`, each row has leave-one-out weights that omit one clean or toxic document.
    """

    def compute_weight(doc_count: Column, toxic_count: Column) -> Column:
        margin = _Z * F.sqrt(
            toxic_count * (1 - F.try_divide(toxic_count, doc_count)) + _Z**2 / 4
        )
        lower_bound = (toxic_count + _Z**2 / 2 - margin) / (doc_count + _Z**2)
        lift = (lower_bound - base_rate) / (1 - base_rate)
        return F.when((toxic_count <= doc_count) & (lift >= _LEAST_LIFT), lift**2)

    doc_count = F.col("seen")
    toxic_count = F.col("toxic")
    return (
        map_rows(examples, _count_terms, "term string, seen long, toxic long")
        .groupBy("term")
        .agg(F.sum(doc_count).alias("seen"), F.sum(toxic_count).alias("toxic"))
        .filter(toxic_count > 0)
        .select(
            "term",
            compute_weight(doc_count, toxic_count).alias("weight"),
            compute_weight(doc_count - 1, toxic_count).alias("less_one_clean"),
            compute_weight(doc_count - 1, toxic_count - 1).alias("less_one_toxic"),
        )
        .dropna(how="all", subset=["weight", "less_one_clean"])
        .orderBy(F.desc("weight"), "term")
        .take(max_terms)
    )


def _fit_calibration(
    examples: DataFrame,
    models_by_label: Sequence[ToxicityModel],
    base_calibration: tuple[float, float, float],
) -> tuple[float, float, float]:
    """Fit logistic regression on binned features, weakly regularised towards `base_calibration`.

    Each example is measured with the leave-one-out lexicon for its label to avoid target leakage.
    Otherwise spurious terms would look predictive, since they were selected on the same documents.
    """
    matcher_loaders = [
        _make_matcher_loader(examples.sparkSession, model) for model in models_by_label
    ]

    def bin_features(label: int, text: bytes) -> list[float] | None:
        weight, word_count = matcher_loaders[label]().measure(decode_utf8(text))
        return (
            [round(value, 1) for value in _calibration_features(weight, word_count)]
            if weight
            else None
        )

    features = make_row_udf(bin_features, "array<double>")("toxic", "text").alias(
        "point"
    )
    grouped = examples.select(features, "toxic").dropna().groupBy("point")
    bins = sorted(grouped.agg(F.count("*"), F.sum("toxic")).collect())
    if not bins:
        return base_calibration
    x, doc_counts, toxic_counts = map(np.array, zip(*bins))
    prior = np.array(base_calibration)
    l2_penalty = np.diag([0.1, 1.0, 1.0])
    # Using this bound on the Hessian ensures every step improves the fit, even for separable classes.
    inverse_hessian_bound = np.linalg.inv(x.T * doc_counts @ x / 4 + l2_penalty)
    coefs = prior
    for _ in range(2000):
        gradient = x.T @ (
            toxic_counts - doc_counts * _logistic(x @ coefs)
        ) - l2_penalty @ (coefs - prior)
        coefs = coefs + inverse_hessian_bound @ gradient
    return tuple(coefs.tolist())
