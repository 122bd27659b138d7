"""Sampling a corpus so that its tokens meet target weights by source, language and topic.

Documents are summed into cells, one per combination. Iterative proportional fitting (Deming and
Stephan, 1940) scales the cells' sampling probabilities to each dimension's targets in turn until
they settle, and each document is then drawn with its cell's probability. All of it is SQL.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.literals import literal_map
from chartloom.llm.corpus import (
    materialize_and_clean_shuffles,
    deterministic_uniform,
    text_or_empty,
    keep_doc_ids,
)
from chartloom.runtime import delete_materialized

DIMENSIONS = ("source", "lang", "topic")
UNKNOWN = "unknown"
DEFAULT_TOPIC = "general"

# Lower-case words that point to a topic.
TOPIC_WORDS = {
    "business": (
        "market",
        "price",
        "company",
        "revenue",
        "customer",
        "invoice",
        "shares",
    ),
    "health": ("patient", "disease", "treatment", "doctor", "symptoms", "clinical"),
    "legal": (
        "license",
        "licensed",
        "copyright",
        "rights",
        "court",
        "liability",
        "warranty",
    ),
    "music": ("album", "song", "band", "chart", "concert", "singer", "lyrics"),
    "science": (
        "theorem",
        "experiment",
        "hypothesis",
        "molecule",
        "equation",
        "species",
    ),
    "software": (
        "function",
        "server",
        "token",
        "password",
        "database",
        "compiler",
        "api",
    ),
}

# Up to this many cells are fitted by one task, without a shuffle per step.
MAX_CELLS_PER_TASK = 200_000
_SWEEPS_PER_TASK = 4


@dataclass(frozen=True)
class MixtureConfig:
    """What the sample should look like.

    ``weights`` gives, for any of ``DIMENSIONS``, the relative token weight of each value; a value
    that is not listed gets none. Another dimension's values are weighted by their tokens to the
    power of ``smoothing``, which favours the small ones. The sample aims at ``keep_share`` of all
    tokens. Fitting ends when a sweep moves less than ``tolerance`` of the sample's tokens.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    keep_share: float = 0.5
    smoothing: float = 0.7
    tolerance: float = 1e-4
    max_sweeps: int = 400
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.keep_share <= 1:
            raise ValueError("keep_share must be above 0 and at most 1.")
        if not set(self.weights) <= set(DIMENSIONS):
            raise ValueError(f"Weights can be given for {', '.join(DIMENSIONS)} only.")
        if any(
            weight < 0 for values in self.weights.values() for weight in values.values()
        ):
            raise ValueError("Weights must not be negative.")


def _keyword_topic(words: Column) -> Column:
    """The topic with most distinct words in the text; a tie goes to the first by name."""
    every_word = [word for topic_words in TOPIC_WORDS.values() for word in topic_words]

    def best_of(found: Column) -> Column:
        votes = [
            F.struct(
                -F.size(F.array_intersect(found, F.lit(list(topic_words)))),
                F.lit(topic),
            )
            for topic, topic_words in TOPIC_WORDS.items()
        ]
        return F.when(F.size(found) == 0, DEFAULT_TOPIC).otherwise(
            F.least(*votes)["col2"]
        )

    # The array of one element binds the intersection to a name, so it is computed once.
    return F.transform(F.array(F.array_intersect(words, F.lit(every_word))), best_of)[0]


def profile_documents(docs: DataFrame, topic: Column | None = None) -> DataFrame:
    """Each row's ``doc_id``, its value in every dimension and its words as ``n_tokens``.

    ``topic`` is an expression over ``docs``; without it the topic is told from ``TOPIC_WORDS``.
    """
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"\S+"), 0)
    given = [] if topic is None else [topic.alias("topic")]
    split = docs.select("doc_id", "source", "lang", *given, words.alias("words"))
    if topic is None:
        split = split.withColumn("topic", _keyword_topic(F.col("words")))
    values = [
        F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN)) for name in DIMENSIONS
    ]
    n_tokens = F.size("words").cast("bigint")
    return split.select("doc_id", *values, n_tokens).toDF(
        "doc_id", *DIMENSIONS, "n_tokens"
    )


def _tokens_per_weight(values: DataFrame, budget: float) -> float:
    """The rate at which the values fill the budget, although none gives more than its tokens.

    Each pass hands what the exhausted values lack to the others, until no further one runs out.
    """
    rate, n_before = 0.0, -1
    while True:
        exhausted = F.col("held") <= F.col("weight") * rate
        n_exhausted, given, open_weight = values.agg(
            F.count_if(exhausted),
            F.sum(F.when(exhausted, F.col("held")).otherwise(0)),
            F.sum(F.when(~exhausted, F.col("weight"))),
        ).first()
        if n_exhausted <= n_before or not open_weight:
            return rate
        rate = (budget - given) / open_weight
        n_before = n_exhausted


def _compute_token_targets(
    cells: DataFrame, dimension: str, mixture: MixtureConfig, budget: float
) -> DataFrame:
    """The tokens that are asked of each value of ``dimension``."""
    if dimension in mixture.weights:
        listed = {
            value: float(weight) for value, weight in mixture.weights[dimension].items()
        }
        weight = F.try_element_at(literal_map(listed, "string", "double"), dimension)
    else:
        weight = F.pow(F.sum("tokens"), mixture.smoothing)
    values = cells.groupBy(dimension).agg(
        F.coalesce(weight, F.lit(0.0)).alias("weight"), F.sum("tokens").alias("held")
    )
    target = F.col("weight") * _tokens_per_weight(values, budget)
    return values.select(dimension, target.alias(f"{dimension}_target"))


def _run_raking_sweep(cells: DataFrame, in_one_task: bool) -> DataFrame:
    """Scale the probabilities to each dimension's targets, trimming them at 1."""
    cells = cells.withColumn("before", F.col("probability"))
    sampled = F.sum(F.col("tokens") * F.col("probability"))
    for dimension in reversed(DIMENSIONS):
        if in_one_task:
            cells = cells.withColumn(
                "sampled", sampled.over(Window.partitionBy(dimension))
            )
        else:
            cells = cells.join(
                cells.groupBy(dimension).agg(sampled.alias("sampled")), dimension
            )
        factor = F.coalesce(F.try_divide(f"{dimension}_target", "sampled"), F.lit(0.0))
        scaled = F.least(F.col("probability") * factor, F.lit(1.0))
        cells = cells.withColumn("probability", scaled).drop("sampled")
    return cells


def rake(
    profiles: DataFrame, mixture: MixtureConfig, task_cells: int = MAX_CELLS_PER_TASK
) -> DataFrame:
    """The ``tokens`` and sampling ``probability`` of every cell that has tokens.

    No document is drawn twice. A value with too few tokens for its target therefore gives all that
    it has, and the others share the rest. Where targets contradict each other, those of the
    sources prevail. A fit that has not settled after ``max_sweeps`` is used with a warning.
    """
    cells = profiles.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    cells = materialize_and_clean_shuffles(cells.filter(F.col("tokens") > 0))
    n_cells, n_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    budget = mixture.keep_share * (n_tokens or 0)

    fitted = cells.withColumn("probability", F.lit(float(mixture.keep_share)))
    for dimension in DIMENSIONS:
        fitted = fitted.join(
            _compute_token_targets(cells, dimension, mixture, budget), dimension
        )
    fitted = materialize_and_clean_shuffles(fitted)

    in_one_task = n_cells <= task_cells
    sweeps_per_job = _SWEEPS_PER_TASK if in_one_task else 1
    moved = F.sum(F.col("tokens") * F.abs(F.col("probability") - F.col("before")))
    for _ in range(0, mixture.max_sweeps, sweeps_per_job):
        swept = fitted.coalesce(1) if in_one_task else fitted
        for _ in range(sweeps_per_job):
            swept = _run_raking_sweep(swept, in_one_task)
        spent = fitted
        fitted = materialize_and_clean_shuffles(swept)
        delete_materialized(spent)
        if (fitted.agg(moved).first()[0] or 0) <= mixture.tolerance * budget:
            break
    else:
        warnings.warn(
            f"The mixture has not settled in {mixture.max_sweeps} sweeps.", stacklevel=2
        )
    return fitted.select(
        *DIMENSIONS, "tokens", F.round("probability", 12).alias("probability")
    )


def sample_mixture(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    topic: Column | None = None,
) -> DataFrame:
    """Every row's profile with its calibrated ``probability`` and whether it is ``selected``.

    ``docs`` needs ``source`` and ``lang``; a null value counts as ``unknown``. A text without words
    has probability 0. The draw is a hash of ``doc_id``, so rows with one id are drawn together, and
    all count towards the tokens. Rows without an id are left out.
    """
    profiles = materialize_and_clean_shuffles(
        profile_documents(docs.filter(F.col("doc_id").isNotNull()), topic)
    )
    cells = rake(profiles, mixture).drop("tokens")
    probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0)
    draw = deterministic_uniform(F.lit(f"mixture {mixture.seed}"), "doc_id")
    return profiles.join(cells, list(DIMENSIONS), "left").select(
        *profiles.columns,
        probability.alias("probability"),
        (draw < probability).alias("selected"),
    )


def mix_to_targets(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    topic: Column | None = None,
) -> DataFrame:
    """The rows of ``docs`` that :func:`draw_mixture` selects, with all their columns."""
    return keep_doc_ids(docs, sample_mixture(docs, mixture, topic).filter("selected"))
