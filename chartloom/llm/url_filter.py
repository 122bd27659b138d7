"""URL filtering: explicit rules first, then gradient-boosted trees on lexical URL features.

Features and scores are SQL expressions; the trees are fitted by Spark ML and compiled to ``CASE``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.corpus import hash_sample, materialize_and_clean_shuffles
from chartloom.runtime import new_scratch_path

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host as gambling, adult, drug, advertising or spam content.
UNWANTED_HOST_WORDS = (
    *("casino", "poker", "bet", "bets", "betting", "slots", "lottery"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "popunder"),
    *("spam", "warez", "payday"),
)

FEATURES = (
    *("url_length", "host_length", "host_depth", "path_depth", "host_hyphens"),
    *("digit_ratio", "host_digit_ratio", "url_entropy", "host_entropy"),
    *(
        "n_parameters",
        "query_length",
        "suffix_length",
        "suffix_share",
        "suffix_block_rate",
    ),
)

# Pseudo-count of URLs used to smooth each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR_URLS = 20
_ROWS_PER_FITTING_TASK = 25_000


def _url_parts() -> list[Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?", group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    suffix = F.substring_index(F.substring_index(host, ".", -1), ":", 1)
    parts = {"url": url, "host": host, "path": path, "query": query, "suffix": suffix}
    return [part.alias(name) for name, part in parts.items()]


def _count_matches(col_name: str, pattern: str) -> Column:
    return F.regexp_count(col_name, F.lit(pattern))


def _entropy(col_name: str) -> Column:
    """Return the Shannon entropy of a string's characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(F.col(col_name), character)) / F.length(
            col_name
        )
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(col_name, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)


def _with_features(
    parsed_urls: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    features = {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "host_depth": _count_matches("host", r"[^.]+"),
        "path_depth": _count_matches("path", r"[^/]+"),
        "host_hyphens": _count_matches("host", "-"),
        "digit_ratio": F.try_divide(_count_matches("url", "[0-9]"), F.length("url")),
        "host_digit_ratio": F.try_divide(
            _count_matches("host", "[0-9]"), F.length("host")
        ),
        "url_entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "n_parameters": _count_matches("query", r"[^&;]+"),
        "query_length": F.length("query"),
        "suffix_length": F.length("suffix"),
        "suffix_share": F.col("suffix_share"),
        "suffix_block_rate": F.coalesce("suffix_block_rate", F.lit(block_rate)),
    }
    return parsed_urls.join(suffix_stats, "suffix", "left").withColumns(
        {
            name: F.coalesce(features[name].cast("double"), F.lit(0.0))
            for name in FEATURES
        }
    )


def compile_trees(spark: SparkSession, model: GBTClassificationModel) -> str:
    """Compile the ensemble's positive-class probability to SQL over the feature columns."""
    path = new_scratch_path(spark, "trees")
    model.save(path)
    nodes = {
        (tree, node.id): node
        for tree, node in spark.read.parquet(f"{path}/data").collect()
    }

    def to_sql(tree: int, node_id: int, weight: float) -> str:
        node = nodes[tree, node_id]
        if node.leftChild < 0:
            return f"{weight * node.prediction!r}D"
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        left = to_sql(tree, node.leftChild, weight)
        right = to_sql(tree, node.rightChild, weight)
        return f"CASE WHEN {FEATURES[feature]} <= {threshold!r}D THEN {left} ELSE {right} END"

    margin = " + ".join(
        to_sql(tree, 0, weight) for tree, weight in enumerate(model.treeWeights)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees compiled to a SQL expression, and the suffix statistics used in training."""

    probability_sql: str
    suffixes: DataFrame
    block_rate: float

    def features(self, pages: DataFrame) -> DataFrame:
        """Return each row's ``page_id``, parsed ``url`` components and ``FEATURES`` columns."""
        parsed_urls = pages.select("page_id", *_url_parts())
        return _with_features(parsed_urls, self.suffixes, self.block_rate)


def label_by_host_words(
    urls: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Weakly label an unlabelled crawl: a ``url`` is ``blocked`` if its host contains a keyword.

    The keywords are not model features. The trees learn the lexical patterns of matching URLs, so
    they generalize to hosts that the list misses.
    """
    has_keyword = F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(words)))
    return urls.select(*_url_parts()).select("url", has_keyword.alias("blocked"))


def train_url_model(
    labelled: DataFrame, n_trees: int = 16, depth: int = 3, max_rows: int = 100_000
) -> UrlModel:
    """Train gradient-boosted trees on rows of ``url`` and boolean ``blocked``.

    Suffix statistics cover all labelled URLs; the trees are fitted on the ``max_rows`` with the
    smallest hashes. Unlabelled and duplicate rows are dropped. If there is only one class the
    model always predicts it, and without labels it allows everything.
    """
    label = F.col("blocked").cast("boolean").cast("double").alias("label")
    examples = labelled.select("url", label).dropna(subset="label").distinct()
    examples = materialize_and_clean_shuffles(examples.select(*_url_parts(), "label"))
    n_examples, block_rate = examples.agg(F.count("*"), F.avg("label")).first()
    block_rate = block_rate or 0.0

    n_blocked = F.sum("label") + _SUFFIX_PRIOR_URLS * block_rate
    suffix_stats = materialize_and_clean_shuffles(
        examples.groupBy("suffix").agg(
            (F.count("*") / max(n_examples, 1)).alias("suffix_share"),
            (n_blocked / (F.count("*") + _SUFFIX_PRIOR_URLS)).alias(
                "suffix_block_rate"
            ),
        )
    )
    if block_rate in (0.0, 1.0):
        return UrlModel(f"{block_rate}D", suffix_stats, block_rate)

    sample = materialize_and_clean_shuffles(
        hash_sample(examples, max_rows, "url", "label")
    )
    n_tasks = -(-min(n_examples, max_rows) // _ROWS_PER_FITTING_TASK)
    featurized = _with_features(sample.repartition(n_tasks), suffix_stats, block_rate)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        featurized
    )
    classifier = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=0)
    model = classifier.fit(
        materialize_and_clean_shuffles(vectors.select("features", "label")).coalesce(
            n_tasks
        )
    )
    return UrlModel(
        compile_trees(labelled.sparkSession, model), suffix_stats, block_rate
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching ``host`` and ``path`` as a ``(rule, verdict)`` struct."""
    candidates = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"The rule {rule!r} must be {ALLOW!r} or {BLOCK!r}.")
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        outcome = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        candidates.append(
            F.when(host_matches & F.col("path").startswith(slash + path), outcome)
        )
    return F.coalesce(*candidates)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    ``rules`` maps patterns like ``example.org/news/`` to ``allow`` or ``block``. A rule matches its
    host and all subdomains by path prefix. The longest match wins, and ``block`` wins ties. If no
    rule matches, the URL is blocked when its score is at least ``threshold``.

    The host follows the first ``://`` and has A-Z lower-cased. A null URL, or one without ``://``,
    has an empty host and path. Rows are classified independently, regardless of id or other columns.
    """
    score = F.col("block_score")
    predicted = F.when(score >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", predicted).alias("verdict")
    columns = {
        "fit": _longest_matching_rule(rules),
        "block_score": F.expr(model.probability_sql),
    }
    scored = model.features(pages).withColumns(columns)
    return scored.select("page_id", "host", "path", "fit.rule", verdict, score)
