"""URL filtering with allow/block rules and a gradient-boosted tree fallback.

The model uses only lexical URL features. It is trained with Spark ML and compiled to a single SQL
expression, so inference is a projection in the JVM with no join or shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.llm.tables import unique_column_name
from proofbox.sinks.folders import new_folder

VERDICTS = ALLOW, BLOCK = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MAX_EXAMPLES = 50_000
MAX_SUFFIXES = 256
N_TREES, TREE_DEPTH, LEARNING_RATE = 12, 4, 0.3

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_URLS = 20

# A leaf value, or (feature index, threshold, left subtree for <=, right subtree for >).
Tree = float | tuple[int, float, "Tree", "Tree"]


@dataclass(frozen=True)
class UrlModel:
    """The overall block rate, each common suffix's block rate and frequency, and the trees."""

    block_rate: float = 0.0
    suffixes: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    trees: Sequence[Tree] = ()


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 2)


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the matching ``rule`` and its ``verdict``.

    ``rules`` maps patterns such as ``example.com/en/`` to verdicts. A rule matches URLs on its host
    or any subdomain that have its path prefix. The longest rule takes precedence, with ties broken
    by the longer host. ``rule`` and ``verdict`` are null if no rule matches.
    """
    if any(
        "/" not in rule or verdict not in VERDICTS for rule, verdict in rules.items()
    ):
        raise ValueError(
            "A rule is a host and a path, and its verdict is allow or block"
        )
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, _, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
        cases.append((host_matches & F.col("path").startswith(f"/{path}"), rule))
    null_str = F.lit(None).cast("string")
    url_parts = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    return pages.withColumns(url_parts).withColumns(
        {
            "rule": F.coalesce(*[F.when(cond, rule) for cond, rule in cases], null_str),
            "verdict": F.coalesce(
                *[F.when(cond, rules[rule]) for cond, rule in cases], null_str
            ),
        }
    )


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits, or 0 for an empty string."""

    def add_char_term(acc: Column, char: Column) -> Column:
        count = F.length(text) - F.length(F.replace(text, char))
        return acc + F.zeroifnull(count * F.log2(count))

    length = F.greatest(F.length(text), F.lit(1))
    weighted_sum = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_char_term
    )
    return F.log2(length) - weighted_sum / length


def _suffixes(url: Column) -> list[Column]:
    """Return the top-level domain and file extension, prefixed with ``host:`` and ``path:``."""
    tld = F.substring_index(url_host(url), ".", -1)
    extension = F.regexp_extract(url_path(url), r"\.(\w{1,8})\z", 1)
    return [F.concat(F.lit("host:"), tld), F.concat(F.lit("path:"), extension)]


def lexical_features(url: Column, model: UrlModel) -> dict[str, Column]:
    """Return the model's feature columns by name. A null URL is treated as an empty string."""
    url = F.coalesce(url, F.lit(""))
    host, path = url_host(url), url_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    features = {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": F.round(entropy(url), 9),
        "n_parameters": F.regexp_count(query, F.lit("[^&]+")),
    }
    suffix_stats = [(model.block_rate, 0.0), *model.suffixes.values()]
    known_suffixes = F.lit(list(model.suffixes)).cast("array<string>")
    rates, frequencies = (
        F.lit(list(values)) for values in zip(*suffix_stats, strict=True)
    )
    for kind, suffix in zip(("domain", "extension"), _suffixes(url), strict=True):
        index = F.array_position(known_suffixes, suffix).cast("int")
        features[f"{kind}_block_rate"] = F.get(rates, index)
        features[f"{kind}_share"] = F.get(frequencies, index)
    return {name: value.cast("double") for name, value in features.items()}


def _read_trees(spark: SparkSession, gbt_model: GBTClassificationModel) -> list[Tree]:
    """Save a fitted ensemble and rebuild its trees from the node table, applying tree weights."""
    model_dir = new_folder(spark, "url-trees")
    gbt_model.save(model_dir)
    rows = spark.read.parquet(f"{model_dir}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in rows}
    weights = gbt_model.treeWeights

    def build(tree_id: int, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return weights[tree_id] * node.prediction
        feature = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        return (
            feature,
            threshold,
            build(tree_id, node.leftChild),
            build(tree_id, node.rightChild),
        )

    return [build(tree_id, 0) for tree_id in range(len(weights))]


def fit_url_model(labeled_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> UrlModel:
    """Fit a model on the ``url`` values whose ``verdict`` is allow or block.

    Suffix statistics use all labeled rows; suffixes outside the ``MAX_SUFFIXES`` most frequent fall
    back to the overall rate. The trees are trained on at most ``max_examples`` distinct examples,
    sampled by hash. With only one class, the model always predicts it. With no labeled rows, it
    allows every URL.
    """
    url = F.col("url")
    examples = labeled_df.filter(F.col("verdict").isin(*VERDICTS)).select(
        url, (F.col("verdict") == BLOCK).cast("int").alias("label")
    )
    total, blocked = examples.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    base_rate = blocked / max(total, 1)
    if blocked in (0, total):
        return UrlModel(base_rate)

    top_suffixes = (
        examples.select("label", F.explode(F.array(*_suffixes(url))).alias("suffix"))
        .groupBy("suffix")
        .agg(F.count("*").alias("urls"), F.sum("label").alias("blocked"))
        .orderBy(F.desc("urls"), "suffix")
        .limit(MAX_SUFFIXES)
        .collect()
    )
    suffix_stats = {
        suffix: (
            (n_blocked + PRIOR_URLS * base_rate) / (n_urls + PRIOR_URLS),
            n_urls / total,
        )
        for suffix, n_urls, n_blocked in top_suffixes
    }
    features = F.array(
        *lexical_features(url, UrlModel(base_rate, suffix_stats)).values()
    )
    train_df = (
        examples.distinct()
        .orderBy(F.xxhash64(url), "label")
        .limit(max_examples)
        .select("label", array_to_vector(features).alias("features"))
        .cache()
    )
    classifier = GBTClassifier(
        maxIter=N_TREES,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        checkpointInterval=-1,
        seed=0,
    )
    try:
        trees = _read_trees(labeled_df.sparkSession, classifier.fit(train_df))
    finally:
        train_df.unpersist()
    return UrlModel(base_rate, suffix_stats, trees)


def _tree_value(tree: Tree, features: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(tree)
    feature, threshold, left, right = tree
    left_branch = F.when(features[feature] <= threshold, _tree_value(left, features))
    return left_branch.otherwise(_tree_value(right, features))


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel
) -> DataFrame:
    """Run :func:`apply_rules`, add ``block_score``, and use the model where no rule matches.

    Scores above 0.5 are blocked; exactly 0.5 is allowed. A ``url`` that is null or has no ``://``
    gets an empty host and path and is classified by the model. Long URLs are not truncated. Rows
    are classified independently, so duplicates are allowed. Other columns are preserved unless
    their names collide with an output column.
    """
    features_col = unique_column_name(pages, "features")
    score = F.lit(model.block_rate)
    if model.trees:
        margin = reduce(
            add, [_tree_value(tree, F.col(features_col)) for tree in model.trees]
        )
        score = (1 + F.tanh(margin)) / 2
    features = F.array(*lexical_features(F.col("url"), model).values())
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    # The generator prevents Spark from inlining the feature expressions into every tree branch.
    return (
        apply_rules(pages, rules)
        .withColumn(features_col, F.explode(F.array(features)))
        .withColumn("block_score", score)
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
        .drop(features_col)
    )
