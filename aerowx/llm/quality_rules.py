"""Text quality from a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled texts; every path from a root to a node is
a rule, a conjunction of thresholds such as ``upper > 0.4 and words > 12``.  A
logistic regression with a lasso penalty keeps the few rules that matter, and
those become one Spark column expression that scores any number of texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.common import bounded_sample

#: One threshold: (statistic, is the value above it, threshold).
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text as doubles; a NULL text counts as empty, and an empty text has zeros."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_words = F.size(words)
    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0).cast("double")
    return {
        "chars": chars.cast("double"),
        "words": n_words.cast("double"),
        "word_length": share(chars, n_words),
        "distinct": share(F.size(F.array_distinct(words)), n_words),
        "stutter": share(F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s\1(?!\S))")), n_words),
        "upper": share(F.regexp_count(text, F.lit(r"\p{Lu}")), chars),
        "marks": share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")), chars),
        "digits": share(F.regexp_count(text, F.lit(r"\p{N}")), chars),
        "lines": share(F.regexp_count(text, F.lit("\n")), n_words),
    }


STATISTICS = ["chars", "words", "word_length", "distinct", "stutter", "upper", "marks", "digits", "lines"]


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The rules of a fitted tree, read from the text that Spark prints for it.

    Thresholds on one statistic in one direction are merged to the tightest.
    """
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [p for p in path if p[0] < depth]
        path.append((depth, names[int(found[2])], found[3] == ">", float(found[4])))
        tight: dict[tuple[str, bool], float] = {}
        for _, name, above, at in path:
            held = tight.get((name, above), at)
            tight[name, above] = max(held, at) if above else min(held, at)
        rules.append(tuple(sorted((name, above, at) for (name, above), at in tight.items())))
    return rules


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """1.0 where all of a rule's conditions hold, else 0.0."""
    holds = [F.col(name) > at if above else F.col(name) <= at for name, above, at in rule]
    return reduce(lambda a, b: a & b, holds).cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    weights: dict[tuple[Condition, ...], float]

    def score(self) -> Column:
        """Column over a table that has the statistics' columns."""
        margin = reduce(lambda a, b: a + b, [rule_column(r) * w for r, w in self.weights.items()],
                        F.lit(self.intercept))
        return 1 / (1 + F.exp(-margin))


def fit_rules(examples: DataFrame, label: str, key: str = "doc_id", trees: int = 12, depth: int = 3, lasso: float = 0.001,
              max_rows: int = 20_000) -> RuleEnsemble:
    """Learns from rows with the statistics' columns and a 0/1 ``label``.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of
    ``key``, so the cost of fitting does not grow with the corpus.  Rows with a NULL label are
    ignored.  Without any labelled row every score is 0.5; where all labels
    are equal it is near that label.
    """
    labelled = examples.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), F.col(key).alias("key"),
                                                           *STATISTICS)
    total, ones = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, total):
        return RuleEnsemble(0.0 if not total else 5.0 if ones else -5.0, {})
    sample = bounded_sample(labelled, F.col("key"), max_rows, total).coalesce(8).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, seed=7).fit(
        sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, STATISTICS)})
    if not rules:
        sample.unpersist()
        return RuleEnsemble(log(ones / (total - ones)), {})
    lasso_fit = LogisticRegression(regParam=lasso, elasticNetParam=1.0, standardization=False, maxIter=60).fit(
        sample.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features")))
    sample.unpersist()
    weights = {r: float(w) for r, w in zip(rules, lasso_fit.coefficients) if w}
    return RuleEnsemble(float(lasso_fit.intercept), weights)
