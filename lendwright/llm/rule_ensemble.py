"""An interpretable quality classifier built from weighted if-then rules over text statistics.

Following Friedman and Popescu's rule ensembles (RuleFit), shallow boosted trees generate one
candidate rule for the path to each node, and a lasso logistic regression selects a sparse subset.
The model is compiled into a single Spark column expression.
"""

from __future__ import annotations

import json
import operator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when, xxhash64

from lendwright.llm import tasks
from lendwright.llm.labels import training_sample
from lendwright.llm.lasso import fit_logistic, sigmoid
from lendwright.llm.text_statistics import STATISTICS, with_statistics

DEFAULT_THRESHOLD = 0.3
_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 2
# A split must reduce the log loss by about half of this value.
_MIN_GAIN = 2.0


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on a single text statistic."""

    statistic: str
    above: bool
    cut: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the predicate on the statistic's values."""
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    rules: tuple[Rule, ...] = ()
    weights: tuple[float, ...] = ()

    def score(self) -> Column:
        """Return the probability of good quality as an expression over ``STATISTICS`` columns."""
        log_odds = lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            is_match = reduce(
                operator.and_, (cond.holds(col(cond.statistic)) for cond in rule)
            )
            log_odds += when(is_match, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def describe(self) -> str:
        """Format the model as text, with rules sorted by descending absolute weight."""
        ranked = sorted(zip(self.weights, self.rules), key=lambda entry: -abs(entry[0]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for weight, rule in ranked
        )
        return "\n".join([f"{self.intercept:+.3f} always", *lines])

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> RuleEnsemble:
        """Deserialize a model produced by ``to_json``."""
        data = json.loads(json_str)
        rules = tuple(
            tuple(Condition(**cond) for cond in rule) for rule in data["rules"]
        )
        return cls(data["intercept"], rules, tuple(data["weights"]))


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.5,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_training_rows`` documents from ``training_sample``.

    Statistics are computed in Spark, so no text is collected to the driver. Duplicate texts count
    once. A rule's penalty grows with its number of conditions, so the shorter of two equivalent
    rules is preferred. With no labels every score is 0.5; with one class, it is always predicted.
    """
    sample_df = with_statistics(
        training_sample(documents, labels, label_col, max_training_rows)
    )
    distinct_df = sample_df.select(*STATISTICS, "label").distinct()
    table = (
        distinct_df.orderBy(xxhash64(*distinct_df.columns))
        .limit(max_training_rows)
        .toArrow()
    )
    if not table.num_rows:
        return RuleEnsemble(0.0)
    features = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy()

    rule_masks = _deduplicate_rules(
        propose_rules(features, targets, n_trees, max_depth), features
    )
    # Collapse documents with the same label and rule matches into one weighted regression row.
    packed = np.packbits(np.column_stack([targets == 1, *rule_masks.values()]), axis=1)
    patterns, counts = np.unique(packed, axis=0, return_counts=True)
    is_positive, *indicators = np.unpackbits(
        patterns, axis=1, count=len(rule_masks) + 1
    ).T
    columns = [(rows, np.ones(len(rows))) for rows in map(np.flatnonzero, indicators)]
    penalties = l1_penalty * np.sqrt([len(rule) for rule in rule_masks])
    intercept, weights = fit_logistic(columns, is_positive, counts, penalties)
    selected_rules = {
        rule: float(weight) for rule, weight in zip(rule_masks, weights) if weight
    }
    return RuleEnsemble(
        intercept, tuple(selected_rules), tuple(selected_rules.values())
    )


def with_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``STATISTICS``, ``score`` in [0, 1], and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently on its full text, so duplicate rows get identical results and
    there is no shuffle. Null or empty text is scored with all statistics set to 0. Existing
    columns with these names are overwritten; all others pass through, including nulls.
    """
    scored_df = with_statistics(documents, text_col).withColumn("score", model.score())
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return tasks.filter_by_text(
        documents, text_col, with_statistics, model.score() >= threshold
    )


def propose_rules(
    features: dict[str, np.ndarray], targets: np.ndarray, n_trees: int, max_depth: int
) -> list[Rule]:
    """Extract a rule per node from gradient-boosted trees, each fit on a third of the features."""
    rng = np.random.default_rng(0)
    sort_orders = {
        name: np.argsort(column, kind="stable") for name, column in features.items()
    }
    smoothed_positives = targets.sum() + 0.5
    log_odds = np.full(
        len(targets),
        np.log(smoothed_positives / (len(targets) + 1 - smoothed_positives)),
    )
    rules = []
    for _ in range(n_trees):
        prob = sigmoid(log_odds)
        residual = targets - prob
        hessian = prob * (1 - prob)
        feature_subset = rng.choice(
            list(features), -(-len(features) // 3), replace=False
        ).tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(targets), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            splits = []
            for name in feature_subset if len(path) < max_depth else ():
                rows = sort_orders[name][node_mask[sort_orders[name]]]
                splits.append(
                    (
                        *_find_best_split(
                            features[name][rows], residual[rows], hessian[rows]
                        ),
                        name,
                    )
                )
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain < _MIN_GAIN:
                leaf_value = residual[node_mask].sum() / (hessian[node_mask].sum() + 1)
                log_odds[node_mask] += _LEARNING_RATE * leaf_value
                continue
            for cond in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                nodes.append(((*path, cond), node_mask & cond.holds(features[name])))
                rules.append(_simplify_rule((*path, cond)))
    return rules


def _find_best_split(
    sorted_values: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> tuple[float, float]:
    """Return the best second-order split gain and its threshold, given ascending values."""
    left_sizes = np.flatnonzero(np.diff(sorted_values)) + 1
    left_sizes = left_sizes[
        (left_sizes >= _MIN_LEAF_ROWS)
        & (len(sorted_values) - left_sizes >= _MIN_LEAF_ROWS)
    ]
    if not len(left_sizes):
        return 0.0, 0.0
    cum_resid = np.cumsum(residual)
    cum_hess = np.cumsum(hessian)
    left_score = cum_resid[left_sizes - 1] ** 2 / (cum_hess[left_sizes - 1] + 1)
    right_score = (cum_resid[-1] - cum_resid[left_sizes - 1]) ** 2 / (
        cum_hess[-1] - cum_hess[left_sizes - 1] + 1
    )
    gains = left_score + right_score - cum_resid[-1] ** 2 / (cum_hess[-1] + 1)
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(
        sorted_values[split_index - 1 : split_index + 1].mean()
    )


def _simplify_rule(path: Rule) -> Rule:
    """Drop conditions made redundant by a stricter one later in the path."""
    return tuple(sorted({(cond.statistic, cond.above): cond for cond in path}.values()))


def _deduplicate_rules(
    rules: list[Rule], features: dict[str, np.ndarray]
) -> dict[Rule, np.ndarray]:
    """Map rules to their row masks, keeping only the shortest rule for each distinct mask."""
    rules_by_mask = {}
    for rule in sorted(set(rules), key=lambda rule: (len(rule), rule)):
        mask = np.logical_and.reduce(
            [cond.holds(features[cond.statistic]) for cond in rule]
        )
        rules_by_mask.setdefault(np.packbits(mask).tobytes(), (rule, mask))
    return dict(rules_by_mask.values())
