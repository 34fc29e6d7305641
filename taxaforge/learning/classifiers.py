"""Built-in classifiers with their default parameters and search grids."""

from __future__ import annotations

from collections.abc import Sequence

from taxaforge.learning import bayes, forests, linear, spark_ml
from taxaforge.learning.adaboost import ADABOOST
from taxaforge.learning.boosting import GRADIENT_BOOSTING
from taxaforge.learning.candidates import Candidate, Classifier, expand_candidates
from taxaforge.learning.knn import KnnLearner
from taxaforge.learning.models import Learner
from taxaforge.learning.network import REGULARISED_MLP
from taxaforge.learning.scalers import SCALERS

# Hyperparameter values for grid search.
MAX_DEPTHS = (4, 8, 16, 32, 64)
LEAFWISE_DEPTHS = (32, 38, 45, 53, 64)
ENSEMBLE_SIZES = tuple(range(5, 51, 5))
LEARNING_RATES = (0.001, 0.01, 0.1, 0.2, 0.5)
MIN_CHILD_WEIGHTS = (1, 3, 5)
NEIGHBOUR_COUNTS = (5, 10, 15, 20)
C_VALUES = (0.0001, 1.0, 10000.0)
PENALTIES = (0.1, 0.001, 0.0001)
LOSSES = tuple(linear.MARGIN_LOSSES)


def _tree_classifier(
    name: str, learner: Learner, params: dict, grid: dict
) -> Classifier:
    return Classifier(name, learner, params, grid, needs_scaling=False)


DEFAULT_CLASSIFIERS = (
    _tree_classifier(
        "decision_tree", forests.DECISION_TREE, {}, {"max_depth": MAX_DEPTHS}
    ),
    _tree_classifier(
        "bagged_trees",
        forests.BAGGED_TREES,
        {"n_trees": 10},
        {"n_trees": ENSEMBLE_SIZES},
    ),
    _tree_classifier(
        "gradient_boosting",
        GRADIENT_BOOSTING,
        {"max_depth": 3, "learning_rate": 0.1},
        {"learning_rate": LEARNING_RATES},
    ),
    _tree_classifier(
        "adaptive_boosting",
        ADABOOST,
        {"learning_rate": 1.0},
        {"learning_rate": LEARNING_RATES},
    ),
    _tree_classifier(
        "random_forest",
        forests.RANDOM_FOREST,
        {"n_trees": 500},
        {"max_depth": MAX_DEPTHS},
    ),
    _tree_classifier(
        "extra_trees", forests.EXTRA_TREES, {"n_trees": 30}, {"max_depth": MAX_DEPTHS}
    ),
    _tree_classifier(
        "regularized_boosting",
        GRADIENT_BOOSTING,
        {"max_depth": 4, "min_child_weight": 3, "l2": 1.0},
        {"max_depth": MAX_DEPTHS, "min_child_weight": MIN_CHILD_WEIGHTS},
    ),
    _tree_classifier(
        "leafwise_boosting",
        GRADIENT_BOOSTING,
        {"max_depth": 32, "max_leaves": 31, "min_leaf_samples": 20},
        {"max_depth": LEAFWISE_DEPTHS},
    ),
    Classifier("knn", KnnLearner(), {"k": 5}, {"k": NEIGHBOUR_COUNTS}),
    Classifier("gaussian_nb", bayes.with_posteriors(bayes.GAUSSIAN)),
    Classifier("logistic", linear.LOGISTIC, {"c": 1.0}, {"c": C_VALUES}),
    Classifier("linear_svm", linear.LINEAR_SVM, {"c": 1.0}, {"c": C_VALUES}),
    Classifier(
        "sgd_linear", linear.LINEAR_WITH_LOSS, {"loss": "hinge"}, {"loss": LOSSES}
    ),
)

OPTIONAL_CLASSIFIERS = (
    Classifier("bernoulli_nb", bayes.with_posteriors(bayes.BERNOULLI)),
    Classifier("multinomial_nb", bayes.with_posteriors(bayes.MULTINOMIAL)),
    Classifier(
        "neural_net",
        spark_ml.NEURAL_NET,
        {"hidden_units": 100, "solver": "l-bfgs"},
        {"solver": ("l-bfgs", "gd")},
    ),
    Classifier(
        "penalised_net", REGULARISED_MLP, {"penalty": 0.0001}, {"penalty": PENALTIES}
    ),
)

CLASSIFIERS = {clf.name: clf for clf in (*DEFAULT_CLASSIFIERS, *OPTIONAL_CLASSIFIERS)}


def build_candidates(
    scaler_names: Sequence[str], classifier_names: Sequence[str], search: bool = False
) -> tuple[Candidate, ...]:
    """Look up built-in scalers and classifiers by name and pass them to ``expand_candidates``."""
    classifiers = [CLASSIFIERS[name] for name in classifier_names]
    return tuple(
        expand_candidates([SCALERS[name] for name in scaler_names], classifiers, search)
    )
