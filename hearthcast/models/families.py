"""Model families and their hyperparameter search spaces."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from hearthcast.models import linear
from hearthcast.models.adaboost import fit_adaboost_linear, fit_adaboost_trees
from hearthcast.models.ensembles import fit_boosted_trees, fit_forest
from hearthcast.models.search import ModelFamily, run_side_by_side

MEASURE_TREES = "measure_trees"


def _logspace(min_exponent: int, max_exponent: int, count: int = 50) -> list[float]:
    return [
        10.0 ** (min_exponent + (max_exponent - min_exponent) * step / (count - 1))
        for step in range(count)
    ]


def _fraction_range(first: int, last: int, denominator: int) -> list[float]:
    return [numerator / denominator for numerator in range(first, last + 1)]


def _linear_family(name: str, solver: linear.Solver, **space: list) -> ModelFamily:
    return ModelFamily(name, space, 50, partial(linear.fit_linear, solver))


def _ensemble_family(
    name: str, fit: Callable, space: Mapping[str, Sequence], n_candidates: int = 50
) -> ModelFamily:
    return ModelFamily(name, space, n_candidates, partial(run_side_by_side, fit))


_STRENGTHS = _logspace(-4, 2)
_PENALTIES = _logspace(-6, -1)
_BOOSTING_SPACE = {
    "n_trees": [100],
    "learning_rate": _fraction_range(1, 599, 2000),
    "row_share": _fraction_range(1, 100, 100),
    "feature_share": _fraction_range(10, 100, 100),
    "min_leaf_homes": range(1, 21),
    "min_gain": [0.0, *_logspace(-6, -2, 9)],
}
_FOREST_SPACE = {
    "n_trees": range(10, 100, 10),
    "max_depth": [3, 5, 10, 20, 30],
    "min_leaf_homes": [1, 3, 5, 7, 9],
    "features_per_split": ["0.5", "1", "sqrt", "log2"],
    "row_share": [0.1, 0.2, 0.3, 0.4],
}
_ADABOOST_SPACE = {"n_rounds": range(30, 130, 10), "learning_rate": _STRENGTHS}

FAMILIES = {
    family.name: family
    for family in (
        _linear_family("least_squares", linear.least_squares),
        _linear_family("ridge", linear.ridge, alpha=_STRENGTHS),
        _linear_family("lasso", linear.elastic_net, alpha=_STRENGTHS),
        _linear_family(
            "elastic_net",
            linear.elastic_net,
            alpha=_STRENGTHS,
            l1_ratio=_fraction_range(1, 99, 100),
        ),
        _linear_family(
            "boosted_linear",
            linear.boosted,
            n_rounds=[100],
            l1_penalty=_PENALTIES,
            l2_penalty=_PENALTIES,
        ),
        _ensemble_family(
            "boosted_trees",
            fit_boosted_trees,
            {"max_depth": range(4, 9), **_BOOSTING_SPACE},
        ),
        _ensemble_family(
            MEASURE_TREES,
            fit_boosted_trees,
            {"max_depth": range(3, 13), **_BOOSTING_SPACE},
            n_candidates=200,
        ),
        _ensemble_family("random_forest", fit_forest, _FOREST_SPACE),
        _ensemble_family("adaboost_trees", fit_adaboost_trees, _ADABOOST_SPACE),
        _ensemble_family("adaboost_linear", fit_adaboost_linear, _ADABOOST_SPACE),
    )
}


def configure_family(
    name: str, candidates: int | None = None, **counts: int | None
) -> ModelFamily:
    """Return a family's production search, optionally overriding the candidate count, ``n_trees`` or ``n_rounds``.

    All other hyperparameters are sampled from their full range, regardless of the search size.
    """
    if candidates is not None and candidates < 2:
        raise ValueError("a search needs at least two candidates")
    family = FAMILIES[name]
    overrides = {param: [count] for param, count in counts.items() if count is not None}
    return replace(
        family,
        space={**family.space, **overrides},
        n_candidates=candidates or family.n_candidates,
    )
