"""The fitted parameters of logistic and naive Bayes models. Feature index -1 denotes the intercept."""

import numpy as np
from pyspark.sql import DataFrame

from conclave.inspection.structure import feature_draws, get_panel
from conclave.learners.base import Model
from conclave.learners.bayes import BayesPanel, CountMember
from conclave.learners.logistic import LogisticMember, LogisticPanel
from conclave.runtime.workspace import create_small_dataframe


def _expand_coefficients(member: LogisticMember, width: int) -> np.ndarray:
    """Return one coefficient row per class score, intercept first. Coefficients of duplicated features are summed."""
    expanded = [
        np.bincount(member.view.columns, weights, width)
        for weights in member.coefficients
    ]
    return np.column_stack([member.intercepts, expanded])


def _get_coefficient_labels(model: Model) -> tuple:
    """Return the labels that have coefficients. For binary classification, this is only the second label."""
    return model.classes.labels[1:] if len(model.classes) == 2 else model.classes.labels


def coefficients(model: Model) -> DataFrame:
    """Return ``label, feature_index, coefficient``, with the final ``objective`` and the number of ``iterations``."""
    (member,) = get_panel(model, LogisticPanel, "a logistic regression").members
    rows = (
        (label, index, value, member.objective, member.iterations)
        for label, terms in zip(
            _get_coefficient_labels(model),
            _expand_coefficients(member, model.width).tolist(),
        )
        for index, value in enumerate(terms, -1)
    )
    schema = "feature_index int, coefficient double, objective double, iterations int"
    return create_small_dataframe(f"label {model.classes.data_type}, {schema}", rows)


def member_coefficients(model: Model) -> DataFrame:
    """Return per-member coefficients for each original feature, and their mean over the members that sampled it."""
    members = get_panel(
        model,
        LogisticPanel,
        "an ensemble of logistic regressions",
        inside_ensemble=True,
    ).members
    usage_mask = np.column_stack(
        [np.ones(len(members), bool), feature_draws(model) > 0]
    ).T
    terms = np.stack(
        [_expand_coefficients(member, model.width) for member in members], axis=2
    )
    rows = (
        (
            label,
            index,
            int(is_used.sum()),
            np.where(is_used, values, None).tolist(),
            values.sum() / max(is_used.sum(), 1),
        )
        for label, label_terms in zip(_get_coefficient_labels(model), terms)
        for index, (values, is_used) in enumerate(zip(label_terms, usage_mask), -1)
    )
    schema = "feature_index int, usage_count int, member_coefficients array<double>, coefficient double"
    return create_small_dataframe(f"label {model.classes.data_type}, {schema}", rows)


def get_discrete_nb_parameters(model: Model) -> DataFrame:
    """Return the per-member and mean log rates, and the mean log priors, of multinomial or Bernoulli naive Bayes."""
    members = get_panel(model, BayesPanel, "naive Bayes", inside_ensemble=True).members
    if not isinstance(members[0], CountMember):
        raise ValueError("Gaussian naive Bayes has no feature rates")
    rates = np.ma.masked_all((len(model.classes), model.width, len(members)))
    for i, member in enumerate(members):
        rates[:, member.view.columns, i] = member.log_rate
    priors = np.mean([member.log_prior for member in members], axis=0)
    params_by_label = zip(
        model.classes.labels,
        rates.tolist(),
        rates.mean(axis=2).tolist(),
        priors.tolist(),
    )
    rows = (
        (label, index, *feature_rates, prior)
        for label, member_rates, mean_rates, prior in params_by_label
        for index, feature_rates in enumerate(zip(member_rates, mean_rates))
    )
    schema = "feature_index int, member_log_rates array<double>, mean_log_rate double, mean_log_prior double"
    return create_small_dataframe(f"label {model.classes.data_type}, {schema}", rows)
