"""Single-machine reference implementations, written for clarity, to test the library against."""

from itertools import combinations

import numpy as np


def standardize(fitted, *others):
    is_constant = fitted.min(axis=0) == fitted.max(axis=0)
    mean = np.where(is_constant, fitted[0], fitted.mean(axis=0))
    std = np.where(is_constant, 1, fitted.std(axis=0))
    return [(rows - mean) / std for rows in (fitted, *others)]


def softmax(scores):
    exponentials = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exponentials / exponentials.sum(axis=-1, keepdims=True)


def sigmoid(scores):
    return np.exp(-np.logaddexp(0, -scores))


def one_hot(labels, classes):
    return (np.asarray(labels)[..., None] == classes).astype(float)


def macro_f1(y_true, y_pred) -> float:
    def f1(label):
        actual = y_true == label
        predicted = y_pred == label
        return 2 * np.sum(actual & predicted) / (actual.sum() + predicted.sum())

    return np.mean([f1(label) for label in np.union1d(y_true, y_pred)])


def euclidean(query, stored):
    return np.sqrt(np.square(stored - query).sum(axis=1))


def neighbors(queries, stored, k, metric=euclidean, exclude_self=False):
    """Return the indices and distances of each query's k nearest neighbors. Ties go to the earlier row."""
    indices, distances = [], []
    for i, query in enumerate(queries):
        dists = metric(query, stored)
        candidates = np.flatnonzero(
            dists <= np.partition(dists, min(k, len(dists) - 1))[min(k, len(dists) - 1)]
        )
        order = candidates[np.argsort(dists[candidates], kind="stable")]
        indices.append((order[order != i] if exclude_self else order)[:k])
        distances.append(dists[indices[-1]])
    return np.array(indices), np.array(distances)


def neighbor_shares(fitted, labels, scored, k=5):
    return one_hot(labels[neighbors(scored, fitted, k)[0]], np.unique(labels)).mean(
        axis=1
    )


def gaussian_posteriors(fitted, labels, scored, weights=None, smoothing=0.0):
    weights = np.ones(len(labels)) if weights is None else weights
    scores = []
    for label in np.unique(labels):
        class_rows = fitted[labels == label]
        row_weights = weights[labels == label]
        mean = class_rows[0] + np.average(
            class_rows - class_rows[0], axis=0, weights=row_weights
        )
        variance = (
            np.average(np.square(class_rows - mean), axis=0, weights=row_weights)
            + smoothing * fitted.var(axis=0).max()
        )
        variance[variance == 0] = 1e-12
        scores.append(
            np.log(row_weights.sum())
            - (np.log(variance) + np.square(scored - mean) / variance).sum(axis=1) / 2
        )
    return softmax(np.column_stack(scores))


def add_intercept_column(features):
    return np.column_stack([features, np.ones(len(features))])


def logistic_objective(coefs, features, targets, weights=1.0, ridge=1.0, lasso=0.0):
    """Return the objective and the gradient of its smooth part. ``coefs`` has one row per score, intercept last."""
    scores = add_intercept_column(features) @ coefs.T
    weights = np.reshape(weights, (-1, 1))
    if len(coefs) == 1:
        log_normalizer = np.logaddexp(0, scores)
        probabilities = sigmoid(scores)
    else:
        log_normalizer = np.logaddexp.reduce(scores, axis=1, keepdims=True)
        probabilities = softmax(scores)
    loss = np.sum(
        weights * (log_normalizer - (targets * scores).sum(axis=1, keepdims=True))
    )
    slopes = np.column_stack([coefs[:, :-1], np.zeros(len(coefs))])
    gradient = (weights * (probabilities - targets)).T @ add_intercept_column(
        features
    ) + ridge * slopes
    return (
        loss + ridge * np.square(slopes).sum() / 2 + lasso * np.abs(slopes).sum(),
        gradient,
    )


def fit_logistic(features, targets, weights=1.0, ridge=1.0, lasso=0.0, max_iter=4000):
    """Fit by accelerated proximal gradient descent with restarts, as an independent check on Newton's method."""
    mean = features.mean(axis=0)
    centered = features - mean
    weights = np.broadcast_to(weights, len(features))
    design = add_intercept_column(centered) * np.sqrt(weights)[:, None]
    scale = np.square(design).sum(axis=0) + ridge + 1e-9
    step_size = 1 / (
        scale * (np.linalg.norm(design / np.sqrt(scale), 2) ** 2 / 2) + ridge
    )
    soft_threshold = np.append(step_size[:-1] * lasso, 0)
    coefs = lookahead = np.zeros((targets.shape[1], len(scale)))
    momentum_steps = 0
    for _ in range(max_iter):
        updated = (
            lookahead
            - step_size
            * logistic_objective(lookahead, centered, targets, weights, ridge)[1]
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - soft_threshold, 0)
        if np.abs((updated - lookahead) * np.sqrt(scale)).max() < 1e-7:
            break
        momentum_steps = (
            0
            if np.sum((lookahead - updated) * (updated - coefs) / step_size) > 0
            else momentum_steps + 1
        )
        coefs, lookahead = updated, updated + momentum_steps / (momentum_steps + 3) * (
            updated - coefs
        )
    return np.column_stack([updated[:, :-1], updated[:, -1] - updated[:, :-1] @ mean])


def logistic_probabilities(fitted, labels, scored, weights=1.0):
    targets = one_hot(labels, np.unique(labels))
    if targets.shape[1] > 2:
        return softmax(
            add_intercept_column(scored) @ fit_logistic(fitted, targets, weights).T
        )
    scores = (
        add_intercept_column(scored) @ fit_logistic(fitted, targets[:, 1:], weights).T
    )
    return sigmoid(np.hstack([-scores, scores]))


def kernel_matrix(kernel, a, b, gamma):
    products = a @ b.T
    if kernel == "rbf":
        return np.exp(
            -gamma
            * (
                np.square(a).sum(axis=1)[:, None]
                + np.square(b).sum(axis=1)
                - 2 * products
            )
        )
    return {
        "linear": products,
        "poly": (gamma * products) ** 3,
        "sigmoid": np.tanh(gamma * products),
    }[kernel]


def solve_dual(gram, signs, c=1.0):
    """Solve the exact SVM dual by sequential minimal optimization. Return signed multipliers, intercept and objective."""
    dual_coefs = np.zeros(len(signs))
    gradient = signs.astype(float)
    low = np.minimum(c * signs, 0)
    high = np.maximum(c * signs, 0)
    diagonal = gram.diagonal().copy()
    while True:
        i = np.argmax(np.where(dual_coefs < high, gradient, -np.inf))
        violation = np.where(dual_coefs > low, gradient[i] - gradient, -1)
        if violation.max() < 1e-3:
            return (
                dual_coefs,
                gradient[i] - violation.max() / 2,
                dual_coefs @ signs - dual_coefs @ gram @ dual_coefs / 2,
            )
        curvature = np.maximum(diagonal[i] + diagonal - 2 * gram[i], 1e-12)
        j = np.argmax(np.where(violation > 0, violation**2 / curvature, -1))
        step = min(
            violation[j] / curvature[j], high[i] - dual_coefs[i], dual_coefs[j] - low[j]
        )
        dual_coefs[i], dual_coefs[j] = dual_coefs[i] + step, dual_coefs[j] - step
        gradient -= step * (gram[i] - gram[j])


def svm_margins(kernel, fitted, labels, scored):
    """Yield the lower label, upper label and exact SVM decision scores for each pair of classes."""
    gamma = 1 / (fitted.shape[1] * fitted.var())
    for lower, upper in combinations(np.unique(labels), 2):
        in_pair = np.isin(labels, [lower, upper])
        signs = np.where(labels[in_pair] == upper, 1.0, -1.0)
        dual_coefs, intercept, _ = solve_dual(
            kernel_matrix(kernel, fitted[in_pair], fitted[in_pair], gamma), signs
        )
        yield lower, upper, kernel_matrix(
            kernel, scored, fitted[in_pair], gamma
        ) @ dual_coefs + intercept


def svm_labels(kernel, fitted, labels, scored):
    pairs = svm_margins(kernel, fitted, labels, scored)
    votes = [np.where(scores > 0, upper, lower) for lower, upper, scores in pairs]
    return np.unique(labels)[
        one_hot(votes, np.unique(labels)).sum(axis=0).argmax(axis=1)
    ]


def samme(fit_predict, labels, rounds=50):
    """Return per-round errors, alphas and test predictions. ``fit_predict(weights)`` predicts the train and test rows."""
    weights = np.full(len(labels), 1 / len(labels))
    class_count = len(np.unique(labels))
    history = []
    for _ in range(rounds):
        train_pred, test_pred = fit_predict(weights)
        error = weights[train_pred != labels].sum()
        if error >= 1 - 1 / class_count - 1e-9:
            break
        history.append(
            (
                error,
                np.log((class_count - 1) * (1 - error) / error) if error else 1.0,
                test_pred,
            )
        )
        if not error:
            break
        weights = weights * np.exp(history[-1][1] * (train_pred != labels))
        weights /= weights.sum()
    return map(np.array, zip(*history))


def samme_r(fit_predict_proba, labels, rounds):
    """Return test probabilities. ``fit_predict_proba(weights)`` returns train probabilities followed by test ones."""
    targets = one_hot(labels, np.unique(labels))
    weights = np.ones(len(labels))
    log_probs = []
    for _ in range(rounds):
        train_logp, test_logp = np.split(
            np.log(np.maximum(fit_predict_proba(weights / weights.mean()), 2.0**-52)),
            [len(labels)],
        )
        margin = (train_logp * targets).sum(axis=1) - (train_logp * (1 - targets)).sum(
            axis=1
        ) / (targets.shape[1] - 1)
        weights = weights * np.exp(-(1 - 1 / targets.shape[1]) * margin)
        log_probs.append(test_logp)
    return softmax(np.mean(log_probs, axis=0))


def grow_tree(
    features,
    targets,
    max_features,
    rng,
    min_samples_split=2,
    min_samples_leaf=1,
    max_leaves=np.inf,
    min_gain=0.0,
):
    """Return each feature's squared error reduction from exact, best-first splits. One-hot targets give Gini."""

    def find_best_split(rows):
        splits, sizes = [], np.arange(1, len(rows))
        centered = targets[rows] - targets[rows].mean(axis=0)
        for i, feature in enumerate(rng.permutation(features.shape[1])):
            if (
                len(rows) < min_samples_split
                or np.allclose(centered, 0)
                or (splits and i >= max_features)
            ):
                break
            order = np.argsort(features[rows, feature])
            gains = (
                np.square(np.cumsum(centered[order], axis=0)[:-1]).sum(axis=1)
                * len(rows)
                / sizes
                / sizes[::-1]
            )
            is_valid = (np.diff(features[rows[order], feature]) > 0) & (
                np.minimum(sizes, sizes[::-1]) >= min_samples_leaf
            )
            if is_valid.any():
                split_idx = np.argmax(np.where(is_valid, gains, -1))
                splits.append(
                    (gains[split_idx], feature, np.split(rows[order], [split_idx + 1]))
                )
        return sorted(
            (split for split in splits if split[0] >= min_gain),
            key=lambda split: split[0],
        )[-1:]

    feature_gains, frontier, leaf_count = (
        np.zeros(features.shape[1]),
        find_best_split(np.arange(len(features))),
        1,
    )
    while frontier and leaf_count < max_leaves:
        gain, feature, children = frontier.pop(
            np.argmax([split[0] for split in frontier])
        )
        feature_gains[feature] += gain
        frontier, leaf_count = (
            frontier + find_best_split(children[0]) + find_best_split(children[1]),
            leaf_count + 1,
        )
    return feature_gains


def forest_importances(features, targets, tree_count=40):
    rng, importances = np.random.default_rng(0), []
    for rows in rng.integers(len(features), size=(tree_count, len(features))):
        feature_gains = grow_tree(
            features[rows], targets[rows], int(np.sqrt(features.shape[1])), rng
        )
        importances.append(feature_gains / feature_gains.sum())
    return np.mean(importances, axis=0)


def roc_auc(y_true, y_score) -> float:
    """Return the macro-averaged ROC AUC over the classes present, from all pairs of rows. ``y_true`` is one-hot."""
    aucs = []
    for is_positive, scores in zip(y_true.T > 0, y_score.round(9).T):
        if is_positive.any():
            aucs.append(
                (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1)
                / 2
            )
    return np.mean(aucs)
