"""Named learner presets and the registry of estimators used in a full model comparison."""

from dataclasses import replace

from pyspark import ml

from conclave.ensembles.bagging import Bagging, RandomSubspace
from conclave.ensembles.boosting import AdaBoost
from conclave.ensembles.neighbor_boosting import NeighborBoost
from conclave.ensembles.redrawing import Redrawn
from conclave.ensembles.stacking import Stacking
from conclave.errors import require_choice
from conclave.learners.base import Learner
from conclave.learners.bayes import NaiveBayes
from conclave.learners.forest import RandomForest, RandomForestRegressor
from conclave.learners.knn import NearestNeighbors, NearestNeighborsRegressor
from conclave.learners.logistic import LogisticRegression
from conclave.learners.svm import SupportVectorMachine

EstimatorRegistry = dict[str, ml.Estimator]


def all_presets() -> dict[str, Learner]:
    knn = NearestNeighbors()
    lr = LogisticRegression()
    forest = RandomForest()
    scaled_knn = replace(knn, standardize=True)
    scaled_lr = replace(lr, standardize=True)
    small_forest = RandomForest(trees=10)
    gaussian = NaiveBayes(var_smoothing=1e-9)
    scaled_gaussian = replace(gaussian, standardize=True)
    multinomial = NaiveBayes("multinomial")
    bernoulli = NaiveBayes("bernoulli")
    scaled_multinomial = replace(multinomial, standardize=True)
    scaled_svm = SupportVectorMachine()
    svm = replace(scaled_svm, standardize=False)
    feature_bagging_params = {"max_features": 0.8, "bootstrap_features": True}
    return {
        "knn": knn,
        "knn_regressor": NearestNeighborsRegressor(),
        "distance_weighted_knn": replace(scaled_knn, weighting="distance"),
        "manhattan_knn": replace(knn, metric="manhattan"),
        "logistic_regression": lr,
        "l1_logistic_regression": replace(scaled_lr, penalty="l1", multi_class="ovr"),
        "elastic_net_logistic_regression": replace(scaled_lr, penalty="elasticnet"),
        "balanced_logistic_regression": replace(lr, class_weight="balanced"),
        "gaussian_nb": NaiveBayes(),
        "multinomial_nb": multinomial,
        "random_forest": forest,
        "balanced_random_forest": replace(forest, class_weight="balanced"),
        "oob_random_forest": replace(forest, oob=True),
        "random_forest_regressor": RandomForestRegressor(),
        "svm": scaled_svm,
        "adaboost_knn": AdaBoost(Redrawn(NearestNeighbors(k=3, weighting="distance"))),
        "adaboost_weighted_knn": NeighborBoost(),
        "adaboost_lr": AdaBoost(lr, algorithm="binary", weight_scale="sum"),
        "adaboost_nb": AdaBoost(gaussian, algorithm="samme.r"),
        "adaboost_gaussian_nb": AdaBoost(scaled_gaussian, algorithm="samme.r"),
        "adaboost_multinomial_nb": AdaBoost(
            replace(scaled_multinomial, shift="global"), algorithm="samme.r"
        ),
        "adaboost_bernoulli_nb": AdaBoost(bernoulli, algorithm="samme.r"),
        "adaboost_rf": AdaBoost(replace(small_forest, max_depth=3)),
        "adaboost_svm": AdaBoost(svm),
        "bagging_knn": Bagging(scaled_knn),
        "oob_bagging_knn": Bagging(scaled_knn, oob=True),
        "feature_bagging_knn": Bagging(scaled_knn, **feature_bagging_params),
        "bagging_lr": Bagging(scaled_lr),
        "oob_bagging_lr": Bagging(scaled_lr, oob=True),
        "regularized_bagging_lr": Bagging(
            replace(scaled_lr, c=0.1, penalty="l1", multi_class="ovr")
        ),
        "feature_bagging_lr": Bagging(scaled_lr, **feature_bagging_params),
        "bagging_gaussian_nb": Bagging(gaussian),
        "bagging_multinomial_nb": Bagging(multinomial),
        "bagging_bernoulli_nb": Bagging(bernoulli),
        "bagging_rf": Bagging(small_forest),
        "light_bagging_rf": Bagging(small_forest, members=5),
        "oob_bagging_rf": Bagging(replace(small_forest, oob=True), members=5, oob=True),
        "deep_bagging_rf": Bagging(
            RandomForest(20, max_depth=10, min_samples_split=5, min_samples_leaf=2),
            members=3,
        ),
        "feature_bagging_rf": Bagging(
            small_forest, members=5, **feature_bagging_params
        ),
        "bagging_svm": Bagging(replace(svm, probability=True)),
        "subspace_knn": RandomSubspace(knn, voting="hard"),
        "subspace_lr": RandomSubspace(lr),
        "subspace_nb": RandomSubspace(gaussian),
        "subspace_gaussian_nb": RandomSubspace(scaled_gaussian),
        "subspace_multinomial_nb": RandomSubspace(
            replace(scaled_multinomial, shift="feature")
        ),
        "subspace_bernoulli_nb": RandomSubspace(bernoulli),
        "hard_voting_subspace_nb": RandomSubspace(scaled_gaussian, voting="hard"),
        "subspace_rf": RandomSubspace(forest),
        "subspace_svm": RandomSubspace(scaled_svm, voting="hard"),
        "soft_voting_subspace_svm": RandomSubspace(
            replace(scaled_svm, probability=True)
        ),
        "linear_subspace_svm": RandomSubspace(
            replace(scaled_svm, kernel="linear"), voting="hard"
        ),
        "polynomial_subspace_svm": RandomSubspace(
            replace(scaled_svm, kernel="poly"), voting="hard"
        ),
        "stacking": Stacking(),
        "stacking_with_svm_meta": Stacking(meta=replace(svm, probability=True)),
        "stacking_with_rf_meta": Stacking(meta=forest),
    }


def preset(name: str, **overrides) -> Learner:
    """Return the named preset, with optional overrides of its top-level settings."""
    presets = all_presets()
    require_choice("preset", name, presets)
    return replace(presets[name], **overrides)


# Maps each model in a full comparison to its preset, in report order.
MODEL_PRESETS = {
    "KNN": "knn",
    "LR": "logistic_regression",
    "NB": "gaussian_nb",
    "RF": "random_forest",
    "SVM": "svm",
    "Adaboost_KNN": "adaboost_knn",
    "Adaboost_LR": "adaboost_lr",
    "Adaboost_NB": "adaboost_nb",
    "Adaboost_RF": "adaboost_rf",
    "Adaboost_SVM": "adaboost_svm",
    "Bagging_KNN": "bagging_knn",
    "Bagging_NB": "bagging_gaussian_nb",
    "Bagging_LR": "bagging_lr",
    "Bagging_RF": "bagging_rf",
    "Bagging_SVM": "bagging_svm",
    "RS_KNN": "subspace_knn",
    "RS_LR": "subspace_lr",
    "RS_NB": "subspace_nb",
    "RS_RF": "subspace_rf",
    "RS_SVM": "subspace_svm",
}
BASE_LEARNERS = tuple(MODEL_PRESETS)[:5]


def roster(*names: str) -> EstimatorRegistry:
    """Return estimators for the given model or preset names, defaulting to all of ``MODEL_PRESETS``."""
    return {
        name: preset(MODEL_PRESETS.get(name, name)) for name in names or MODEL_PRESETS
    }
