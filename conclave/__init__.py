"""Conclave: supervised learners and their ensembles on Spark DataFrames."""

from conclave.ensembles.bagging import Bagging, RandomSubspace
from conclave.ensembles.best_rounds import BestRounds, first_rounds
from conclave.ensembles.boosting import AdaBoost
from conclave.ensembles.neighbor_boosting import NeighborBoost
from conclave.ensembles.redrawing import Redrawn
from conclave.ensembles.stacking import Stacking
from conclave.errors import ConvergenceWarning, FitError, InvalidData
from conclave.functions.distances import LowerBound, Metric
from conclave.learners.base import Learner, Model
from conclave.learners.bayes import NaiveBayes
from conclave.learners.external import External
from conclave.learners.forest import DecisionTree, RandomForest, RandomForestRegressor
from conclave.learners.knn import NearestNeighbors, NearestNeighborsRegressor
from conclave.learners.logistic import LogisticRegression
from conclave.learners.svm import SupportVectorMachine
from conclave.neighbors.descent import approximate_knn_graph
from conclave.neighbors.joins import approximate_knn_join, knn_join, knn_self_join
from conclave.operators.imputation import MeanFiller
from conclave.operators.metrics import Loss
from conclave.plans.per_group import GroupModels, train_per_group
from conclave.plans.presets import preset, roster
from conclave.plans.regularization import regularization_path
from conclave.plans.round_validation import RoundValidation
from conclave.plans.workflow import score_workflow, train_workflow
from conclave.runtime.session import build_session

__all__ = [
    "AdaBoost",
    "Bagging",
    "BestRounds",
    "ConvergenceWarning",
    "DecisionTree",
    "External",
    "FitError",
    "GroupModels",
    "InvalidData",
    "Learner",
    "LogisticRegression",
    "Loss",
    "LowerBound",
    "MeanFiller",
    "Metric",
    "Model",
    "NaiveBayes",
    "NearestNeighbors",
    "NearestNeighborsRegressor",
    "NeighborBoost",
    "RandomForest",
    "RandomForestRegressor",
    "RandomSubspace",
    "Redrawn",
    "RoundValidation",
    "Stacking",
    "SupportVectorMachine",
    "approximate_knn_graph",
    "approximate_knn_join",
    "build_session",
    "first_rounds",
    "knn_join",
    "knn_self_join",
    "preset",
    "regularization_path",
    "roster",
    "score_workflow",
    "train_per_group",
    "train_workflow",
]
