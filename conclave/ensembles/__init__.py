"""Bagging, random subspace, boosting and stacking ensembles that work with any base learner."""
