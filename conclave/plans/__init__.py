"""Multi-step jobs for data loading, cross-validation, model comparison, training and scoring."""
