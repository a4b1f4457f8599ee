"""Regression models: training, hyperparameter search, persistence and scoring."""
