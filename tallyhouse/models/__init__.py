"""Imputation and prediction models. To avoid target leakage, no row is scored by a model trained on its label."""
