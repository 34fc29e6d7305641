"""Scalers, classifiers and the cross-validated search over their combinations."""
