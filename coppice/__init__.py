"""Coppice: profile tabular data, train and inspect tree classifiers, and evaluate their predictions on Spark."""
