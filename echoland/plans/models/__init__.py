"""Classifier training and scoring queries, with reference SQL for the baseline."""
