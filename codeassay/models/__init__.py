"""Classifiers with a common interface: settings ``fit`` models that predict probabilities."""
