"""Distributed training and tuning of the decision models."""
