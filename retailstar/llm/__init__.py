"""Preparation of language-model training text: filters, near-duplicate and
repeat removal, decontamination, scoring and tokenisation, each as a function
from DataFrames to a DataFrame."""
