"""Evaluation of logged predictions against realised returns."""
