"""Operators that prepare text, token and vector tables for training language models."""
