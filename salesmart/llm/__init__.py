"""Operators that prepare text, page, chat and vector tables for training language models."""
