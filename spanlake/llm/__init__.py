"""Operators that turn a corpus of documents into training data for language models."""
