"""Operators that turn a raw text corpus into training data, each a Spark job over whole tables."""
