"""Operators for preparing language-model training text: dedupe, filter, count, pack, format."""
