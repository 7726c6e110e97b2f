"""Operators that clean, deduplicate, tokenize and pack a corpus for language-model training."""
