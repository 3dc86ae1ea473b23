"""Operators that clean, deduplicate, mix and tokenise text corpora for model training."""
