"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing, scoring and tokenising."""
