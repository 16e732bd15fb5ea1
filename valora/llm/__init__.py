"""Corpus preparation for language-model training: cleaning, de-duplication, scoring, mixing and formatting of texts."""
