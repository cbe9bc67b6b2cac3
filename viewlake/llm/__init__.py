"""Preparation of text corpora for language-model training: each module is one operator on a documents table."""
