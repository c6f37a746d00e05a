"""Corpus preparation for language-model training: deduplication, filtering,
decontamination, language identification and token storage as Spark jobs.

Nothing else in the package imports this subpackage.
"""
