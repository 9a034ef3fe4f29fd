"""Preparing text corpora for language-model training.

Extraction, language identification, de-duplication, decontamination, source
mixing, sharding, archives, token counts, chat formatting, license texts,
phrases and vector clusters.  Each module is
one operator on DataFrames; ``queries`` applies them to the corpus tables.
"""
