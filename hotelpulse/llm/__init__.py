"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames. Intermediate results are written as
tables below the session's shared checkpoint folder, so a lost executor costs a
re-read and never a restart; give that folder a retention rule.
"""
