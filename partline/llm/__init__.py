"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface
(``DataFrame -> DataFrame``): near-duplicate documents, near-duplicate lines,
licence notices, byte-level BPE, benchmark decontamination, repetition rules,
secrets, a graded quality model, URL filtering and sharding.  ``jobs`` applies
them to the tables stored under a root folder.
"""
