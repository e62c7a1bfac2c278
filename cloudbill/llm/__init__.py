"""Preparing billing-related text corpora for language-model training.

Each module holds one operator with a general interface and the ready-to-run
job over a folder of tables.  Nothing else in the library depends on this
subpackage.
"""
