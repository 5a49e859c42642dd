"""Prepare text corpora for training language models: extract, filter, deduplicate, tokenize.

This subpackage is optional. It uses the shared helpers, but the core library does not import it.
"""
