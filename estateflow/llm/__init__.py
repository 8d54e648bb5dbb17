"""Preparation of text corpora for language-model training.

One module per operation; :mod:`estateflow.llm.queries` holds the jobs that apply them to
whole tables. Nothing outside this subpackage imports it.
"""
