"""Preparing text corpora for language-model training, as Spark jobs.

Each module is one operator over a DataFrame of documents, pages or URLs;
:mod:`peerlens.llm.queries` applies them to a folder of tables.
"""
