"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of documents, pages or
conversations; the ``run_<name>`` functions apply it to a folder of Parquet
tables with its usual settings.
"""
