"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general DataFrame interface;
``registrar.llm.jobs`` applies them to whole tables of a folder.
"""
