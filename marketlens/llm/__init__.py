"""Operators that turn a document corpus into language-model training data.

Each module holds one operator on Spark DataFrames and a ready job ``f(spark, folder)`` that
applies it to the whole ``documents`` (or ``embeddings``) table of a folder.
"""
