"""Operators that prepare language-model training data: one module per operation, plus a few shared helpers.

Every module has an operator with a general interface (a DataFrame in, a DataFrame out) and a job
``job(spark, folder)`` that applies it to a whole table. Nothing outside this package imports it.
"""
