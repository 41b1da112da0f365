"""Query plans: each query is a function of (spark, base folder) returning a lazy DataFrame.

Shared layers (Silver customers, the transaction ledger) are plain functions of DataFrames, so every query
composes them into one logical plan and Spark reuses identical shuffles inside it.
"""
