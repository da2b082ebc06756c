"""Structured Streaming forms of the ledgers and request-log analyses.

Every stream reads a table folder (or file) with its declared schema, keeps
its progress in a checkpoint folder, and writes each micro-batch to a folder
named by batch id, overwriting on replay, so a restart neither loses nor
double-counts rows. The final state is the latest row per key.
"""
