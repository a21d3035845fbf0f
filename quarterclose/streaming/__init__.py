"""Structured Streaming jobs that incrementally update a result table as their input table grows.

Each call processes all data that has arrived since the last call with the same ``out_dir``, then returns the
stored table. Filings can arrive years late, so no watermark is used and late data is never dropped.
"""
