"""Publish with Structured Streaming.

These functions return a configured ``DataStreamWriter``; use ``runs`` to run it continuously or until all
available data is processed. Progress is checkpointed after each batch is sent, so a clean restart sends
no duplicates and a crash replays one batch.
"""
