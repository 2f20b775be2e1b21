"""Audit at-least-once delivery using the outbox and the send log."""
