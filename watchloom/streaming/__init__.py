"""Structured Streaming jobs that incrementally update warehouse tables.

The jobs never drop rows for arriving out of order, so they cannot bound their state with an event-time watermark.
The target table holds the state instead, and its final contents are independent of micro-batch boundaries.
"""
