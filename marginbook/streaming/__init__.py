"""Structured Streaming jobs that update tables as transaction files land.

Corrections can arrive weeks after a transaction, and finance cannot afford to drop late data, so no job sets a
watermark. Results do not depend on file order, batch boundaries or job restarts.
"""
