"""Structured Streaming jobs that keep stored tables up to date.

Reports can arrive days late and must not be dropped, so no job uses a watermark. Each micro-batch is merged
idempotently, so replays are not double-counted. Jobs that need a point's history keep it in Spark's state store.
"""
