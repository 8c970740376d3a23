"""Structured Streaming jobs that keep the layers current.

Sinks are written with ``foreachBatch``: each micro-batch lands in a folder named for
its batch id, so a batch replayed after a failure overwrites its own output instead of
appending twice. Upserted tables are cut into buckets; a batch rewrites those that it
touches and then names its files in a manifest, which makes them current in one step.
"""
