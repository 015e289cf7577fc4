"""Structured Streaming jobs that incrementally update stored results as files arrive.

Facts can arrive months late and must still be counted, so no job here uses a watermark to drop rows.
Where key cardinality is unbounded, the stored table holds the state: each batch is aggregated and
appended to a periodically compacted log. Results do not depend on batch order or size.
"""
