"""Structured Streaming jobs that ingest files as they arrive in a directory.

Each job resumes from its checkpoint and writes idempotently, so batches are safe to replay. No job sets a
watermark: deliveries can arrive weeks late or contain far-future dates, and none of them may be dropped.
"""
