"""Batch reports and audits for uploads, sinks, the object store and deployed jobs."""
