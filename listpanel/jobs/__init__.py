"""Batch jobs that read persisted state, apply operators and publish the next release."""
