"""Replay archived inputs through the production jobs in a scratch warehouse for testing and auditing."""
