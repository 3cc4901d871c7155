"""Serialisation of outbox drafts and stored events into keyed messages."""
