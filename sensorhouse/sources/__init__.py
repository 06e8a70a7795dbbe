"""Readers and writers: warehouse tables, landing files, registry documents."""
