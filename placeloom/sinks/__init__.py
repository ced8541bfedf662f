"""Output tables and idempotent write operations."""
