"""Output tables and logs. Writes are idempotent, so retrying after an interruption does not duplicate rows."""
