"""Jobs that read from and write to a data mart. Each is idempotent and safe to rerun after an interruption."""
