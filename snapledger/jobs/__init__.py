"""Jobs that read and write datasets. Each is safe to rerun after an interruption."""
