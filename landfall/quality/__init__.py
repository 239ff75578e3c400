"""Data quality checks that run before loading or publishing, and diagnostic audits."""
