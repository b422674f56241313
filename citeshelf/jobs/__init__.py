"""Batch jobs that read and write workspace tables. All jobs are safe to rerun."""
