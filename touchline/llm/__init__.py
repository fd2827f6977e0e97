"""Preparing text for language-model training: counting, filtering,
deduplicating, formatting and mixing documents as Spark jobs."""
