"""Structured Streaming jobs: continuous index-line ingestion and a
continuously maintained latest-capture-per-page table."""
