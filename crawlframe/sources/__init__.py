"""Readers for raw index lines, the crawl catalog, stored payloads, and the
writers (sinks) for capture tables and exported bodies."""
