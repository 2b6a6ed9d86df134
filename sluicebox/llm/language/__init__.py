"""Language identification from a document's text, declared language and URL or source."""
