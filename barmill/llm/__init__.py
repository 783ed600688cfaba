"""Text preprocessing for LLM training: formats, deduplication, licenses, languages, archives and tokenization."""
