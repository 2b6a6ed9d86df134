"""Main content extraction from web pages, using a linear-chain CRF over text blocks."""
