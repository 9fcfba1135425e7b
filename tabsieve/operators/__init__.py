"""DataFrame transformations for parsing, joining, auditing and evaluation."""
