"""End-to-end pipelines from files to typed invoice tables, built from the operators."""
