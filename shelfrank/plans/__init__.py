"""End-to-end batch jobs for indexing, search and tuning, composed of operators and stores."""
