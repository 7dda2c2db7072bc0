"""Table and diff-file readers."""
