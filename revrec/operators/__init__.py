"""DataFrame-to-DataFrame operators: profiling, filtering, numbering and splitting."""
