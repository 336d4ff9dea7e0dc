"""End-to-end batch jobs: read a source, run the operators and write the results."""
