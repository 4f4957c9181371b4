"""End-to-end batch jobs: read tables, run the operators, publish the results."""
