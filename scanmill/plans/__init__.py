"""End-to-end batch jobs that combine sources and operators to read inputs and write results."""
