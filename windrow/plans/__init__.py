"""End-to-end batch jobs that read inputs, run operators and publish an output directory."""
