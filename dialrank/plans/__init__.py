"""End-to-end jobs that read the inputs and store or publish a result. All are safe to rerun."""
