"""End-to-end jobs that read raw files, write results and produce a report."""
