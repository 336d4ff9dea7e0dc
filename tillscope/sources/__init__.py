"""Input readers, output writers and job state persistence on shared storage."""
