"""Table scans, stream envelopes and file exports."""
