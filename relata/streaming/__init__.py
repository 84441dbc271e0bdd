"""Incremental jobs on Structured Streaming: exactly-once ingest of arriving
files, and running vaccination totals that are corrected when late rows arrive."""

from relata.streaming.ingest import file_stream, ingest
from relata.streaming.running_totals import VaccinationTotals

__all__ = ["file_stream", "ingest", "VaccinationTotals"]
