"""Structured Streaming jobs over the raw trip feed.

* ``feed`` - reading the feed as a stream and parsing its JSON lines.
* ``ingest`` - exactly-once ingestion of trips with quarantine, a per-line
  status log, and running reports kept from the de-duplicated trips.
* ``live`` - the running reports' derivations and watermarked hourly counts.
"""
