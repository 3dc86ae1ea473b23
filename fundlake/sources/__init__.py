"""Scans of saved source data into typed rows.

``vendor``: saved JSON responses of the quote vendor.  ``regulator``: ZIP
archives and loose ``;``-separated CSV filings.  ``exchange``: fixed-width
daily quote files.  Each scan returns good rows and, where the source can be
malformed, a side output of rejects with a reason; a reject never stops the
scan.
"""
